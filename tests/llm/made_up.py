"""Synthetic text generators and edge-case corpus rows for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    PAGE_SCHEMA,
    TEST_ITEM_SCHEMA,
)
from tests.made_up import make_arrow_table, make_dataframe

SYLLABLES = {
    "north": "th er on an re he in ed nd ha".split(),
    "south": "ción ña os ue ra que ll ado ie mi".split(),
    "east": "ст но ра ко ли пр ов ен ия да".split(),
}

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "row place possible survived digest length prefix first count score label draw lang_pred kept "
    "fingerprint component text_key item item_id key sieve_word _sieve_word unwanted_id kind value "
    "host group tree spans ids start threshold a.b"
).split()


def generate_text(seed: object, n_words: int = 80, language: str = "north") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([*[""] * 8, ",", "."]) for word in words)


VERY_LONG_TEXT = generate_text("long", 150_000)

EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n"),
    (-2, "12 34 … 🚀\0"),
    (None, generate_text("no id")),
    (None, None),
    (2**63 - 1, VERY_LONG_TEXT),
    (900, generate_text("repeated")),
    (900, generate_text("repeated")),
    (901, generate_text("one id")),
    (901, generate_text("two texts")),
]


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    """Build a documents DataFrame with conflicting column names and at most three partitions.

    ``extra_ddl`` is appended to the schema after ``doc_id`` and ``text``.
    """
    return with_conflicting_columns(
        make_dataframe(spark, rows, f"doc_id bigint, text string{extra_ddl}").coalesce(
            3
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id bigint, label int")


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet, leaving unspecified tables empty."""
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "benchmark": TEST_ITEM_SCHEMA,
        "pages": PAGE_SCHEMA,
    }
    for name, schema_ddl in schemas.items():
        table = make_arrow_table(tables.get(name, []), StructType.fromDDL(schema_ddl))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(14)),
    ][seed % 3]
