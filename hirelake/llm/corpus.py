"""Access to a corpus directory of text tables (``<name>.parquet``) and tokenizer files."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
TEST_ITEM_SCHEMA = "item_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ENGLISH_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Corpus:
    """Lazy access to the tables of a corpus."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table (``DOCUMENT_SCHEMA``)."""
        return self._read("documents")

    def training_labels(self, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for classifier training, excluding held-out documents."""
        labels = self._read("labels").filter(~is_label_held_out())
        return labels.select("doc_id", F.col(label_col).alias("label"))

    def test_items(self) -> DataFrame:
        """Read the benchmark items (``TEST_ITEM_SCHEMA``) that must not leak into training data."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the web pages table (``PAGE_SCHEMA``)."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def is_label_held_out() -> Column:
    """Return true for the fifth of documents whose labels are held out for evaluation."""
    return _in_fold(0, of=5)


def is_language_held_out() -> Column:
    """Return true for the third of documents whose language is held out for evaluation."""
    return _in_fold(1, of=3)


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
