"""Exact deduplication by progressive candidate filtering, using only DataFrame operations.

Texts are duplicates if they are identical after collapsing runs of ASCII whitespace to one space.
Documents are grouped by length, those with the same length are grouped by prefix hash, and only
the remaining candidates are hashed in full with SHA-256. Filtering shuffles 20 bytes per document,
and the candidates' texts are then selected with a ``Sieve`` to avoid a join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.frames import filter_not_null, unique_column_name
from hirelake.operators.joins import skewed_lookup_join
from hirelake.operators.sieve import Sieve
from hirelake.storage.scratch import materialize

PREFIX_CHARS = 256

# Matches any run of whitespace that is not already a single space.
_IRREGULAR_WHITESPACE = r"[ \x09-\x0D](?:[ \x09-\x0D]+|(?<! ))"


def normalized_text() -> Column:
    """Return ``text`` with whitespace collapsed for comparison. Null is treated as empty."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE, " ")


def exact_duplicates(
    documents: DataFrame,
    carry: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and a ``kept`` flag for every input row.

    Each duplicate group keeps the row with the smallest id. Null ids sort last, and exactly one row
    is kept on a tie. Null and empty texts form one group, and texts are compared without
    truncation. Empty input yields an empty result. Other columns are ignored regardless of their
    names; use ``carry`` to add named expressions over them to the result.
    """
    carry_aliases = {f"carried_{i}": name for i, name in enumerate(carry or {})}
    candidate_col = unique_column_name(documents, "survived")
    flagged = _find_duplicate_candidates(documents, prefix_chars).mark(
        documents, candidate_col
    )
    hashed = materialize(
        flagged.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.when(F.col(candidate_col), _digest()).alias("digest"),
            *(carry[name].alias(alias) for alias, name in carry_aliases.items()),
        )
    )
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    groups = (
        filter_not_null(hashed, "digest")
        .groupBy("digest")
        .agg(first, F.count("*").alias("n"))
    )
    return skewed_lookup_join(hashed, groups, ["digest"]).select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (F.coalesce("first.row", "row") == F.col("row")).alias("kept"),
        *(F.col(alias).alias(name) for alias, name in carry_aliases.items()),
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns unchanged.

    Only duplicate candidates are shuffled, and each task sends at most one row per group.
    """
    candidates, unique = _find_duplicate_candidates(documents, prefix_chars).split(
        documents
    )
    rank_col = unique_column_name(documents, "place")
    window = Window.partitionBy(_digest()).orderBy(F.asc_nulls_last("doc_id"))
    deduplicated = candidates.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return unique.union(deduplicated.drop(rank_col))


def _find_duplicate_candidates(documents: DataFrame, prefix_chars: int) -> Sieve:
    """Return a ``Sieve`` of ids for documents that share a length and prefix hash with another."""
    signatures = documents.select("doc_id", normalized_text().alias("text")).select(
        "doc_id",
        F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"),
    )
    same_length = _filter_duplicate_keys(signatures, ["length"])
    return Sieve.of(
        _filter_duplicate_keys(same_length, ["length", "prefix"]), ["doc_id"]
    )


def _filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    df = materialize(df)
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    return skewed_lookup_join(df, duplicate_keys, keys, "left_semi")


def _digest() -> Column:
    return F.unhex(F.sha2(normalized_text(), 256))
