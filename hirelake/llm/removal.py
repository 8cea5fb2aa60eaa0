"""Document removal for corpora with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import unique_column_name


def text_key() -> Column:
    """Return a text hash that distinguishes rows with the same ``doc_id``."""
    return F.xxhash64("text")


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents to exclusions on ``doc_id`` and ``text_key``, preserving all columns."""
    id_col = unique_column_name(documents, "unwanted_id")
    key_col = unique_column_name(documents, "unwanted_key")
    excluded_keys = (
        exclusions.select("doc_id", "text_key").distinct().toDF(id_col, key_col)
    )
    join_condition = [
        F.col("doc_id").eqNullSafe(F.col(id_col)),
        text_key() == F.col(key_col),
    ]
    return documents.join(excluded_keys, join_condition, "left_anti")
