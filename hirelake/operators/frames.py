"""Small general-purpose helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.schema import SchemaMismatchError


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None entries."""
    return reduce(DataFrame.unionByName, (df for df in dfs if df is not None))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(reduce(and_, map(F.isnotnull, col_names)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to a schema. Missing columns become null; unknown ones raise an error."""
    unknown = [name for name in df.columns if name not in schema.names]
    if unknown:
        raise SchemaMismatchError(f"unknown columns: {', '.join(unknown)}")
    columns = {name: F.col(name) for name in df.columns}
    return df.select(
        *(
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot do
    that with a generator, so the values are produced by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order``.

    This uses an aggregate instead of a ranking window, so partial aggregation reduces a hot key
    to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def compare_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both DataFrames, as ``old_rows`` and ``new_rows``."""
    return (
        union_all(
            [old.withColumn("_new", F.lit(False)), new.withColumn("_new", F.lit(True))]
        )
        .groupBy(old.columns)
        .agg(
            F.count_if(~F.col("_new")).alias("old_rows"),
            F.count_if("_new").alias("new_rows"),
        )
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows from ``compare_row_counts`` whose old and new counts differ."""
    return compare_row_counts(old, new).filter(F.col("old_rows") != F.col("new_rows"))


def compute_checksum(df: DataFrame) -> tuple[int, int]:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    hashes = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20,0)")
    n_rows, hash_sum = df.agg(F.count("*"), F.sum(hashes)).first()
    return n_rows, int(hash_sum or 0)


def count_by_value(df: DataFrame, col_name: str) -> dict[str, int]:
    """Collect the row count for each value of a low-cardinality column."""
    return dict(sorted(df.groupBy(col_name).count().collect()))
