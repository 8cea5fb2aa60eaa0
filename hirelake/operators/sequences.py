"""Window functions for groups that may be too large for one task.

Each function takes a ``block`` expression: a coarse bucket, such as a timestamp truncated to the
hour, that must be non-decreasing in the sort order. One window runs within each block, and a second
combines the results using one row per block. This avoids sorting a whole group in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.joins import lookup_join


def with_lead(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the next row's ``value`` per group, or null for the last row. ``value`` must be non-null."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    windowed = rows.withColumn("_block", block).withColumns(
        {
            name: F.lead(value).over(block_window),
            "_first": F.first(value).over(block_window),
        }
    )
    # Only the last row of each block still lacks a lead value. Those rows share one window partition
    # per group to read the next block's first value; all other rows stay partitioned by block.
    is_last = F.isnull(name)
    windowed = windowed.withColumn("_first", F.when(is_last, F.col("_first")))
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_last, F.col("_block"))
    ).orderBy("_block")
    lead_value = F.coalesce(name, F.lead("_first").over(boundary_window))
    return windowed.withColumn(name, lead_value).drop("_block", "_first")


def with_preceding_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add a per-group running sum of ``value``, excluding the current row. ``order`` must have no ties."""

    def sum_preceding(
        column: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    block_key = [*keys, "_block"]
    blocked = rows.withColumn("_block", block)
    offsets = (
        blocked.groupBy(block_key)
        .agg(F.sum(value).alias("_total"))
        .select(
            *block_key,
            sum_preceding(F.col("_total"), keys, ["_block"]).alias("_offset")
        )
    )
    local_sums = blocked.withColumn(name, sum_preceding(value, block_key, order))
    total = F.col(name) + F.col("_offset")
    return (
        lookup_join(local_sums, offsets, block_key)
        .withColumn(name, total)
        .drop("_block", "_offset")
    )
