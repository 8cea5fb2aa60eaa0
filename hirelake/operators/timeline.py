"""Time series operators for data aggregated to one row per key and period (hour, day or month).

Window size is therefore bounded by the number of periods, regardless of a key's original row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    last: Column,
    first: Column | None = None,
) -> DataFrame:
    """Add zero-filled rows for each key's missing periods. Periods are consecutive integers.

    Each series is extended forward to ``last``, and back to ``first`` if provided.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    start = period
    if first is not None:
        start = F.when(
            F.lag(period_col).over(window).isNull(), F.least(period, first)
        ).otherwise(period)
    stop = F.coalesce(F.lead(period_col).over(window) - 1, F.greatest(period, last))
    value_cols = [name for name in counts.columns if name not in (*keys, period_col)]
    return (
        counts.withColumn("_covered", F.sequence(start, stop))
        .withColumn("_period", F.explode("_covered"))
        .select(
            *keys,
            F.col("_period").alias(period_col),
            *(
                F.when(period == F.col("_period"), F.col(c)).otherwise(0).alias(c)
                for c in value_cols
            ),
        )
    )


def assign_run_numbers(keys: Sequence[str], start_col: str, reach: Column) -> Column:
    """Number each key's runs of overlapping intervals chronologically from 1 (gaps and islands).

    An interval extends the current run if it starts at or before the maximum ``reach`` (inclusive
    end bound) of the preceding intervals.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    previous_max_end = F.max(reach).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = previous_max_end.isNull() | (F.col(start_col) > previous_max_end)
    return F.count(F.when(is_run_start, 1)).over(window).cast("int")
