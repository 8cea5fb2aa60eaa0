"""Exact percentiles for low-cardinality values, such as durations in days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the ``row_count`` and nearest-rank percentiles for each group.

    ``grouping_sets`` must list the finest grouping first. Keys omitted from a coarser grouping are
    null in its output rows. The input is pre-aggregated by value, so each window processes a
    histogram instead of every row in the group.
    """
    keys = list(grouping_sets[0])
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    if len(grouping_sets) > 1:
        grouped = histogram.groupingSets(
            [[*cols, value_col] for cols in grouping_sets], *keys, value_col
        )
        histogram = grouped.agg(F.sum("_rows").alias("_rows"))
    window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "_rank": F.sum("_rows").over(window.orderBy(value_col)),
            "_total": F.sum("_rows").over(window),
        }
    )
    percentile_exprs = (
        F.min(
            F.when(F.col("_rank") * 100 >= F.col("_total") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return ranked.groupBy(keys).agg(
        F.sum("_rows").alias("row_count"), *percentile_exprs
    )
