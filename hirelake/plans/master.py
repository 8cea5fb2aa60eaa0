"""Job master records, for reports that must count each job once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import filter_not_null
from hirelake.schema import TEXT_COLUMNS


def build_job_master_records(clean_df: DataFrame) -> DataFrame:
    """Merge each job's rows, keeping its latest values, earliest open date and latest close date.

    Columns are resolved independently, so nulls in a newer row do not overwrite older values.
    Values are selected with ``max``, which allows partial aggregation before the shuffle.
    """
    return (
        filter_not_null(clean_df, "job_id")
        .groupBy("job_id")
        .agg(
            *(_latest_non_null(name) for name in ("internal_job_id", *TEXT_COLUMNS)),
            F.min("open_date").alias("open_date"),
            F.max("close_date").alias("close_date"),
            F.count("*").alias("source_rows"),
        )
    )


def _latest_non_null(name: str) -> Column:
    """Return the non-null value with the latest open date.

    Null open dates rank lowest, and ties resolve to the greatest value.
    """
    return F.max(F.when(F.isnotnull(name), F.struct("open_date", name)))[name].alias(
        name
    )
