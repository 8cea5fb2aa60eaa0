"""Impute missing open dates from other rows of the same job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import evaluation_date
from hirelake.operators.joins import lookup_join


def fill_open_dates(
    postings: DataFrame, as_of: date | None = None, donors: DataFrame | None = None
) -> DataFrame:
    """Add ``open_date_filled``: the open date, falling back to the job's earliest, then ``as_of``.

    Dates are imputed from ``donors``, which defaults to ``postings`` and must include all its rows.
    Rows with a null job ID are treated as one job.

    A window partitioned by job would sort all rows of a long-running posting in one task. To avoid
    that skew, the earliest dates are aggregated from two columns and joined only to the few rows
    with a null open date.
    """
    is_missing = F.isnull("open_date")
    earliest_dates = (
        (postings if donors is None else donors)
        .groupBy("job_id")
        .agg(F.min("open_date").alias("earliest"), F.max(is_missing).alias("needed"))
        .filter(F.col("needed") & F.isnotnull("earliest"))
        .drop("needed")
    )
    imputed_rows = (
        lookup_join(postings.filter(is_missing), earliest_dates, ["job_id"])
        .withColumn("open_date_filled", F.coalesce("earliest", evaluation_date(as_of)))
        .drop("earliest")
    )
    dated_rows = postings.filter(~is_missing).withColumn(
        "open_date_filled", F.col("open_date")
    )
    return dated_rows.unionByName(imputed_rows)
