"""Compact summaries of large datasets: distinct-count sketches and frequent items."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import month_start
from hirelake.functions.text import blank_to_null
from hirelake.operators.cleaning import fill_missing_labels
from hirelake.operators.fill import fill_open_dates
from hirelake.operators.frames import filter_not_null

# A sketch of 2^13 registers takes at most 8 kB and has a standard error of about 1%.
_SKETCH_SIZE_LOG2 = 13


def monthly_job_sketches(postings: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build a HyperLogLog sketch of job ids per department and opening month."""
    return (
        fill_missing_labels(
            fill_open_dates(filter_not_null(postings, "job_id"), as_of), "department"
        )
        .groupBy("department", month_start("open_date_filled").alias("month_start"))
        .agg(F.hll_sketch_agg("job_id", _SKETCH_SIZE_LOG2).alias("jobs"))
    )


def estimate_distinct_jobs(sketches: DataFrame) -> DataFrame:
    """Estimate distinct jobs per department and year from sketches. Null dimensions mark totals."""
    return (
        sketches.withColumn("open_year", F.year("month_start"))
        .cube("department", "open_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("jobs_estimate"))
    )


def find_frequent_titles(postings: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return lowercased titles that make up at least ``1 / one_in_n`` of the rows with a title.

    Partial aggregation before the shuffle keeps exact counts cheap.
    """
    title = F.lower(blank_to_null(F.col("title")))
    titles = filter_not_null(postings.select(title.alias("title")), "title")
    counts = titles.groupBy("title").agg(F.count("*").alias("rows_estimate"))
    total = counts.agg(F.sum("rows_estimate")).scalar()
    return counts.filter(F.col("rows_estimate") * one_in_n >= total)
