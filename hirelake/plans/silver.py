"""The five silver views: cleaned postings and the row-level reports derived from them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import quality_rules
from hirelake.functions.dates import (
    is_completed,
    days_to_fill,
    month_start,
    is_open_as_of,
)
from hirelake.operators.cleaning import union_sources, normalize
from hirelake.operators.fill import fill_open_dates
from hirelake.schema import POSTING_COLUMNS


def clean_postings(*sources: DataFrame) -> DataFrame:
    """Union, normalize and deduplicate all sources.

    Deduplication uses all nine columns, so a job may still have several rows. This also avoids
    skew by distributing the rows of a very large job evenly across shuffle partitions.
    """
    return normalize(union_sources(*sources)).distinct()


def open_postings(clean_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return postings that had not closed before ``as_of``.

    Missing open dates are imputed from any row of the same job, including closed ones.
    """
    filled_df = fill_open_dates(
        clean_df.filter(is_open_as_of(as_of)), as_of, donors=clean_df
    )
    return filled_df.withColumn("open_date", F.col("open_date_filled")).select(
        *POSTING_COLUMNS
    )


def time_to_fill(clean_df: DataFrame) -> DataFrame:
    """Compute days to fill for each posting that has both an open and a close date."""
    output_columns = (
        "job_id",
        "title",
        "department",
        "location",
        "open_date",
        "close_date",
    )
    return clean_df.filter(is_completed()).select(
        *output_columns, days_to_fill().alias("days_to_fill")
    )


def monthly_openings(postings: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count distinct jobs per opening month, department and location.

    Duplicates do not affect the result, so normalized postings need not be deduplicated first.
    """
    return (
        fill_open_dates(postings, as_of)
        .groupBy(
            month_start("open_date_filled").alias("month_start"),
            "department",
            "location",
        )
        .agg(F.count_distinct("job_id").alias("jobs_opened"))
    )


def posting_anomalies(clean_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return postings that violate a quality rule, with a flag per rule and an issue summary."""
    flags = quality_rules.rule_flag_columns()
    anomalies = clean_df.withColumns(flags).filter(quality_rules.has_any_issue())
    return fill_open_dates(anomalies, as_of, donors=clean_df).select(
        *POSTING_COLUMNS,
        "open_date_filled",
        *flags,
        quality_rules.issue_summary().alias("issues")
    )
