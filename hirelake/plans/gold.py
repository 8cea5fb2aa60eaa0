"""The four gold views: labelled, sorted reports for dashboards.

Gold treats a role as open only if its close date is null. Silver also includes roles with a
planned close date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import (
    is_completed,
    days_to_fill,
    month_start,
    has_no_close_date,
    evaluation_date,
)
from hirelake.operators.cleaning import fill_missing_labels
from hirelake.operators.fill import fill_open_dates


def count_roles(clean_df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count total, open and closed rows per department and location, weighted by ``weight``."""
    weight = F.lit(1) if weight is None else weight
    return (
        fill_missing_labels(clean_df, "department", "location")
        .groupBy("department", "location")
        .agg(
            F.sum(weight).alias("total_roles"),
            F.sum(F.when(has_no_close_date(), weight).otherwise(0)).alias(
                "currently_open"
            ),
        )
        .withColumn("closed_roles", F.col("total_roles") - F.col("currently_open"))
    )


def roles_overview(clean_df: DataFrame) -> DataFrame:
    """Count total, open and closed roles per department and location, sorted alphabetically."""
    sort_keys = (F.collate(name, "UNICODE") for name in ("department", "location"))
    return count_roles(clean_df).orderBy(*sort_keys)


def build_job_months(postings: DataFrame) -> DataFrame:
    """Return one row per job and opening month (null if undated), flagged if any posting closed."""
    return postings.groupBy(
        "job_id", month_start("open_date").alias("month_start")
    ).agg(F.max(~has_no_close_date()).alias("has_closed"))


def count_monthly_activity(
    job_months: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate ``build_job_months`` output by month, filling null months with the job's earliest.

    ``entries`` includes the null job id, which retains a month without affecting its role counts.
    Each window partition has at most one row per calendar month, regardless of posting volume.
    """
    first_month = F.min("month_start").over(Window.partitionBy("job_id"))
    filled_month = F.coalesce(
        "month_start", first_month, month_start(evaluation_date(as_of))
    )
    return (
        job_months.withColumn("month_start", filled_month)
        .groupBy("job_id", "month_start")
        .agg(F.max("has_closed").alias("has_closed"))
        .groupBy("month_start")
        .agg(
            F.count("job_id").alias("roles_opened"),
            F.count_if(F.col("has_closed") & F.isnotnull("job_id")).alias(
                "roles_closed"
            ),
            F.count("*").alias("entries"),
        )
    )


def monthly_activity(clean_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count jobs opened per month and how many have since closed, latest month first."""
    return (
        count_monthly_activity(build_job_months(clean_df), as_of)
        .drop("entries")
        .orderBy(F.desc("month_start"))
    )


def mean_time_to_fill(clean_df: DataFrame) -> DataFrame:
    """Compute mean days to fill per department, rounded half up and sorted ascending."""
    return (
        fill_missing_labels(clean_df.filter(is_completed()), "department")
        .groupBy("department")
        .agg(
            F.round(F.avg(days_to_fill())).cast("int").alias("avg_days_to_fill"),
            F.count("*").alias("roles_closed"),
        )
        .orderBy("avg_days_to_fill")
    )


def open_roles(clean_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return roles without a close date, newest first.

    Missing open dates are imputed only from the job's other open rows, because a closed row
    belongs to an earlier vacancy. Ties are broken by a row hash so that the sort can distribute
    a heavily skewed date, such as ``as_of`` itself, across many tasks.
    """
    roles = fill_open_dates(clean_df.filter(has_no_close_date()), as_of)
    label_columns = ("title", "department", "location")
    return (
        fill_missing_labels(
            roles.withColumn("tiebreak", F.xxhash64(*clean_df.columns)), *label_columns
        )
        .orderBy(F.desc("open_date_filled"), "tiebreak")
        .select(
            "job_id",
            *label_columns,
            "company_name",
            F.col("open_date_filled").alias("open_date")
        )
    )
