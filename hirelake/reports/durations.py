"""Reports on time to fill and the age of open roles."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import (
    days_between,
    days_to_fill,
    month_start,
    evaluation_date,
)
from hirelake.functions.quality_rules import dates_inverted
from hirelake.functions.text import first_match
from hirelake.operators.cleaning import fill_missing_labels
from hirelake.operators.joins import lookup_join
from hirelake.operators.percentiles import exact_percentiles
from hirelake.storage.scratch import materialize

# Inclusive lower bound of each age band, in days.
AGE_BANDS = (0, 30, 60, 90, 180)
HORIZON_DAYS = (30, 60, 90)


def percentiles_by_department(fill_times: DataFrame) -> DataFrame:
    """Compute the quartiles, p90 and max of ``days_to_fill`` per department and opening year."""
    labelled_df = fill_missing_labels(fill_times, "department").withColumn(
        "open_year", F.year("open_date")
    )
    percentiles = {
        "p25_days": 25,
        "p50_days": 50,
        "p75_days": 75,
        "p90_days": 90,
        "max_days": 100,
    }
    report = exact_percentiles(
        labelled_df, [["department", "open_year"]], "days_to_fill", percentiles
    )
    return report.withColumnRenamed("row_count", "roles_closed")


def percentiles_by_location(fill_times: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 of ``days_to_fill`` per location and overall (null location).

    The percentiles are exact, since a histogram of whole days is no larger than a quantile sketch.
    """
    labelled_df = fill_missing_labels(fill_times, "location")
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    report = exact_percentiles(
        labelled_df, [["location"], []], "days_to_fill", percentiles
    )
    return report.withColumnRenamed("row_count", "roles_closed")


def ageing(open_roles: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count each company's open roles by age band."""
    age = F.col("age")
    band_cases = [
        (age < end, f"{start}-{end - 1}") for start, end in pairwise(AGE_BANDS)
    ]
    age_band = first_match(
        [(age < AGE_BANDS[0], "future"), *band_cases], f"{AGE_BANDS[-1]}+"
    )
    company_total = F.sum("role_count").over(Window.partitionBy("company_name"))
    return (
        open_roles.withColumn("age", days_between("open_date", evaluation_date(as_of)))
        .groupBy("company_name", age_band.alias("age_band"))
        .agg(F.count("*").alias("role_count"), F.max(age).alias("oldest_days"))
        .withColumn("company_share", F.col("role_count") / company_total)
    )


def find_overdue_roles(
    open_roles: DataFrame,
    fill_times: DataFrame,
    as_of: date | None = None,
    min_peers: int = 20,
) -> DataFrame:
    """Find open roles whose age exceeds the 90th percentile of their peers' time to fill.

    Peers are completed roles in the same department and location. If there are fewer than
    ``min_peers``, the peer group falls back to the department, then to all completed roles.
    """
    market_keys = ["department", "location"]
    thresholds = materialize(
        exact_percentiles(
            fill_missing_labels(fill_times, *market_keys),
            [market_keys, market_keys[:1], []],
            "days_to_fill",
            {"days": 90},
        ).filter((F.col("row_count") >= min_peers) | F.isnull("department"))
    )
    market_thresholds = thresholds.select(
        *market_keys, F.col("days").alias("local_days")
    )
    department_thresholds = thresholds.filter(F.isnull("location")).select(
        "department", F.col("days").alias("department_days")
    )
    overall_threshold = (
        thresholds.filter(F.isnull("department")).select("days").scalar()
    )
    peer_level = (
        F.when(F.isnotnull("local_days"), "department_location")
        .when(F.isnotnull("department_days"), "department")
        .otherwise("all")
    )
    return (
        lookup_join(
            lookup_join(open_roles, market_thresholds, market_keys),
            department_thresholds,
            ["department"],
        )
        .select(
            *open_roles.columns,
            days_between("open_date", evaluation_date(as_of)).alias("age_days"),
            F.coalesce("local_days", "department_days", overall_threshold).alias(
                "limit_days"
            ),
            peer_level.alias("peer_level"),
        )
        .filter(F.col("age_days") > F.col("limit_days"))
    )


def compute_cohort_fill_rates(
    clean_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the share of each monthly cohort's postings that closed within each horizon.

    A posting is eligible only after the full horizon elapses, to avoid bias against recent cohorts.
    """
    age = days_between("open_date", evaluation_date(as_of))
    horizon_counts = (
        F.struct(
            F.lit(days).alias("horizon_days"),
            F.count_if(age >= days).alias("eligible"),
            F.count_if((age >= days) & (days_to_fill() <= days)).alias("closed_within"),
        )
        for days in HORIZON_DAYS
    )
    return (
        clean_df.filter(F.col("open_date") <= evaluation_date(as_of))
        .groupBy(month_start("open_date").alias("month_start"))
        .agg(F.array(*horizon_counts).alias("horizons"))
        .select("month_start", F.inline("horizons"))
        .withColumn("fill_rate", F.try_divide("closed_within", "eligible"))
    )


def compute_survival_curve(jobs: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute the Kaplan-Meier probability that a job is still open, by department and days open.

    Jobs not closed by ``as_of`` are right-censored: they count as at risk up to their current age.
    """
    cutoff_date = evaluation_date(as_of)
    duration = days_between("open_date", F.least("close_date", cutoff_date))
    survival_window = Window.partitionBy("department").orderBy("days_open")
    at_risk_window = Window.partitionBy("department").orderBy(F.desc("days_open"))
    hazard = F.col("closed") / F.col("at_risk")
    return (
        fill_missing_labels(
            jobs.filter((F.col("open_date") <= cutoff_date) & ~dates_inverted()),
            "department",
        )
        .groupBy("department", duration.alias("days_open"))
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(F.col("close_date") <= cutoff_date).alias("closed"),
        )
        .withColumn("at_risk", F.sum("jobs").over(at_risk_window))
        .filter(F.col("closed") > 0)
        .withColumn("still_open", F.product(1 - hazard).over(survival_window))
        .select("department", "days_open", "at_risk", "closed", "still_open")
    )
