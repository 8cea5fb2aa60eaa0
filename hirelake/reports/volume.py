"""Hiring volume reports by department, location, company and period."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import (
    days_between,
    days_to_fill,
    month_from_number,
    month_number,
    month_start,
    has_no_close_date,
    evaluation_date,
)
from hirelake.operators.cleaning import fill_missing_labels
from hirelake.operators.fill import fill_open_dates
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.operators.timeline import fill_gaps
from hirelake.storage.scratch import materialize

_MONTHS_PER_YEAR = 12


def build_hiring_cube(
    clean_postings: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count roles and distinct jobs per department, location and month, with all subtotals.

    A null dimension means "all". A distinct count expands each job into all eight grouping sets,
    but counts are additive for jobs that fall in a single cube cell. Job ids are therefore only
    retained for jobs that span multiple cells.
    """
    dimensions = ["department", "location", "month_start"]
    additive_measures = {
        "total_roles": F.count("*"),
        "currently_open": F.count_if(has_no_close_date()),
        "days": F.sum(days_to_fill()),
        "filled": F.count(days_to_fill()),
    }
    job_cells = materialize(
        fill_missing_labels(
            fill_open_dates(clean_postings, as_of), "department", "location"
        )
        .withColumn("month_start", month_start("open_date_filled"))
        .groupBy("job_id", *dimensions)
        .agg(*(measure.alias(name) for name, measure in additive_measures.items()))
    )
    multi_cell_jobs = (
        job_cells.groupBy("job_id")
        .count()
        .filter(F.col("count") > 1)
        .select("job_id", F.col("job_id").alias("spanning_job"))
    )
    is_single_cell = F.isnotnull("job_id") & F.isnull("spanning_job")
    return (
        lookup_join(job_cells, multi_cell_jobs, ["job_id"])
        .groupBy("spanning_job", *dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in additive_measures),
            F.count_if(is_single_cell).alias("singles")
        )
        .cube(*dimensions)
        .agg(
            F.sum("total_roles").alias("total_roles"),
            F.sum("currently_open").alias("currently_open"),
            (F.sum("singles") + F.count_distinct("spanning_job")).alias(
                "distinct_jobs"
            ),
            F.try_divide(F.sum("days"), F.sum("filled")).alias("mean_days_to_fill"),
        )
    )


def compute_daily_backlog(
    clean_postings: DataFrame, as_of: date | None = None, num_days: int = 366
) -> DataFrame:
    """Compute daily openings, closings and end-of-day backlog per department, up to ``as_of``.

    Each posting produces open and close events instead of one row for every day it stays open.
    """
    start, end = F.lit(1 - num_days), F.lit(0)

    def clamp_offset(date_col: str) -> Column:
        offset = days_between(evaluation_date(as_of), date_col)
        return (
            F.when(offset < start, start - 1)
            .when(offset > end, end + 1)
            .otherwise(offset)
        )

    counts = (
        _to_open_close_events(
            filter_not_null(clean_postings, "open_date"),
            clamp_offset("open_date"),
            clamp_offset("close_date"),
        )
        .groupBy("department", "period")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    cumulative_window = Window.partitionBy("department").orderBy("period")
    return (
        fill_gaps(counts, ["department"], "period", end, start)
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
        )
        .filter(F.col("period").between(start, end))
        .withColumn("calendar_date", F.date_add(evaluation_date(as_of), "period"))
        .select("department", "calendar_date", "opened", "closed", "backlog")
    )


def compute_monthly_trend(postings: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count jobs opened and closed per department and month, with a moving average and YoY growth."""
    end_month = month_number(evaluation_date(as_of))
    dated_postings = filter_not_null(postings, "job_id", "open_date")
    counts = (
        _to_open_close_events(
            dated_postings, month_number("open_date"), month_number("close_date")
        )
        .filter(F.col("period") <= end_month)
        .distinct()
        .groupBy("department", "period")
        .agg(
            F.count_if("opens").alias("jobs_opened"),
            F.count_if(~F.col("opens")).alias("jobs_closed"),
        )
    )
    department_window = Window.partitionBy("department").orderBy("period")
    prior_year_opened = F.lag("jobs_opened", _MONTHS_PER_YEAR).over(department_window)
    return fill_gaps(counts, ["department"], "period", end_month).select(
        "department",
        month_from_number(F.col("period")).alias("month_start"),
        "jobs_opened",
        "jobs_closed",
        F.avg("jobs_opened")
        .over(department_window.rowsBetween(-2, 0))
        .alias("opened_mean_3m"),
        (F.try_divide("jobs_opened", prior_year_opened) - 1).alias("opened_growth"),
    )


def detect_hiring_spikes(
    postings: DataFrame, min_jobs: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Find months in which a company's job openings far exceed its trailing 12-month mean."""
    company_window = Window.partitionBy("company_name").orderBy("month")
    baseline_window = company_window.rangeBetween(-_MONTHS_PER_YEAR, -1)
    jobs_opened = F.col("jobs_opened").cast("decimal(16,0)")
    monthly_stats = (
        filter_not_null(postings, "job_id", "company_name", "open_date")
        .groupBy("company_name", month_number("open_date").alias("month"))
        .agg(F.count_distinct("job_id").alias("jobs_opened"))
        .withColumns(
            {
                "age": F.col("month") - F.min("month").over(company_window),
                "total": F.zeroifnull(F.sum(jobs_opened).over(baseline_window)),
                "squares": F.zeroifnull(
                    F.sum(jobs_opened * jobs_opened).over(baseline_window)
                ),
            }
        )
    )
    # Scaling the deviation from the mean by 12 and the variance by 12^2 keeps both integral, so
    # rounding errors cannot misclassify a month that falls exactly on the threshold.
    baseline_sum = F.col("total")
    scaled_deviation = _MONTHS_PER_YEAR * jobs_opened - baseline_sum
    scaled_variance = _MONTHS_PER_YEAR * F.col("squares") - baseline_sum * baseline_sum
    is_spike = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance
    )
    is_eligible = (F.col("age") >= _MONTHS_PER_YEAR) & (jobs_opened >= min_jobs)
    return monthly_stats.filter(is_eligible & is_spike).select(
        "company_name",
        month_from_number(F.col("month")).alias("month_start"),
        "jobs_opened",
        (baseline_sum.cast("double") / _MONTHS_PER_YEAR).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / _MONTHS_PER_YEAR).alias("baseline_sd"),
    )


def _to_open_close_events(
    postings: DataFrame, open_period: Column, close_period: Column
) -> DataFrame:
    """Explode each posting into an open and a close event, dropping events with a null period."""
    event = F.explode(
        F.create_map(F.lit(True), open_period, F.lit(False), close_period)
    )
    events = postings.select("department", "job_id", event.alias("opens", "period"))
    return fill_missing_labels(filter_not_null(events, "period"), "department")
