"""Forecast monthly job openings per main department from trend and seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import month_from_number, month_number, evaluation_date
from hirelake.operators.cleaning import MAIN_DEPARTMENTS
from hirelake.storage.scratch import materialize

OTHER = "Other"
DEPARTMENT_GROUPS = (*MAIN_DEPARTMENTS, OTHER)

_MONTHS_PER_YEAR = 12

# A month is low-volume at or below this fraction of the job-weighted mean monthly count.
_LOW_VOLUME_RATIO = 0.1


def department_group() -> Column:
    """Return the department if it is a main department, otherwise 'Other'."""
    department = F.col("department")
    return F.when(department.isin(*MAIN_DEPARTMENTS), department).otherwise(OTHER)


def forecast_openings(
    jobs: DataFrame, start: date, as_of: date | None = None
) -> DataFrame:
    """Forecast the twelve months from ``start``, using only the jobs that opened before it.

    All groups share one seasonal pattern, since small groups have too few jobs to estimate their
    own. Each group's trend is the mean of a linear and an exponential fit. With under two years of
    history, seasonality cannot be separated from trend, so the forecast falls back to the monthly
    mean. ``actual_jobs`` is populated for the months that had ended by ``as_of``.
    """
    first_month = month_number(F.lit(start))
    month = first_month + F.col("month")
    history = _with_training_counts(_count_monthly_jobs(jobs, first_month))
    return (
        _with_forecast(_with_seasonal_index(history))
        .filter(F.col("month") >= 0)
        .select(
            "department_group",
            month_from_number(month).alias("month_start"),
            F.when(month < month_number(evaluation_date(as_of)), F.col("jobs")).alias(
                "actual_jobs"
            ),
            "forecast_jobs",
        )
    )


def _count_monthly_jobs(jobs: DataFrame, first_month: Column) -> DataFrame:
    """Count jobs per group and month, zero-filling gaps. Month 0 is the first forecast month."""
    month_offset = (month_number("open_date") - first_month).alias("month")
    openings = jobs.groupBy(department_group().alias("department_group"), month_offset)
    openings = materialize(
        openings.agg(F.count("*").alias("jobs")).filter(
            F.col("month") < _MONTHS_PER_YEAR
        )
    )
    min_offset = min(openings.agg(F.min("month")).first()[0] or 0, 0)
    calendar = jobs.sparkSession.range(
        min_offset, _MONTHS_PER_YEAR, numPartitions=1
    ).select(
        F.explode(F.lit(list(DEPARTMENT_GROUPS))).alias("department_group"),
        F.col("id").cast("int").alias("month"),
        F.lit(0).alias("jobs"),
    )
    grouped = openings.unionByName(calendar).groupBy("department_group", "month")
    return grouped.agg(F.sum("jobs").alias("jobs"))


def _with_training_counts(counts: DataFrame) -> DataFrame:
    """Add ``seen``: job counts for the training period, which skips leading low-volume months.

    A spike followed by a mostly low-volume year indicates placeholder dates and is not treated
    as the start of the period.
    """
    month = F.col("month")
    total = F.col("all_groups").cast("double")
    past_jobs = F.when(month < 0, F.col("jobs"))
    weighted_mean = F.try_divide(
        _aggregate_over_group(F.sum(total * total)), _aggregate_over_group(F.sum(total))
    )
    next_year_window = (
        Window.partitionBy("department_group")
        .orderBy(month)
        .rowsBetween(0, _MONTHS_PER_YEAR - 1)
    )
    has_sustained_volume = (
        F.avg(F.col("busy").cast("int")).over(next_year_window) >= 0.5
    )
    start_candidates = (
        _aggregate_over_group(F.min(F.when(F.col(flag), month)))
        for flag in ("stays_busy", "busy")
    )
    return (
        counts.withColumn(
            "all_groups", F.sum(past_jobs).over(Window.partitionBy(month))
        )
        .withColumn("busy", total > _LOW_VOLUME_RATIO * weighted_mean)
        .withColumn("stays_busy", F.col("busy") & has_sustained_volume)
        .withColumn("seen", F.when(month >= F.coalesce(*start_candidates), past_jobs))
    )


def _with_seasonal_index(history: DataFrame) -> DataFrame:
    """Add ``season``: the ratio of observed jobs to the linear trend for each calendar month."""
    expected = F.when(
        F.isnotnull("seen"), F.greatest(_fit_linear_trend(F.col("seen")), F.lit(0.0))
    )
    season_window = Window.partitionBy(F.pmod("month", F.lit(_MONTHS_PER_YEAR)))
    seasonal_index = F.try_divide(
        F.sum("seen").over(season_window), F.sum("expected").over(season_window)
    )
    return history.withColumn("expected", expected).withColumn("season", seasonal_index)


def _with_forecast(history: DataFrame) -> DataFrame:
    deseasonalized = F.try_divide("seen", "season")
    trend = (
        _fit_linear_trend(deseasonalized)
        + F.expm1(_fit_linear_trend(F.log1p(deseasonalized)))
    ) / 2
    seasonal_forecast = F.when(
        _aggregate_over_group(F.count("seen")) >= 2 * _MONTHS_PER_YEAR,
        F.col("season") * trend,
    )
    forecast = F.coalesce(seasonal_forecast, _aggregate_over_group(F.avg("seen")))
    return history.withColumn("forecast_jobs", F.greatest(forecast, F.lit(0.0)))


def _fit_linear_trend(series: Column) -> Column:
    slope = _aggregate_over_group(F.regr_slope(series, "month"))
    return _aggregate_over_group(F.regr_intercept(series, "month")) + slope * F.col(
        "month"
    )


def _aggregate_over_group(aggregate: Column) -> Column:
    """Evaluate an aggregate over a window partitioned by department group."""
    return aggregate.over(Window.partitionBy("department_group"))
