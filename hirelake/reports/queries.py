"""Entry points for running the hiring reports on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.dataset import SNAPSHOT_DATE, Dataset
from hirelake.jobs.stored_views import store_job_sketches
from hirelake.plans.queries import open_roles, time_to_fill
from hirelake.reports import durations, market, requisitions, summaries, volume


def hiring_cube(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count roles and jobs for every combination of department, location and month."""
    return volume.build_hiring_cube(Dataset(spark, data_dir).clean(), as_of)


def daily_open_backlog(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count open postings per department for each day of the past year."""
    return volume.compute_daily_backlog(Dataset(spark, data_dir).clean(), as_of)


def monthly_hiring_trend(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count jobs opened and closed per department and month."""
    return volume.compute_monthly_trend(Dataset(spark, data_dir).normalized(), as_of)


def hiring_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a company's job openings far exceed its trailing 12-month mean."""
    return volume.detect_hiring_spikes(Dataset(spark, data_dir).normalized())


def time_to_fill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-fill quartiles per department and opening year."""
    return durations.percentiles_by_department(time_to_fill(spark, data_dir))


def approx_fill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and upper-tail time to fill per location and overall."""
    return durations.percentiles_by_location(time_to_fill(spark, data_dir))


def open_role_ageing(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Group each company's open roles into age buckets."""
    return durations.ageing(open_roles(spark, data_dir, as_of), as_of)


def overdue_open_roles(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find roles open longer than the 90th percentile of time to fill for comparable roles."""
    unfilled_roles = open_roles(spark, data_dir, as_of)
    filled_roles = time_to_fill(spark, data_dir)
    return durations.find_overdue_roles(unfilled_roles, filled_roles, as_of)


def cohort_fill_rates(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the share of each month's postings that closed within 30, 60 and 90 days."""
    return durations.compute_cohort_fill_rates(Dataset(spark, data_dir).clean(), as_of)


def fill_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate the probability that a job is still open after N days, per department."""
    return durations.compute_survival_curve(Dataset(spark, data_dir).jobs(), as_of)


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by jobs opened for each department and year."""
    return market.rank_top_companies(Dataset(spark, data_dir).normalized())


def company_fill_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each company's time to fill against its peers."""
    return market.benchmark_fill_times(Dataset(spark, data_dir).clean())


def competing_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competing postings for each posting on its open date."""
    return market.count_competing_postings(Dataset(spark, data_dir).clean())


def title_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in job title word frequency."""
    return market.compute_title_word_trends(Dataset(spark, data_dir).jobs())


def seniority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's seniority distribution and time to fill per level."""
    return market.compute_seniority_mix(Dataset(spark, data_dir).jobs())


def requisition_spells(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the continuous intervals during which each requisition was posted."""
    return requisitions.merge_posting_intervals(Dataset(spark, data_dir).clean(), as_of)


def approx_jobs_opened(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate distinct jobs per department and year from stored monthly sketches."""
    return summaries.estimate_distinct_jobs(
        store_job_sketches(Dataset(spark, data_dir).warehouse(), as_of)
    )


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent titles in the raw postings."""
    return summaries.find_frequent_titles(Dataset(spark, data_dir).raw())
