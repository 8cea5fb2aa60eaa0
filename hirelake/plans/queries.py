"""Entry points for querying the silver and gold views from a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.dataset import SNAPSHOT_DATE, Dataset
from hirelake.plans import gold, silver


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical and current postings, normalized and deduplicated."""
    return Dataset(spark, data_dir).clean()


def open_postings(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return postings that have not closed yet, with missing open dates imputed."""
    return silver.open_postings(Dataset(spark, data_dir).clean(), as_of)


def time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days each completed posting was open."""
    return silver.time_to_fill(Dataset(spark, data_dir).clean())


def monthly_openings(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count distinct jobs opened per month, department and location."""
    return silver.monthly_openings(Dataset(spark, data_dir).normalized(), as_of)


def posting_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return cleaned postings that violate a quality rule."""
    return silver.posting_anomalies(Dataset(spark, data_dir).clean(), as_of)


def roles_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, open and closed roles per department and location."""
    return gold.roles_overview(Dataset(spark, data_dir).clean())


def monthly_activity(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count jobs opened per month and how many have since closed."""
    return gold.monthly_activity(Dataset(spark, data_dir).normalized(), as_of)


def mean_time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean days to fill per department."""
    return gold.mean_time_to_fill(Dataset(spark, data_dir).clean())


def open_roles(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return roles without a close date, newest first."""
    return gold.open_roles(Dataset(spark, data_dir).clean(), as_of)


def job_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per job."""
    return Dataset(spark, data_dir).jobs()
