"""Queries over the raw deliveries and responses in a dataset folder, before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.dataset import Dataset
from hirelake.sources import feeds, history_csv


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all accepted CSV files as strings."""
    return history_csv.read_records(Dataset(spark, data_dir).deliveries())


def history_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file can be loaded, with the reason for any rejection."""
    return history_csv.audit_files(Dataset(spark, data_dir).deliveries())


def coerce_history_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which id and date strings pass or fail type coercion."""
    return history_csv.audit_type_coercion(read_history_csv(spark, data_dir))


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved response can be loaded, with the reason for any rejection."""
    return feeds.audit_responses(Dataset(spark, data_dir).responses()).drop("landed_at")


def flatten_feed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the jobs in every usable response into typed postings."""
    dataset = Dataset(spark, data_dir)
    return feeds.extract_listed_jobs(dataset.responses(), dataset.boards())


def feed_job_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all departments and office locations of the currently listed jobs."""
    parsed_df = feeds.parse_responses(Dataset(spark, data_dir).responses())
    return feeds.extract_job_labels(feeds.get_latest_usable_responses(parsed_df))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in board responses, and when each was seen."""
    return feeds.detect_schema_drift(Dataset(spark, data_dir).responses())
