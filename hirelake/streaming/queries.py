"""Backfills that run each streaming job by replaying a dataset's tables as micro-batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.dataset import SNAPSHOT_DATE, Dataset
from hirelake.operators.cleaning import union_sources
from hirelake.schema import (
    DELIVERIES_TABLE,
    DELIVERY_SCHEMA,
    POSTING_SCHEMA,
    RESPONSE_SCHEMA,
    RESPONSES_TABLE,
)
from hirelake.storage.scratch import create_scratch_folder
from hirelake.streaming import bronze, monitors, notices, views
from hirelake.streaming.arrivals import replay_as_stream
from hirelake.warehouse import BRONZE_TABLES


def stream_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return the history table."""
    deliveries = replay_as_stream(
        spark, Dataset(spark, data_dir).path(DELIVERIES_TABLE), DELIVERY_SCHEMA
    )
    return bronze.HistoryFiles(spark, create_scratch_folder(spark)).catch_up(deliveries)


def stream_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return the current table."""
    dataset = Dataset(spark, data_dir)
    job = bronze.CurrentSnapshot(spark, create_scratch_folder(spark), dataset.boards())
    return job.catch_up(_replay_responses(dataset))


def stream_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both bronze tables and return the cleaned postings."""
    job = views.CleanPostings(spark, create_scratch_folder(spark))
    return job.catch_up(_replay_postings(Dataset(spark, data_dir)))


def stream_roles_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return the gold roles overview."""
    dataset = Dataset(spark, data_dir)
    job = views.RolesOverview(
        spark, create_scratch_folder(spark), dataset.history(), dataset.boards()
    )
    return job.catch_up(_replay_responses(dataset))


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Replay both bronze tables and return the gold monthly report."""
    job = views.MonthlyActivity(spark, create_scratch_folder(spark), as_of)
    return job.catch_up(_replay_postings(Dataset(spark, data_dir)))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly response counts by outcome."""
    job = monitors.FeedHealth(spark, create_scratch_folder(spark))
    return job.catch_up(_replay_responses(Dataset(spark, data_dir)))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations per quality rule over a sliding 7-day window."""
    dataset = Dataset(spark, data_dir)
    job = monitors.FeedQuality(spark, create_scratch_folder(spark), dataset.boards())
    return job.catch_up(_replay_responses(dataset))


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's outages (bursts of failed requests)."""
    job = monitors.FailureBursts(spark, create_scratch_folder(spark))
    return job.catch_up(_replay_responses(Dataset(spark, data_dir)))


def stream_job_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs that were removed from their board and not relisted."""
    job = notices.JobClosures(spark, create_scratch_folder(spark))
    return job.catch_up(_replay_responses(Dataset(spark, data_dir)))


def stream_job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for listed jobs that are missing from the history table or closed in it."""
    dataset = Dataset(spark, data_dir)
    job = notices.JobAlerts(spark, create_scratch_folder(spark), dataset.history())
    return job.catch_up(_replay_responses(dataset))


def _replay_responses(dataset: Dataset) -> DataFrame:
    return replay_as_stream(
        dataset.spark, dataset.path(RESPONSES_TABLE), RESPONSE_SCHEMA
    )


def _replay_postings(dataset: Dataset) -> DataFrame:
    return union_sources(
        *(
            replay_as_stream(dataset.spark, dataset.path(name), POSTING_SCHEMA)
            for name in BRONZE_TABLES
        )
    )
