"""Entry points for running the data quality audits on a dataset directory."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.dataset import SNAPSHOT_DATE, Dataset
from hirelake.operators.frames import union_all
from hirelake.quality import audits, profile, spelling
from hirelake.schema import RAW_CURRENT, RAW_HISTORY


def bronze_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each quality rule in each raw table."""
    return _audit_each_source(Dataset(spark, data_dir), profile.rule_counts)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each raw table."""
    return _audit_each_source(Dataset(spark, data_dir), profile.column_profile)


def company_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's share of flagged postings and its most frequently violated rule."""
    return audits.build_company_scorecard(Dataset(spark, data_dir).clean())


def posting_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned posting with counts of the raw rows merged into it."""
    return audits.trace_lineage(Dataset(spark, data_dir).tagged())


def conflicting_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose rows still have conflicting values after cleaning."""
    return audits.find_conflicts(Dataset(spark, data_dir).clean())


def reconcile_sources(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Reconcile each job's history with the current listings."""
    return audits.reconcile_job_statuses(Dataset(spark, data_dir).tagged(), as_of)


def open_date_fill_audit(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return every imputed open date and its source."""
    return audits.audit_imputed_open_dates(Dataset(spark, data_dir).clean(), as_of)


def explain_open_counts(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Break down the difference between the silver and gold open posting counts."""
    return audits.reconcile_open_counts(Dataset(spark, data_dir).raw(), as_of)


def hidden_text_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whitespace and other issues that remain in each text column after cleaning."""
    return spelling.count_text_issues(Dataset(spark, data_dir).clean())


def split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies, departments and locations that appear under multiple spellings."""
    return spelling.find_label_variants(Dataset(spark, data_dir).clean())


def _audit_each_source(
    dataset: Dataset, audit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        audit_fn(source_df).select(F.lit(table_name).alias("source_table"), "*")
        for table_name, source_df in (
            (RAW_HISTORY, dataset.history()),
            (RAW_CURRENT, dataset.current()),
        )
    )
