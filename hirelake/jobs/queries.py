"""Dry runs of the batch jobs: each runs on a temporary warehouse and returns its output."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.dataset import DELIVERY_CUTOFF_DATE, SNAPSHOT_DATE, Dataset
from hirelake.jobs import (
    ingest,
    merge,
    quarantine,
    refresh,
    sandbox,
    star_schema,
    stored_views,
)
from hirelake.jobs.compaction import compact_bronze
from hirelake.jobs.export import export_postings
from hirelake.operators.cleaning import tag_sources
from hirelake.operators.frames import union_all
from hirelake.plans.views import VIEW_LAYERS
from hirelake.schema import RAW_CURRENT, RAW_HISTORY
from hirelake.sources import csv_export
from hirelake.storage.scratch import materialize
from hirelake.warehouse import BRONZE_TABLES, Warehouse

_TYPICAL_HISTORY_SPAN = timedelta(days=5 * 365)


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files and return the history table."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_history(warehouse, Dataset(spark, data_dir).deliveries())
    return warehouse.read(RAW_HISTORY)


def ingest_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved responses and return the current table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_current(warehouse, dataset.responses(), dataset.boards())
    return warehouse.read(RAW_CURRENT)


def refresh_all_layers(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_CUTOFF_DATE
) -> DataFrame:
    """Run a full refresh on an empty warehouse and return row counts for all tables and views."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return refresh.refresh(
        warehouse, dataset.deliveries(), dataset.responses(), dataset.boards(), as_of
    )


def validate_layers(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return sanity-check row counts for the stored bronze tables and their main views."""
    return refresh.validate(Dataset(spark, data_dir).warehouse(), as_of)


def quarantine_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail a data quality rule, with their issues."""
    return quarantine.quarantine_postings(Dataset(spark, data_dir).warehouse())


def materialize_views(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Materialize the nine views and return their row counts by open year."""
    warehouse = Dataset(spark, data_dir).warehouse()
    stored_views.materialize_views(warehouse, as_of)
    return stored_views.manifest(warehouse)


def refresh_changed_months(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the stored monthly report after a feed load, flagging the rewritten months."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    stored_views.update_monthly_openings(warehouse, as_of)
    ingest.ingest_current(warehouse, dataset.responses(), dataset.boards())
    return stored_views.update_monthly_openings(warehouse, as_of)


def build_star_schema(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the star schema and return the fact table joined to its dimensions."""
    warehouse = Dataset(spark, data_dir).warehouse()
    star_schema.build_star_schema(warehouse, as_of)
    return star_schema.read_star(warehouse)


def upsert_current_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed into the current table and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    listings, _ = ingest.prepare_current_load(
        warehouse, dataset.responses(), dataset.boards()
    )
    return merge.upsert_current(warehouse, listings)


def merge_history_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into the history table and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    postings, _ = ingest.prepare_history_load(warehouse, dataset.deliveries())
    return merge.merge_history(warehouse, postings)


def history_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that change when the delivered files replace the stored history."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    postings, _ = ingest.prepare_history_load(warehouse, dataset.deliveries())
    warehouse.replace_bronze(RAW_HISTORY, dataset.history())
    warehouse.replace_bronze(RAW_HISTORY, postings)
    old_version, new_version = warehouse.table("bronze", RAW_HISTORY).versions()
    return merge.audit_reload(warehouse, RAW_HISTORY, old_version, new_version)


def restore_history_version(
    spark: SparkSession, data_dir: str, version: int = 1, keep: int = 2
) -> DataFrame:
    """Return the history versions retained after a reload, a rollback and version expiry."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_bronze(RAW_HISTORY, dataset.history())
    if ingest.ingest_history(warehouse, dataset.deliveries()).rows_loaded is None:
        warehouse.restore_bronze(RAW_HISTORY, 1)
    warehouse.restore_bronze(RAW_HISTORY, version)
    retained_versions = warehouse.expire_bronze(RAW_HISTORY, keep).kept
    return union_all(
        warehouse.bronze(RAW_HISTORY, n).select(
            F.lit(n).alias("version_number"),
            F.lit(n == retained_versions[-1]).alias("is_current"),
            "*",
        )
        for n in retained_versions
    )


def compact_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both bronze tables and return each row with the name of its data file."""
    warehouse = Dataset(spark, data_dir).warehouse()
    compact_bronze(warehouse)
    data_file = F.col("_metadata.file_name").alias("data_file")
    return union_all(
        warehouse.bronze(name).select(F.lit(name).alias("source_table"), data_file, "*")
        for name in BRONZE_TABLES
    )


def read_live_views(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Publish views once, then count their rows from a new SQL session before and after loads."""
    dataset = Dataset(spark, data_dir)
    publisher = Warehouse.temporary(spark)
    publisher.set_up()
    publisher.publish_views(as_of)
    loader = Warehouse(spark, publisher.root, publisher.prefix)

    def record_view_counts(stage: str) -> DataFrame:
        query = " UNION ALL ".join(
            f"SELECT :stage AS stage, '{layer}' AS layer, '{name}' AS relation_name,"
            f" count(*) AS row_count FROM {publisher.sql_name(name)}"
            for name, layer in VIEW_LAYERS.items()
        )
        counts = spark.newSession().sql(query, {"stage": stage})
        return loader.table("audit", "view_counts").replace(counts)

    empty_counts = record_view_counts("empty")
    loader.replace_bronze(RAW_HISTORY, dataset.history())
    loader.replace_bronze(RAW_CURRENT, dataset.current())
    stored_counts = record_view_counts("stored")
    ingest.ingest_history(loader, dataset.deliveries())
    ingest.ingest_current(loader, dataset.responses(), dataset.boards())
    return union_all([empty_counts, stored_counts, record_view_counts("reloaded")])


def export_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned postings as CSV and read them back."""
    return csv_export.read_by_year(
        spark, export_postings(Dataset(spark, data_dir).warehouse())
    )


def qa_sandbox_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows for a deterministic 10% sample of jobs."""
    return sandbox.build_sandbox(Dataset(spark, data_dir).warehouse())
