"""Subcommand handlers. Each reads its inputs and runs a job against the warehouse."""

import inspect
import logging
from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame

from hirelake.cli import inputs
from hirelake.directory import REPORT_PACKAGES, discover_queries
from hirelake.jobs import database_load, ingest, merge, star_schema, stored_views
from hirelake.jobs import refresh as layers
from hirelake.jobs.compaction import compact_bronze
from hirelake.jobs.export import export_postings, list_stale_exports
from hirelake.jobs.fetch import fetch_feeds
from hirelake.jobs.quarantine import quarantine_postings
from hirelake.jobs.sandbox import build_sandbox
from hirelake.models import departments, fill_times, segments
from hirelake.operators.cleaning import union_sources
from hirelake.operators.frames import union_all
from hirelake.plans.master import build_job_master_records
from hirelake.plans.views import VIEW_LAYERS
from hirelake.schema import RAW_CURRENT, RAW_HISTORY
from hirelake.sources.database import Database
from hirelake.streaming import bronze, monitors, notices, views
from hirelake.tracking.versions import VersionHistory
from hirelake.warehouse import RETAINED_VERSIONS, Warehouse

log = logging.getLogger(__name__)

REPORTS = discover_queries(*REPORT_PACKAGES)

# Job name -> (job class, source reader, bronze table to publish to, if any).
STREAMING_JOBS = {
    "history_files": (bronze.HistoryFiles, inputs.deliveries, RAW_HISTORY),
    "current_snapshot": (bronze.CurrentSnapshot, inputs.responses, RAW_CURRENT),
    "clean_postings": (views.CleanPostings, inputs.postings, None),
    "roles_overview": (views.RolesOverview, inputs.responses, None),
    "monthly_activity": (views.MonthlyActivity, inputs.postings, None),
    "feed_health": (monitors.FeedHealth, inputs.responses, None),
    "feed_quality": (monitors.FeedQuality, inputs.responses, None),
    "failure_bursts": (monitors.FailureBursts, inputs.responses, None),
    "job_closures": (notices.JobClosures, inputs.responses, None),
    "job_alerts": (notices.JobAlerts, inputs.responses, None),
}


class BadSettings(ValueError):
    """Raised when a command's options are missing or incompatible."""


def refresh(
    warehouse: Warehouse,
    history: str,
    boards: str,
    responses: str | None = None,
    fetch: bool = False,
    as_of: date | None = None,
    date_formats: Sequence[str] = (),
) -> None:
    """Load both sources, publish the views and count their rows."""
    if fetch == (responses is not None):
        raise BadSettings("give either --responses or --fetch")
    deliveries_df = inputs.deliveries(warehouse, history)
    responses_df = None if fetch else inputs.responses(warehouse, responses)
    boards_df = inputs.boards(warehouse, boards)
    layers.refresh(
        warehouse, deliveries_df, responses_df, boards_df, as_of, date_formats
    )


def fetch_boards(warehouse: Warehouse, boards: str) -> None:
    """Fetch every board's feed. Commands run without --responses read the saved responses."""
    fetch_feeds(warehouse, inputs.boards(warehouse, boards))


def ingest_history(
    warehouse: Warehouse, history: str, date_formats: Sequence[str] = ()
) -> None:
    """Overwrite the history table with the delivered CSV files."""
    ingest.ingest_history(
        warehouse, inputs.deliveries(warehouse, history), date_formats
    )


def ingest_export(
    warehouse: Warehouse,
    export: str,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> None:
    """Overwrite the history table with a bulk CSV export, unless it is empty or truncated."""
    ingest.ingest_history_export(warehouse, export, strict, date_formats)


def ingest_current(
    warehouse: Warehouse, boards: str, responses: str | None = None
) -> None:
    """Overwrite the current table with each board's latest valid response."""
    responses_df = inputs.responses(warehouse, responses)
    ingest.ingest_current(warehouse, responses_df, inputs.boards(warehouse, boards))


def merge_history(
    warehouse: Warehouse, history: str, date_formats: Sequence[str] = ()
) -> None:
    """Merge delivered CSV files into the history table, retaining jobs absent from the files."""
    warehouse.set_up()
    deliveries_df = inputs.deliveries(warehouse, history)
    updates_df, _ = ingest.prepare_history_load(warehouse, deliveries_df, date_formats)
    merge.merge_history(warehouse, updates_df)


def upsert_current(
    warehouse: Warehouse, boards: str, responses: str | None = None
) -> None:
    """Upsert the latest feed into the current table, retaining jobs absent from the feed."""
    warehouse.set_up()
    responses_df = inputs.responses(warehouse, responses)
    updates_df, _ = ingest.prepare_current_load(
        warehouse, responses_df, inputs.boards(warehouse, boards)
    )
    merge.upsert_current(warehouse, updates_df)


def audit_reload(warehouse: Warehouse) -> None:
    """Save the row-level changes between the last two versions of the history table."""
    versions = warehouse.table("bronze", RAW_HISTORY).versions()
    if len(versions) < 2:
        raise ValueError(f"{RAW_HISTORY} has no earlier version to compare with")
    merge.audit_reload(warehouse, RAW_HISTORY, *versions[-2:])


def restore(warehouse: Warehouse, version: int, table: str = RAW_HISTORY) -> None:
    """Roll back a bronze table by restoring an earlier version as the latest."""
    warehouse.restore_bronze(table, version)


def expire(warehouse: Warehouse, keep: int, table: str = RAW_HISTORY) -> None:
    """Expire all but the most recent versions of a bronze table."""
    warehouse.expire_bronze(table, keep)


def compact(warehouse: Warehouse) -> None:
    """Compact the bronze tables and optimize them for data skipping by date or job ID."""
    compact_bronze(warehouse)


def track_versions(warehouse: Warehouse, responses: str | None = None) -> None:
    """Merge responses into the version history of each job's title, department and location."""
    _version_history(warehouse).merge(inputs.responses(warehouse, responses))


def validate(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Set up the layers and check that the main tables and views can be read."""
    layers.validate(warehouse, as_of).show(truncate=False)


def publish_views(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Register the nine views in the catalog, evaluated as of the query date by default."""
    warehouse.set_up()
    warehouse.publish_views(as_of)


def sql(warehouse: Warehouse, query: str, rows: int = 50) -> None:
    """Run a SQL query against the warehouse tables and views and print the first rows."""
    warehouse.set_up()
    warehouse.register_tables()
    if not all(
        warehouse.spark.catalog.tableExists(warehouse.sql_name(view))
        for view in VIEW_LAYERS
    ):
        warehouse.publish_views()
    marts_prefix = f"{warehouse.prefix}marts"
    versions_table = _version_history(warehouse).versions
    monthly_openings_df = stored_views.read_monthly_openings(warehouse)
    monthly_openings_df.createOrReplaceTempView(f"{marts_prefix}_monthly_openings")
    if versions_table.last_revision():
        versions_table.read().createOrReplaceTempView(f"{marts_prefix}_job_versions")
    warehouse.spark.sql(query).show(rows, truncate=60)


def report(
    warehouse: Warehouse, name: str, output: str, as_of: date | None = None
) -> None:
    """Run a report on a warehouse or dataset and write it as Parquet to a new directory."""
    query = REPORTS[name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    query_kwargs = {"as_of": as_of or date.today()} if accepts_as_of else {}
    query(warehouse.spark, warehouse.root, **query_kwargs).write.parquet(output)


def materialize(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Materialize all nine views as tables."""
    stored_views.materialize_views(warehouse, as_of)


def update_months(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Refresh the materialized monthly report, rewriting only the months that changed."""
    stored_views.update_monthly_openings(warehouse, as_of)


def sketch_jobs(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Save a compact sketch of the jobs opened per department and month."""
    stored_views.store_job_sketches(warehouse, as_of)


def build_star(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Build a star schema with a postings fact table and three dimension tables."""
    star_schema.build_star_schema(warehouse, as_of)


def quarantine(warehouse: Warehouse) -> None:
    """Split the raw postings into valid and quarantined records."""
    quarantine_postings(warehouse)


def sandbox(warehouse: Warehouse, fraction: float = 0.1, seed: int = 42) -> None:
    """Copy a deterministic sample of jobs, with all their rows, into the sandbox layer."""
    build_sandbox(warehouse, fraction, seed)


def export_csv(warehouse: Warehouse) -> None:
    """Export the cleaned postings as CSV partitioned by opening year and print the output path."""
    print(export_postings(warehouse))


def load_database(warehouse: Warehouse) -> None:
    """Copy both bronze tables to the database configured by HIRELAKE_DB_* environment variables."""
    try:
        database = Database.from_environment()
    except ValueError as exc:
        raise BadSettings(str(exc)) from exc
    database_load.load_database(warehouse, database)


def train(warehouse: Warehouse, rules: str, test_from: date) -> None:
    """Train, evaluate and save the department and time-to-fill models."""
    jobs_df = build_job_master_records(warehouse.clean())
    departments.train_department_model(
        warehouse, jobs_df, inputs.label_rules(warehouse, rules), test_from
    )
    fill_times.train_fill_time_model(warehouse, jobs_df, test_from)


def predict(warehouse: Warehouse) -> None:
    """Predict each job's department and time to fill with the saved models and save the results."""
    jobs_df = departments.predict_departments(
        warehouse, build_job_master_records(warehouse.clean())
    )
    warehouse.table("models", "predictions").replace(
        fill_times.predict_fill_days(warehouse, jobs_df)
    )


def segment_companies(warehouse: Warehouse) -> None:
    """Cluster companies into peer groups by their hiring mix."""
    members_df = segments.segment_companies(
        warehouse, build_job_master_records(warehouse.clean())
    )
    warehouse.table("models", "segment_members").replace(members_df)


def stream(
    warehouse: Warehouse,
    job: str,
    source: Sequence[str],
    boards: str | None = None,
    as_of: date | None = None,
    interval: str | None = None,
    publish: bool = False,
    run_name: str | None = None,
) -> None:
    """Run a streaming job on files in the source directories, resuming from its checkpoint."""
    job_class, read_source, bronze_table = STREAMING_JOBS[job]
    job_params = inspect.signature(job_class).parameters
    for option, value in (("boards", boards), ("as_of", as_of)):
        if option in job_params and value is None:
            raise BadSettings(f"{job} needs --{option.replace('_', '-')}")
    if publish and interval:
        raise BadSettings(
            "a job with an --interval never finishes, so it cannot --publish"
        )
    arg_providers = {
        "boards": lambda: inputs.boards(warehouse, boards),
        "history": lambda: warehouse.bronze(RAW_HISTORY),
        "as_of": lambda: as_of,
    }
    job_kwargs = {
        name: provider()
        for name, provider in arg_providers.items()
        if name in job_params
    }
    streaming_job = job_class(
        warehouse.spark, warehouse.path("streams", run_name or job), **job_kwargs
    )

    stream_df = union_all(
        read_source(warehouse, path, streaming=True) for path in source
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    streaming_job.start(stream_df, trigger).awaitTermination()
    if publish:
        _publish(warehouse, job, bronze_table, streaming_job.read())


def list_unused(warehouse: Warehouse, keep: int = RETAINED_VERSIONS) -> None:
    """Print the data directories of old table versions and failed runs without deleting them."""
    unused_paths = (table.unused_folders(keep) for table in warehouse.stored().values())
    for path in chain(*unused_paths, list_stale_exports(warehouse)):
        print(path)


def _publish(
    warehouse: Warehouse, job: str, bronze_table: str | None, rows: DataFrame
) -> None:
    if bronze_table is None:
        warehouse.table("live", job).replace(rows)
    elif rows.isEmpty():
        log.warning("the stream has no usable rows; %s keeps its own", bronze_table)
    else:
        warehouse.replace_bronze(bronze_table, union_sources(rows))


def _version_history(warehouse: Warehouse) -> VersionHistory:
    return VersionHistory(warehouse.spark, warehouse.path("marts", "job_versions"))


COMMANDS = (
    refresh,
    fetch_boards,
    ingest_history,
    ingest_export,
    ingest_current,
    merge_history,
    upsert_current,
    audit_reload,
    restore,
    expire,
    compact,
    track_versions,
    validate,
    publish_views,
    sql,
    report,
    materialize,
    update_months,
    sketch_jobs,
    build_star,
    quarantine,
    sandbox,
    export_csv,
    load_database,
    train,
    predict,
    segment_companies,
    stream,
    list_unused,
)
