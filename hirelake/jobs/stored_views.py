"""Materialize views as tables so dashboards do not have to recompute them."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.cleaning import normalize
from hirelake.operators.frames import diff_rows, union_all
from hirelake.plans import silver
from hirelake.plans.views import VIEW_LAYERS, build_views_from_clean
from hirelake.reports.summaries import monthly_job_sketches
from hirelake.storage import files
from hirelake.storage.scratch import materialize
from hirelake.storage.versions import Snapshot, VersionedSet
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)

YEAR_COLUMN = "open_year"

_MONTH_COLUMN = "month"
_MONTHLY_REPORT_SCHEMA = (
    "month_start date, department string, location string, jobs_opened bigint"
)


def materialize_views(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Materialize all nine views from the same bronze snapshot and as-of date.

    The postings are cleaned once and the other eight views are built from the staged result. All
    nine tables are committed atomically, so a failed run leaves the previous versions in place.
    """
    as_of = as_of or date.today()
    table_set = _view_table_set(warehouse)

    def stage_view(df: DataFrame) -> Snapshot:
        if "open_date" not in df.columns:
            return table_set.stage(df)
        return table_set.stage(
            df.withColumn(YEAR_COLUMN, F.year("open_date")), [YEAR_COLUMN]
        )

    staged = {"clean_postings": stage_view(warehouse.clean())}
    views = build_views_from_clean(
        staged["clean_postings"].read().drop(YEAR_COLUMN), as_of
    )
    del views["clean_postings"]
    with ThreadPoolExecutor(len(views)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(warehouse.spark)(stage_view), df
            )
            for name, df in views.items()
        }
    staged |= {name: future.result() for name, future in futures.items()}
    log.info(
        "stored version %d of the views in %s", table_set.commit(staged), table_set.path
    )


def read_materialized(
    warehouse: Warehouse, name: str, open_year: int | None = None
) -> DataFrame:
    """Read a materialized view. For row-level views, ``open_year`` prunes to one partition."""
    df = _view_table_set(warehouse).members()[name].read()
    return (
        df if open_year is None else df.filter(F.col(YEAR_COLUMN) == open_year)
    ).drop(YEAR_COLUMN)


def manifest(warehouse: Warehouse) -> DataFrame:
    """Return row counts by materialized view and open year."""

    def select_open_years(name: str) -> DataFrame:
        df = _view_table_set(warehouse).members()[name].read()
        if YEAR_COLUMN not in df.columns:
            year = F.year("month_start") if "month_start" in df.columns else F.lit(None)
            df = df.withColumn(YEAR_COLUMN, year.cast("int"))
        return df.select(F.lit(name).alias("relation_name"), YEAR_COLUMN)

    view_years = union_all(map(select_open_years, VIEW_LAYERS))
    return view_years.groupBy("relation_name", YEAR_COLUMN).agg(
        F.count("*").alias("row_count")
    )


def update_monthly_openings(
    warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Refresh the stored monthly report, rewriting only the month partitions that changed.

    Any load can change the imputed open date of an old row, so the report is fully recomputed and
    diffed. Returns the stored report, with ``month_changed`` flagging the rewritten months.
    """
    table = monthly_openings_table(warehouse)
    old_partitions = table.members() if table.versions() else {}
    report = materialize(silver.monthly_openings(normalize(warehouse.raw()), as_of))
    month = F.col("month_start").cast("string")
    diff_df = diff_rows(read_monthly_openings(warehouse), report)
    changed_months = [name for (name,) in diff_df.select(month).distinct().collect()]
    log.info("%d months of the monthly report changed", len(changed_months))
    if changed_months:
        staged = table.stage(
            report.filter(month.isin(changed_months)).withColumn(_MONTH_COLUMN, month),
            [_MONTH_COLUMN],
        )
        new_partitions = {
            name.removeprefix(f"{_MONTH_COLUMN}="): Snapshot(
                warehouse.spark, f"{staged.location}/{name}", report.schema
            )
            for name in files.list_entry_names(warehouse.spark, staged.location)
            if name.startswith(_MONTH_COLUMN)
        }
        table.commit(
            {
                name: partition
                for name, partition in old_partitions.items()
                if name not in changed_months
            }
            | new_partitions
        )
    return read_monthly_openings(warehouse).withColumn(
        "month_changed", month.isin(changed_months)
    )


def monthly_openings_table(warehouse: Warehouse) -> VersionedSet:
    """Return the monthly report's table set, partitioned by month start date."""
    return warehouse.table_set("marts", "monthly_openings")


def read_monthly_openings(warehouse: Warehouse) -> DataFrame:
    """Read the stored monthly report, which is empty until its first update."""
    table = monthly_openings_table(warehouse)
    partitions = table.members().values() if table.versions() else ()
    return warehouse.spark.read.schema(_MONTHLY_REPORT_SCHEMA).parquet(
        *(partition.location for partition in partitions)
    )


def store_job_sketches(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Store and return the monthly sketches used for approximate distinct job counts."""
    sketches = monthly_job_sketches(normalize(warehouse.raw()), as_of)
    return warehouse.table("marts", "monthly_job_sketches").replace(sketches)


def _view_table_set(warehouse: Warehouse) -> VersionedSet:
    return warehouse.table_set("stored", "views")
