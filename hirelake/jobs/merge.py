"""Upsert into the bronze tables by job id, and audit the changes made by a full reload."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import (
    filter_not_null,
    get_latest_records,
    diff_rows,
    count_by_value,
    union_all,
)
from hirelake.operators.joins import anti_join, lookup_join, skewed_lookup_join
from hirelake.schema import POSTING_COLUMNS, RAW_CURRENT, RAW_HISTORY
from hirelake.sources.feeds import RESPONSE_ORDER
from hirelake.storage.scratch import materialize
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)


def upsert_current(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Upsert listings into the current table, retaining jobs that are no longer listed.

    Listings are deduplicated by job id, keeping the first one in the latest response. Returns the
    merged table with each row's ``merge_action``: inserted, replaced or kept.
    """
    order_by = [*RESPONSE_ORDER, -F.col("job_position")]
    source = get_latest_records(
        filter_not_null(listings, "job_id"), ["job_id"], order_by
    )
    source = materialize(source.select(*POSTING_COLUMNS))
    target = warehouse.bronze(RAW_CURRENT)
    existing_ids = (
        target.select("job_id").distinct().withColumn("merge_action", F.lit("replaced"))
    )
    upserts = lookup_join(source, existing_ids, ["job_id"]).fillna(
        {"merge_action": "inserted"}
    )
    unmatched_df = _unmatched_target_rows(target, source).withColumn(
        "merge_action", F.lit("kept")
    )
    return _commit(
        warehouse, RAW_CURRENT, upserts.unionByName(unmatched_df), "merge_action"
    )[0]


def merge_history(warehouse: Warehouse, postings: DataFrame) -> DataFrame:
    """Merge delivered postings into the history table, retaining jobs absent from the source.

    Source rows replace all existing rows with the same job id. A row with a null id replaces
    nothing and is inserted only if no identical row exists. Returns the merged table with each
    row's ``origin``: delivered or stored.
    """
    source = materialize(postings)
    target = warehouse.bronze(RAW_HISTORY)
    has_null_id = F.isnull("job_id")
    keyed_df = source.filter(~has_null_id)
    new_null_id_df = anti_join(
        source.filter(has_null_id).distinct(),
        target.filter(has_null_id).distinct(),
        POSTING_COLUMNS,
    )
    unmatched_df = _unmatched_target_rows(target, keyed_df)
    merged_df = union_all(
        df.withColumn("origin", F.lit(origin))
        for df, origin in (
            (keyed_df, "delivered"),
            (new_null_id_df, "delivered"),
            (unmatched_df, "stored"),
        )
    )
    n_before = target.count()
    merged_df, counts = _commit(warehouse, RAW_HISTORY, merged_df, "origin")
    log.info(
        "%d rows were removed from %s", n_before - counts.get("stored", 0), RAW_HISTORY
    )
    return merged_df


def audit_reload(
    warehouse: Warehouse, name: str, old_version: int, new_version: int
) -> DataFrame:
    """Store and return the rows whose occurrence counts differ between two bronze versions."""
    old_df = warehouse.bronze(name, old_version)
    new_df = warehouse.bronze(name, new_version)
    return warehouse.table("audit", f"{name}_changes").replace(
        diff_rows(old_df, new_df)
    )


def _unmatched_target_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return target rows whose job id is not in the source. The join key may be heavily skewed."""
    return skewed_lookup_join(
        target, source.select("job_id").distinct(), ["job_id"], "left_anti"
    )


def _commit(
    warehouse: Warehouse, name: str, merged_df: DataFrame, label_column: str
) -> tuple[DataFrame, dict[str, int]]:
    """Commit merged rows with their label column, which is hidden from bronze table readers."""
    snapshot = warehouse.table("bronze", name).stage(merged_df)
    counts = count_by_value(snapshot.read(), label_column)
    warehouse.commit_bronze(name, snapshot.location)
    log.info("merged into %s; rows by %s: %s", name, label_column, counts)
    return snapshot.read(), counts
