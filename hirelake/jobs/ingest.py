"""Full refreshes of the two bronze tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hirelake.operators.frames import count_by_value
from hirelake.schema import RAW_CURRENT, RAW_HISTORY
from hirelake.sources import feeds, history_csv
from hirelake.sources.history_export import read_export
from hirelake.storage.scratch import materialize
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``rows_loaded`` is None if it was skipped because no input was usable."""

    rows_loaded: int | None
    inputs_by_status: dict[str, int]


def ingest_history(
    warehouse: Warehouse, deliveries: DataFrame, date_formats: Sequence[str] = ()
) -> LoadReport:
    """Replace the history table with the latest accepted delivery of each file.

    Each delivery's status is stored in the ``history_files`` table of the ``audit`` layer.
    """
    warehouse.set_up()
    postings, status_counts = prepare_history_load(warehouse, deliveries, date_formats)
    if history_csv.ACCEPTED not in status_counts:
        log.warning("no file was accepted; %s keeps its rows", RAW_HISTORY)
        return LoadReport(None, status_counts)
    return LoadReport(warehouse.replace_bronze(RAW_HISTORY, postings), status_counts)


def ingest_history_export(
    warehouse: Warehouse,
    path: str,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> int:
    """Replace the history table with one export, which may be too large to load as a delivery.

    An unreadable export raises ``InvalidExportError`` before the table is modified.
    """
    warehouse.set_up()
    postings = read_export(warehouse.spark, path, strict, date_formats)
    return warehouse.replace_bronze(RAW_HISTORY, postings)


def ingest_current(
    warehouse: Warehouse, responses: DataFrame, boards: DataFrame
) -> LoadReport:
    """Replace the current table with the jobs from each board's latest usable response.

    Each response's outcome is stored in the ``board_responses`` table of the ``audit`` layer.
    """
    warehouse.set_up()
    listings, outcome_counts = prepare_current_load(warehouse, responses, boards)
    if feeds.OK not in outcome_counts:
        log.warning("no response lists any job; %s keeps its rows", RAW_CURRENT)
        return LoadReport(None, outcome_counts)
    postings = listings.drop(*feeds.LISTING_COLUMNS)
    return LoadReport(warehouse.replace_bronze(RAW_CURRENT, postings), outcome_counts)


def prepare_history_load(
    warehouse: Warehouse, deliveries: DataFrame, date_formats: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, int]]:
    """Audit the deliveries and return the postings to load and the file counts by status."""
    audit_table = warehouse.table("audit", "history_files")
    statuses = audit_table.replace(history_csv.get_file_statuses(deliveries))
    counts = count_by_value(statuses, "status")
    log.info("files by status: %s; each is listed in %s", counts, audit_table.path)
    return history_csv.get_latest_postings(deliveries, statuses, date_formats), counts


def prepare_current_load(
    warehouse: Warehouse, responses: DataFrame, boards: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Audit the responses and return the jobs to load and the response counts by outcome."""
    audit_table = warehouse.table("audit", "board_responses")
    parsed_df = materialize(feeds.parse_responses(responses))
    outcomes = audit_table.replace(
        feeds.get_parsed_outcomes(parsed_df).dropDuplicates(["response_id"])
    )
    counts = count_by_value(outcomes, "outcome")
    log.info("responses by outcome: %s; each is listed in %s", counts, audit_table.path)
    return (
        feeds.extract_postings(feeds.get_latest_usable_responses(parsed_df), boards),
        counts,
    )
