"""Refresh all layers in order and validate that they are readable."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.jobs.fetch import fetch_feeds, read_saved_responses
from hirelake.jobs.ingest import ingest_current, ingest_history
from hirelake.operators.frames import union_all
from hirelake.session import overriding
from hirelake.warehouse import BRONZE_TABLES, RELATION_LAYERS, Warehouse

log = logging.getLogger(__name__)

SANITY_CHECK_RELATIONS = (
    *BRONZE_TABLES,
    "clean_postings",
    "posting_anomalies",
    *(name for name, layer in RELATION_LAYERS.items() if layer == "gold"),
)
_READ_ERRORS = (PySparkException, Py4JJavaError)

# Disable predicate pushdown so the views can reuse one shuffle of the cleaned postings.
_NO_PUSHDOWN_CONF = {
    "spark.sql.optimizer.excludedRules": (
        "org.apache.spark.sql.catalyst.optimizer.PushDownPredicates"
    )
}


class RefreshStepError(RuntimeError):
    """Raised when a refresh step fails. Earlier steps stay committed and later ones do not run."""

    def __init__(self, step: str):
        super().__init__(f"the refresh stopped at this step: {step}")
        self.step = step


class UnreadableRelationsError(RuntimeError):
    """Raised when published tables or views cannot be read."""

    def __init__(self, relations: Sequence[str]):
        super().__init__(f"cannot read {', '.join(relations)}")
        self.relations = list(relations)


def refresh(
    warehouse: Warehouse,
    deliveries: DataFrame,
    responses: DataFrame | None,
    boards: DataFrame,
    as_of: date | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Set up, publish the views, load both sources, and return the row count of every relation.

    If ``responses`` is None, the board feeds are fetched after the history is loaded.
    """
    with _refresh_step("set up layers"):
        warehouse.set_up()
    with _refresh_step("publish views"):
        warehouse.publish_views(as_of)
    with _refresh_step("load history"):
        ingest_history(warehouse, deliveries, date_formats)
    if responses is None:
        with _refresh_step("fetch feeds"):
            fetch_feeds(warehouse, boards)
            responses = read_saved_responses(warehouse)
    with _refresh_step("load current jobs"):
        ingest_current(warehouse, responses, boards)
    with _refresh_step("count rows"):
        return row_counts(warehouse, list(RELATION_LAYERS))


def validate(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Publish views over the stored bronze tables and report which main relations have rows."""
    warehouse.set_up()
    warehouse.publish_views(as_of)
    return row_counts(warehouse, SANITY_CHECK_RELATIONS).withColumn(
        "has_rows", F.col("row_count") > 0
    )


def row_counts(warehouse: Warehouse, relations: Sequence[str]) -> DataFrame:
    """Count each relation's rows via its published name and store the counts in the audit layer."""
    try:
        counts = union_all(_row_count(warehouse, relation) for relation in relations)
        with overriding(warehouse.spark, _NO_PUSHDOWN_CONF):
            counts = warehouse.table("audit", "row_counts").replace(counts)
    except _READ_ERRORS as error:
        unreadable = [
            relation for relation in relations if not _is_readable(warehouse, relation)
        ]
        if not unreadable:
            raise
        raise UnreadableRelationsError(unreadable) from error
    counts_by_relation = dict(counts.select("relation_name", "row_count").collect())
    for relation in relations:
        log.info(
            "%s %s has %d rows",
            RELATION_LAYERS[relation],
            relation,
            counts_by_relation[relation],
        )
    return counts


def _row_count(warehouse: Warehouse, relation: str) -> DataFrame:
    return warehouse.read(relation).agg(
        F.lit(RELATION_LAYERS[relation]).alias("layer"),
        F.lit(relation).alias("relation_name"),
        F.count("*").alias("row_count"),
    )


def _is_readable(warehouse: Warehouse, relation: str) -> bool:
    try:
        warehouse.read(relation).count()
    except _READ_ERRORS as error:
        log.error("cannot read %s: %s", warehouse.sql_name(relation), error)
        return False
    return True


@contextmanager
def _refresh_step(name: str) -> Iterator[None]:
    log.info("step started: %s", name)
    try:
        yield
    except Exception as error:
        log.error("step failed: %s", name)
        raise RefreshStepError(name) from error
