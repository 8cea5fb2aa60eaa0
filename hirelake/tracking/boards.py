"""Snapshot freshness metrics and point-in-time listings for job boards."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import get_latest_records
from hirelake.operators.joins import semi_join, lookup_join
from hirelake.schema import POSTING_COLUMNS
from hirelake.sources.feeds import RESPONSE_ORDER, is_ok, extract_listed_jobs


def compute_board_freshness(audit: DataFrame, boards: DataFrame) -> DataFrame:
    """Return each board's latest usable response and the number of unusable responses since.

    Failed and empty responses silently leave stale jobs listed. ``audit`` is scanned twice.
    """
    summary = audit.groupBy("board_id").agg(
        F.count("*").alias("responses"),
        F.max(F.struct(*RESPONSE_ORDER, "outcome")).alias("last"),
        F.max(F.when(is_ok(), F.struct(*RESPONSE_ORDER, "jobs_listed"))).alias(
            "last_ok"
        ),
    )
    last_ok = F.struct(*(f"last_ok.{name}" for name in RESPONSE_ORDER))
    counts_since_ok = (
        lookup_join(
            audit.filter(~is_ok()), summary.select("board_id", "last_ok"), ["board_id"]
        )
        .filter(F.isnull("last_ok") | (F.struct(*RESPONSE_ORDER) > last_ok))
        .groupBy("board_id")
        .agg(F.count("*").alias("responses_since_ok"))
    )
    return (
        boards.join(summary, "board_id", "left")
        .join(counts_since_ok, "board_id", "left")
        .select(
            "board_id",
            "company_name",
            "responses",
            F.col("last.outcome").alias("last_outcome"),
            F.col("last_ok.fetched_at").alias("last_ok_at"),
            F.col("last_ok.jobs_listed").alias("jobs_loaded"),
            "responses_since_ok",
        )
        .fillna(0, ["responses", "jobs_loaded", "responses_since_ok"])
    )


def get_listings_as_of(
    responses: DataFrame,
    audit: DataFrame,
    boards: DataFrame,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    """Return the job listings as of each cutoff, using only responses that landed before it.

    Responses are selected from ``audit`` alone, and each is parsed once even if it is the latest
    for several cutoffs.
    """
    candidates = (
        audit.filter(is_ok())
        .withColumn("known_at", F.explode(F.lit(list(cutoffs))))
        .filter(F.col("landed_at") < F.col("known_at"))
        .select("known_at", "board_id", *RESPONSE_ORDER)
    )
    latest_responses = get_latest_records(
        candidates, ["known_at", "board_id"], RESPONSE_ORDER
    ).drop("board_id", "fetched_at")
    jobs = extract_listed_jobs(
        semi_join(responses, latest_responses, ["response_id"]), boards
    )
    output_columns = ("known_at", "response_id", "job_position", *POSTING_COLUMNS)
    return jobs.join(latest_responses, "response_id").select(*output_columns)
