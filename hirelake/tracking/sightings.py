"""Derive job changes and close dates from sightings (a job's appearances in board responses).

A usable response is a full snapshot of its board, so a job missing from the next usable response
has been removed. Failed and empty responses are inconclusive and are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import epoch_hour, utc_date
from hirelake.operators.frames import filter_not_null, get_latest_records, union_all
from hirelake.operators.sequences import with_lead
from hirelake.sources.feeds import LISTING_COLUMNS, RESPONSE_ORDER, extract_listed_jobs

JOB_KEY = ("board_id", "job_id")
TRACKED_COLUMNS = ("title", "department", "location", "open_date")


def get_first_listings(
    responses: DataFrame, watched: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the first listing per job id in each usable response, with the ``watched`` columns.

    Listings with a null id are treated as one job, so every usable response is represented.
    Downstream functions scan the result more than once, so materialize or cache it first.
    """
    listings = extract_listed_jobs(responses).select(
        *LISTING_COLUMNS, "job_id", *watched
    )
    return get_latest_records(
        listings, ["response_id", "job_id"], [-F.col("job_position")]
    )


def snapshots(listings: DataFrame) -> DataFrame:
    """Return one row per usable response in ``listings``."""
    return listings.filter(F.col("job_position") == 1).select(
        "board_id", *RESPONSE_ORDER
    )


def get_next_responses(board_snapshots: DataFrame) -> DataFrame:
    """Map each response to the timestamp and id of its board's ``next`` usable response.

    Responses with no successor are dropped.
    """
    with_next = with_lead(
        board_snapshots,
        "next",
        F.struct(*RESPONSE_ORDER),
        keys=["board_id"],
        order=RESPONSE_ORDER,
        block=epoch_hour("fetched_at"),
    )
    return filter_not_null(with_next, "next").select("response_id", "next")


def with_close_dates(
    last_sightings: DataFrame, board_snapshots: DataFrame
) -> DataFrame:
    """Add ``close_date``, the date of the first snapshot after each job's last ``response_id``."""
    return (
        last_sightings.join(get_next_responses(board_snapshots), "response_id", "left")
        .withColumn("close_date", utc_date("next.fetched_at"))
        .drop("next")
    )


def inferred_close_dates(listings: DataFrame) -> DataFrame:
    """Return when each job was first and last seen, and its close date if no longer listed."""
    jobs = (
        filter_not_null(listings, "job_id")
        .groupBy(*JOB_KEY)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("open_date").alias("open_date"),
            F.max(F.struct(*RESPONSE_ORDER))["response_id"].alias("response_id"),
        )
    )
    output_columns = ("first_seen", "last_seen", "open_date", "close_date")
    return with_close_dates(jobs, snapshots(listings)).select(*JOB_KEY, *output_columns)


def build_change_log(listings: DataFrame) -> DataFrame:
    """Return the jobs added, edited or removed between consecutive usable responses.

    Each listing is rekeyed to its board's next response for comparison. Grouping by response and
    job avoids skew when one board or job dominates.
    """
    group_keys = ("response_id", "job_id", "board_id", "fetched_at")
    current = filter_not_null(listings, "job_id").select(
        *group_keys, F.struct(*TRACKED_COLUMNS).alias("values")
    )
    previous = current.join(get_next_responses(snapshots(listings)), "response_id")
    paired = (
        union_all(
            [
                current.withColumn("is_new", F.lit(True)),
                previous.select(
                    *JOB_KEY, "next.*", "values", F.lit(False).alias("is_new")
                ),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("values"))).alias("old"),
            F.max(F.when(F.col("is_new"), F.col("values"))).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in TRACKED_COLUMNS
    )
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("edited")
    )
    return paired.filter(~old.eqNullSafe(new)).select(
        *group_keys,
        change_kind.alias("change_kind"),
        F.when(change_kind == "edited", F.concat_ws(", ", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def compute_relisting_rates(change_log: DataFrame) -> DataFrame:
    """Compute the rate at which removed jobs are relisted for each board in a change log.

    The higher a board's ``comeback_share``, the less reliable its inferred close dates are.
    """
    added_count, removed_count = (
        F.count_if(F.col("change_kind") == kind) for kind in ("added", "removed")
    )
    return (
        change_log.groupBy(*JOB_KEY)
        .agg(added_count.alias("stays"), removed_count.alias("ends"))
        .groupBy("board_id")
        .agg(
            F.count("*").alias("jobs_seen"),
            F.sum("ends").alias("removals"),
            F.sum(F.col("stays") - 1).alias("comebacks"),
        )
        .withColumn("comeback_share", F.try_divide("comebacks", "removals"))
    )
