"""Job-level notices, emitted and retracted as responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.functions.parsing import parse_id
from hirelake.operators.cleaning import normalize
from hirelake.operators.frames import compute_checksum, filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.sources import feeds
from hirelake.storage.buckets import BucketedTable
from hirelake.streaming import transitions
from hirelake.streaming.base import MicroBatchJob, apply_stateful_transition
from hirelake.tracking.sightings import JOB_KEY


class JobClosures(MicroBatchJob):
    """Detect jobs removed from their board, retracting the closure if a job reappears.

    Per-board state holds the timestamps of usable responses and when each job was last seen.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._closures = self.table("closures", JOB_KEY)

    def prepare(self, source: DataFrame) -> DataFrame:
        job_ids = F.array_compact(F.transform("jobs.id", parse_id))
        ok_responses = feeds.parse_responses(source).filter(feeds.is_ok())
        return apply_stateful_transition(
            ok_responses.select(
                "board_id", F.unix_micros("fetched_at"), "response_id", job_ids
            ),
            transitions.revise_closures,
            transitions.CLOSURES_STATE_SCHEMA,
            transitions.CLOSURE_CHANGES_SCHEMA,
        )

    def update(self, batch: DataFrame, revision: int) -> None:
        closures = batch.filter("closed").select(
            *JOB_KEY,
            F.timestamp_micros("last_seen").alias("last_seen"),
            utc_date(F.timestamp_micros("missed")).alias("close_date"),
        )
        self._closures.upsert(
            revision, closures, touched=batch.filter(~F.col("closed"))
        )

    def read(self) -> DataFrame:
        return self._closures.read()


class JobAlerts(MicroBatchJob):
    """Alert on listed jobs that are missing from a static history table or already closed in it.

    State holds each job's first listing per day. Each batch reads only the history buckets for
    its job ids. Restarting with a different history table raises an error.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        n_rows, _ = self.pin("history", compute_checksum(history))
        history_by_job = normalize(filter_not_null(history, "job_id")).groupBy("job_id")
        known_jobs = history_by_job.agg(
            F.max("close_date").alias("last_close"), F.lit(True).alias("known")
        )
        self._known_jobs = BucketedTable(
            known_jobs, "job_id", f"{folder}/known_jobs", n_rows
        )
        self._alerts = self.log("alerts")

    def prepare(self, source: DataFrame) -> DataFrame:
        postings = feeds.extract_postings(
            feeds.parse_responses(source).filter(feeds.is_ok())
        )
        return (
            filter_not_null(postings, "job_id")
            .groupBy(*JOB_KEY, utc_date("fetched_at").alias("day"))
            .agg(F.min("fetched_at").alias("first_raised"))
        )

    def update(self, batch: DataFrame, revision: int) -> None:
        alert_type = F.when(F.isnull("known"), "new").when(
            F.col("day") > F.col("last_close"), "listed_after_close"
        )
        enriched = lookup_join(batch, self._known_jobs.around(batch), ["job_id"])
        alerts = enriched.select(
            *JOB_KEY, alert_type.alias("alert"), "first_raised", "last_close"
        )
        self._alerts.append(
            revision, _get_earliest_alerts(filter_not_null(alerts, "alert"))
        )

    def read(self) -> DataFrame:
        return _get_earliest_alerts(self._alerts.changes())


def _get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("first_raised", "last_close"))
    return alerts.groupBy(*JOB_KEY, "alert").agg(*min_exprs)
