"""Streaming monitors for job-board API responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import quality_rules
from hirelake.functions.dates import epoch_hour
from hirelake.sources import feeds
from hirelake.storage.revisions import sum_deltas
from hirelake.streaming import transitions
from hirelake.streaming.base import MicroBatchJob, apply_stateful_transition

LATENESS_THRESHOLD = timedelta(hours=24)


class FeedHealth(MicroBatchJob):
    """Count responses by UTC hour and outcome, routing late arrivals to the ``late`` table.

    Lateness is the delay between ``fetched_at`` and ``landed_at``. A watermark would make it
    depend on arrival order, and would leave the final windows unemitted when the stream ends.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.late = self.table("late", ["response_id"])
        self._hours = self.log("hours")

    def prepare(self, source: DataFrame) -> DataFrame:
        return feeds.audit_responses(source)

    def update(self, batch: DataFrame, revision: int) -> None:
        delay_micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
        is_late = delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
        outcome = F.when(~is_late, F.col("outcome"))
        hourly_counts = batch.groupBy(
            F.window("fetched_at", "1 hour").start.alias("hour_start")
        ).agg(
            F.count_if(outcome == feeds.OK).alias("ok_responses"),
            F.count_if(outcome == feeds.EMPTY).alias("empty_responses"),
            F.count_if(outcome.isin(*feeds.FAILURE_OUTCOMES)).alias("failed_responses"),
            F.count_if(is_late).alias("late_responses"),
            F.zeroifnull(F.sum(F.when(~is_late, F.col("jobs_listed")))).alias(
                "jobs_listed"
            ),
            F.count("*").alias("responses"),
        )
        self.late.upsert(revision, batch.filter(is_late))
        self._hours.append(revision, hourly_counts)

    def read(self) -> DataFrame:
        return sum_deltas(self._hours, ["hour_start"], size="responses").drop(
            "responses"
        )


class FeedQuality(MicroBatchJob):
    """Track each quality rule's violation rate over 7-day windows starting at every UTC midnight.

    The stream counts each job once, in a daily aggregate. Only those daily rows are expanded into
    sliding windows.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, boards: DataFrame):
        super().__init__(spark, folder)
        self._boards = boards
        self._weeks = self.table("weeks", ["period_start"])

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            feeds.extract_listed_jobs(source, self._boards)
            .withColumns(quality_rules.rule_flag_columns())
            .groupBy(F.window("fetched_at", "1 day").start.alias("day"))
            .agg(F.count("*").alias("listed_rows"), *quality_rules.violation_counts())
        )

    def update(self, batch: DataFrame, revision: int) -> None:
        weekly_violations = (
            batch.groupBy(
                F.window("day", "7 days", "1 day").start.alias("period_start")
            )
            .agg(*(F.sum(name).alias(name) for name in batch.columns if name != "day"))
            .select(
                "period_start",
                "listed_rows",
                F.inline(quality_rules.violations_by_rule()),
            )
            .select("period_start", "rule_number", "listed_rows", "failed_rows")
            .withColumn("failed_share", F.col("failed_rows") / F.col("listed_rows"))
        )
        self._weeks.upsert(revision, weekly_violations)

    def read(self) -> DataFrame:
        return self._weeks.read()


class FailureBursts(MicroBatchJob):
    """Detect outages by grouping each board's failed requests into bursts with a one-hour gap.

    A session window would either drop late failures or re-emit every burst in each batch.
    Instead, bursts are kept in per-board state and each batch writes only those that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._bursts = self.table("bursts", ["board_id", "first_failure"])

    def prepare(self, source: DataFrame) -> DataFrame:
        time_columns = {
            "fetched": F.unix_micros("fetched_at"),
            "hour": epoch_hour("fetched_at"),
        }
        failure_spans = (
            feeds.get_response_outcomes(source)
            .filter(F.col("outcome").isin(*feeds.FAILURE_OUTCOMES))
            .dropDuplicates(["response_id"])
            .withColumns(time_columns)
            .select("board_id", *time_columns)
            .mapInArrow(transitions.hourly_spans, transitions.BURST_CHANGES_SCHEMA)
        )
        return apply_stateful_transition(
            failure_spans,
            transitions.revise_bursts,
            transitions.BURSTS_STATE_SCHEMA,
            transitions.BURST_CHANGES_SCHEMA,
        )

    def update(self, batch: DataFrame, revision: int) -> None:
        bounds = (
            F.timestamp_micros(bound).alias(f"{bound}_failure")
            for bound in ("first", "last")
        )
        changes = batch.select("board_id", *bounds, "failures")
        self._bursts.upsert(
            revision, changes.filter(F.col("failures") > 0), touched=changes
        )

    def read(self) -> DataFrame:
        return self._bursts.read()
