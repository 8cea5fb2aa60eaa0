"""Silver and gold views maintained incrementally from streams."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hirelake.functions.dates import month_start, has_no_close_date
from hirelake.operators.cleaning import fill_missing_labels, normalize
from hirelake.operators.frames import compute_checksum, union_all
from hirelake.operators.joins import anti_join
from hirelake.plans import gold, silver
from hirelake.schema import POSTING_SCHEMA, POSTING_COLUMNS
from hirelake.sources import feeds
from hirelake.storage.buckets import BucketedTable
from hirelake.storage.revisions import sum_deltas
from hirelake.streaming import transitions
from hirelake.streaming.base import (
    MicroBatchJob,
    StreamingJob,
    apply_stateful_transition,
)

_MARKET_KEY = ["department", "location"]


class CleanPostings(StreamingJob):
    """Append cleaned postings, deduplicated across batches and sources."""

    def prepare(self, source: DataFrame) -> DataFrame:
        return silver.clean_postings(source)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/postings"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(POSTING_SCHEMA).parquet(f"{self.folder}/postings")


class RolesOverview(MicroBatchJob):
    """Maintain the gold roles overview from a static history table and a stream of responses.

    Each distinct cleaned row counts once while any source contains it. Per-board state holds the
    rows of the latest response, and per-row state holds timestamped additions and removals. The
    overview changes when a row's board count moves to or from zero, unless the row also exists in
    its history bucket. Restarting with a different history table or board list raises an error.
    """

    output_mode = "update"
    # Spark rejects chained stateful operators because a watermark could drop rows between them.
    # This query has no watermark, so the check is safe to disable.
    settings = MicroBatchJob.settings | {
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
    }

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, boards: DataFrame
    ):
        super().__init__(spark, folder)
        n_rows, _ = self.pin("history", compute_checksum(history))
        self.pin(
            "list of boards",
            compute_checksum(boards.select("board_id", "company_name")),
        )
        self._boards, self._overview = boards, self.log("overview")
        self._overview.append(0, gold.count_roles(silver.clean_postings(history)))
        # Listed jobs never have a close date, so they cannot match closed history rows.
        open_fingerprints = (
            _normalize_and_fingerprint(history)
            .filter(has_no_close_date())
            .select("fingerprint")
            .distinct()
        )
        self._history = BucketedTable(
            open_fingerprints, "fingerprint", f"{folder}/open_history", n_rows
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        ok_responses = feeds.parse_responses(source).filter(feeds.is_ok())
        listings = fill_missing_labels(
            _normalize_and_fingerprint(
                feeds.extract_postings(ok_responses, self._boards)
            ),
            *_MARKET_KEY,
        )
        response_columns = (
            "board_id",
            F.unix_micros("fetched_at").alias("fetched"),
            "response_id",
        )
        listings = listings.select(*response_columns, "fingerprint", *_MARKET_KEY)
        board_deltas = apply_stateful_transition(
            listings.mapInArrow(
                transitions.latest_listings, listings.schema.toNullable()
            ),
            transitions.revise_roles,
            transitions.ROLES_STATE_SCHEMA,
            transitions.ROLE_CHANGES_SCHEMA,
            mode="append",
        )
        return (
            board_deltas.withColumn("since", F.current_timestamp())
            .groupBy("fingerprint", *_MARKET_KEY)
            .agg(F.collect_list(F.struct("change", "since")).alias("moves"))
            .withColumn("now", F.current_timestamp())
        )

    def update(self, batch: DataFrame, revision: int) -> None:
        previous_deltas = F.filter("moves", lambda delta: delta.since != F.col("now"))
        net_change = _listed_flag(F.col("moves")) - _listed_flag(previous_deltas)
        batch = batch.select(
            "fingerprint", *_MARKET_KEY, net_change.alias("change")
        ).filter("change != 0")
        changes = anti_join(batch, self._history.around(batch), ["fingerprint"])
        open_roles = changes.withColumn("close_date", F.lit(None).cast("date"))
        self._overview.append(revision, gold.count_roles(open_roles, F.col("change")))

    def read(self) -> DataFrame:
        return sum_deltas(self._overview, _MARKET_KEY, size="total_roles")


class MonthlyActivity(MicroBatchJob):
    """Maintain the gold monthly report from a stream of raw postings.

    A late row can move its job's undated rows to an earlier month, so per-job state holds each
    month with the timestamp of the batch that added it. When a job's state changes, its previous
    counts are retracted and recomputed. ``as_of`` is the fallback date for jobs with no dates.
    Restarting with a different ``as_of`` raises an error.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, as_of: date):
        super().__init__(spark, folder)
        self._as_of = self.pin("report date", as_of)
        self._report = self.log("report")

    def prepare(self, source: DataFrame) -> DataFrame:
        activity_columns = {
            "month_start": month_start("open_date"),
            "has_closed": ~has_no_close_date(),
        }
        return (
            normalize(source)
            .withColumns(activity_columns)
            .select("job_id", *activity_columns)
            .dropDuplicates()
            .withColumn("since", F.current_timestamp())
            .groupBy("job_id")
            .agg(F.collect_list(F.struct(*activity_columns, "since")).alias("months"))
            .withColumn("now", F.current_timestamp())
        )

    def update(self, batch: DataFrame, revision: int) -> None:
        job_months = batch.select("job_id", "now", F.inline("months"))
        previous_counts = gold.count_monthly_activity(
            job_months.filter(F.col("since") != F.col("now")), self._as_of
        )
        negated_columns = {
            name: -F.col(name)
            for name in previous_counts.columns
            if name != "month_start"
        }
        deltas = [
            gold.count_monthly_activity(job_months, self._as_of),
            previous_counts.withColumns(negated_columns),
        ]
        self._report.append(revision, union_all(deltas))

    def read(self) -> DataFrame:
        return sum_deltas(self._report, ["month_start"], size="entries").drop("entries")


def _listed_flag(deltas: Column) -> Column:
    """Return 1 if any board lists the role after applying the deltas, otherwise 0."""
    board_count = F.aggregate(
        deltas, F.lit(0).cast("long"), lambda acc, delta: acc + delta.change
    )
    return (board_count > 0).cast("long")


def _normalize_and_fingerprint(postings: DataFrame) -> DataFrame:
    fingerprint = F.md5(F.to_json(F.struct(*POSTING_COLUMNS)))
    return normalize(postings).withColumn("fingerprint", fingerprint)
