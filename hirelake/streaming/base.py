"""Base classes that handle startup and restart recovery for streaming jobs.

Keyed state lives in Spark's state store, and batches only append to the job's tables, so cost
scales with batch size rather than table size. Spark replays incomplete micro-batches, so writes
are idempotent: each is numbered by its batch, and the tables ignore duplicates.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hirelake.session import overriding
from hirelake.storage import files
from hirelake.storage.revisions import ChangeLog, KeyedTable
from hirelake.storage.scratch import cached

AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# These jobs accept arbitrarily late data, so their state cannot expire. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_Value = TypeVar("_Value")


class InputChanged(RuntimeError):
    """Raised when a job cannot resume because its results were built with a different pinned input."""


class StreamingJob(ABC):
    """A job that maintains tables under one folder and resumes from its checkpoint there."""

    output_mode = "append"
    settings = _STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, source: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the streaming query. ``trigger`` holds keyword arguments for Spark's ``trigger()``."""
        missing_settings = {
            k: v for k, v in self.settings.items() if not self.spark.conf.get(k, None)
        }
        writer = (
            self.sink(self.prepare(source))
            .outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with overriding(self.spark, missing_settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(source).awaitTermination()
        return self.read()

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before it reaches the sink."""
        return source

    @abstractmethod
    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return the writer for the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""


class MicroBatchJob(StreamingJob):
    """A streaming job that writes one revision per micro-batch. Revision 0 is for the initial load."""

    @abstractmethod
    def update(self, batch: DataFrame, revision: int) -> None:
        """Apply one micro-batch. Implementations must be idempotent."""

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._apply)

    def table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return the named output table, which batches upsert into by key."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)

    def log(self, name: str) -> ChangeLog:
        """Return the named append-only output table."""
        return ChangeLog(self.spark, f"{self.folder}/{name}")

    def pin(self, name: str, value: _Value) -> _Value:
        """Record a fixed input, or raise ``InputChanged`` if it differs from an earlier run."""
        path = f"{self.folder}/pinned/{name}"
        if not files.exists(self.spark, path):
            files.write_text_atomic(self.spark, path, str(value))
        if files.read_text(self.spark, path) != str(value):
            raise InputChanged(
                f"{self.folder} was built with another {name}; use a new folder"
            )
        return value

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Force evaluation: a replay may skip every write, but Spark only commits state when it
        # computes the batch.
        with cached(batch):
            batch.count()
            self.update(batch, batch_id + 1)


def apply_stateful_transition(
    df: DataFrame,
    transition: Callable,
    state_schema: str,
    output_schema: str,
    mode: str = "update",
) -> DataFrame:
    """Apply a state transition to a stream keyed by its first column and return the emitted changes.

    Downstream streaming aggregations are only supported when ``mode`` is "append".
    """
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    grouped = renamed_df.groupBy(renamed_df.columns[0])
    return grouped.applyInPandasWithState(
        transition, output_schema, state_schema, mode, "NoTimeout"
    )
