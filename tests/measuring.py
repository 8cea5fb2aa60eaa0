"""Measure the I/O of a code block using Spark task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    """Shuffle write bytes and file input bytes, summed across tasks."""

    shuffled: int = 0
    read: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[IOMetrics]:
    """Measure a block's I/O in a local session. The yielded metrics are populated on exit."""
    before = _get_cumulative_io_metrics(spark)
    metrics = IOMetrics()
    yield metrics
    after = _get_cumulative_io_metrics(spark)
    metrics.shuffled, metrics.read = (
        after.shuffled - before.shuffled,
        after.read - before.read,
    )


def _get_cumulative_io_metrics(spark: SparkSession) -> IOMetrics:
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    executor_summary = spark_context.statusStore().executorSummary("driver")
    return IOMetrics(
        executor_summary.totalShuffleWrite(), executor_summary.totalInputBytes()
    )
