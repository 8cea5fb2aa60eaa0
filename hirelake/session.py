"""Spark session setup."""

import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Java 17 takes its default charset from the locale, and reading JSON needs UTF-8.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JIT compiler skips longer methods, so Spark should split them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Views and micro-batches repeat the same stages, so let them reuse cached codegen classes.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``spark-submit`` sets master and resources."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def runs_on_executors(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
