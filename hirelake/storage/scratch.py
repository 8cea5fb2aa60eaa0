"""Intermediate results on shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hirelake.storage import files


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_get_checkpoint_root(spark).rstrip('/')}/hirelake-{uuid4().hex}"
    files.create_folder(spark, folder, transient=True)
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Parquet is used rather than ``checkpoint()`` so that downstream steps can prune columns and
    the optimizer has accurate size statistics when choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def pin_file_splits(rows: DataFrame) -> DataFrame:
    """Pin a DataFrame's input file splits without computing or storing its rows.

    Spark otherwise replans the splits for every action, based on the current config and core count.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
