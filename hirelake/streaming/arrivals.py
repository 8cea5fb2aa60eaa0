"""Parquet streaming sources for incoming files and for backfills that replay stored tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.storage.scratch import create_scratch_folder


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they land in a folder, reading each file once."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``n_batches`` micro-batches.

    The table is read in place, unless it has fewer files than batches. In that case it is first
    repartitioned into a scratch folder.
    """
    df = spark.read.schema(schema).parquet(path)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        path = f"{create_scratch_folder(spark)}/arrivals"
        n_files = n_batches * max(df.rdd.getNumPartitions(), 2)
        df.repartition(n_files).write.parquet(path)
    return read_folder_stream(spark, path, schema, ceil(n_files / n_batches))
