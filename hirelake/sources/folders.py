"""Read files in landing directories as delivery and response DataFrames.

Files are discovered recursively. A ``board_id=<number>`` directory in a file's path sets its board
id, which defaults to 0. A ``delivery=<anything>`` directory is excluded from the file name, so a
redelivery can be stored alongside the delivery it replaces. A file's modification time is used as
its delivery or fetch timestamp.

Extension matching is case-insensitive. Files with other extensions are skipped, and Spark cannot
read files whose name or directory starts with "_" or ".". Batch reads return these files with null
content so that they appear in audits.
"""

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.functions.csv_text import QUOTE_OPTIONS
from hirelake.storage import files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BOARD_FOLDER_PATTERN = r"/board_id=(-?\d+)/"
_PARTITION_FOLDER_PATTERN = r"(?<![^/])(?:board_id|delivery)=[^/]*/"
_HIDDEN_PATH_PATTERN = r"(?<![^/])[_.]"
_MARKER_FILE_PATTERN = r"(?<![^/])_SUCCESS\z|\.crc\z"


def read_deliveries(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read each ``.csv`` file under ``landing_dir`` as one delivery."""
    return _read_files(spark, landing_dir, "csv", streaming).select(
        _file_id().alias("file_id"),
        _board_id().alias("board_id"),
        F.regexp_replace(
            _relative_path(spark, landing_dir), _PARTITION_FOLDER_PATTERN, ""
        ).alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        _decode_content().alias("csv_text"),
    )


def read_responses(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read each ``.json`` file under ``landing_dir`` as one successful response."""
    return _read_files(spark, landing_dir, "json", streaming).select(
        _file_id().alias("response_id"),
        _board_id().alias("board_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("modificationTime").alias("landed_at"),
        F.lit(200).alias("http_status"),
        _decode_content().alias("body_text"),
    )


def read_reference_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a manually maintained table, such as the boards, from a ``.csv`` file or Parquet."""
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST", **QUOTE_OPTIONS
        )
    return reader.parquet(path)


def _read_files(
    spark: SparkSession, landing_dir: str, extension: str, streaming: bool
) -> DataFrame:
    reader = (
        (spark.readStream if streaming else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in extension)
    loaded_files = reader.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{extension_glob}"
    ).load(landing_dir)
    if streaming:
        return loaded_files

    # Add rows for the files Spark skips, which also include zero-byte files.
    relative_path = _relative_path(spark, landing_dir)
    is_empty = F.lower(relative_path).endswith(f".{extension}") & ~relative_path.rlike(
        _HIDDEN_PATH_PATTERN
    )
    listed_files = files.list_files_recursive(spark, landing_dir).filter(
        ~relative_path.rlike(_MARKER_FILE_PATTERN)
    )
    skipped_files = listed_files.subtract(loaded_files.select("path")).withColumn(
        "content", F.when(is_empty, b"")
    )
    return loaded_files.unionByName(skipped_files, allowMissingColumns=True)


def _relative_path(spark: SparkSession, landing_dir: str) -> Column:
    root = urlsplit(files.qualify_path(spark, landing_dir), allow_fragments=False).path
    return F.regexp_replace("path", rf"\A[^/]*(?://[^/]*)?{re.escape(root)}/", "")


def _file_id() -> Column:
    return F.xxhash64("path", "modificationTime")


def _board_id() -> Column:
    raw_id = F.get(F.regexp_extract_all("path", F.lit(_BOARD_FOLDER_PATTERN)), 0)
    return F.coalesce(raw_id.try_cast("bigint"), F.lit(0))


def _decode_content() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))
