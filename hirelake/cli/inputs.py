"""Readers for CLI inputs. Paths ending in ``.parquet`` are read as Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirelake.jobs.fetch import responses_folder
from hirelake.schema import (
    BOARD_SCHEMA,
    DELIVERY_SCHEMA,
    LABEL_RULE_SCHEMA,
    POSTING_SCHEMA,
    RESPONSE_SCHEMA,
)
from hirelake.sources import folders
from hirelake.streaming.arrivals import read_folder_stream
from hirelake.warehouse import Warehouse


def boards(warehouse: Warehouse, path: str) -> DataFrame:
    """Read the job board reference table."""
    return folders.read_reference_table(warehouse.spark, path, BOARD_SCHEMA)


def label_rules(warehouse: Warehouse, path: str) -> DataFrame:
    """Read the user-defined label normalization rules."""
    return folders.read_reference_table(warehouse.spark, path, LABEL_RULE_SCHEMA)


def deliveries(warehouse: Warehouse, path: str, streaming: bool = False) -> DataFrame:
    """Read deliveries from a Parquet table or a directory of CSV files."""
    if _is_parquet_path(path):
        return _read_parquet(warehouse, path, DELIVERY_SCHEMA, streaming)
    return folders.read_deliveries(warehouse.spark, path, streaming)


def responses(
    warehouse: Warehouse, path: str | None, streaming: bool = False
) -> DataFrame:
    """Read responses from a table or directory, defaulting to those fetched into the warehouse."""
    path = path or responses_folder(warehouse)
    if _is_parquet_path(path):
        return _read_parquet(warehouse, path, RESPONSE_SCHEMA, streaming)
    return folders.read_responses(warehouse.spark, path, streaming)


def postings(warehouse: Warehouse, path: str, streaming: bool = False) -> DataFrame:
    """Read raw postings from Parquet."""
    return _read_parquet(warehouse, path, POSTING_SCHEMA, streaming)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_parquet(
    warehouse: Warehouse, path: str, schema: StructType, streaming: bool
) -> DataFrame:
    if streaming:
        return read_folder_stream(warehouse.spark, path, schema)
    return warehouse.spark.read.schema(schema).parquet(path)
