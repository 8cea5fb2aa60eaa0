"""Compact the bronze tables and cluster them for data skipping on date and job id lookups."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import compute_checksum
from hirelake.schema import DATE_COLUMNS, RAW_CURRENT, RAW_HISTORY
from hirelake.storage import files
from hirelake.storage.versions import Snapshot
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)

LOOKUP_COLUMNS = {
    RAW_HISTORY: ("open_date", "close_date"),
    RAW_CURRENT: ("job_id", "open_date"),
}
ROWS_PER_FILE = 2_000_000

# With five stripes of five files each, a lookup on either column skips about 80% of the files.
_MIN_FILES = 25


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted files do not match the table's row count or checksum."""


def compact_bronze(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact both bronze tables, committing each only if its row count and checksum match."""
    for name, columns in LOOKUP_COLUMNS.items():
        table = warehouse.table("bronze", name)
        current = table.snapshot()
        checksum = compute_checksum(current.read())
        n_files = max(_MIN_FILES, checksum[0] // rows_per_file)
        staged = table.stage(in_tiles(current.read(), *columns, n_files))
        if compute_checksum(staged.read()) != checksum:
            raise CompactionMismatchError(
                f"rewriting {name} changed its rows; it keeps its old files"
            )
        log.info(
            "%s had %d files of %d bytes, and has %d of %d",
            name,
            *_file_count_and_size(current),
            *_file_count_and_size(staged),
        )
        warehouse.commit_bronze(name, staged.location)


def in_tiles(rows: DataFrame, first: str, second: str, n_tiles: int) -> DataFrame:
    """Cluster rows on two columns into evenly sized partitions using sort-tile-recursive (STR).

    Rows are split into stripes by quantiles of ``first``, and each stripe is ordered by ``second``.
    The sort direction alternates, so a tile that spans two stripes still covers a narrow range.
    """
    n_stripes = math.isqrt(n_tiles)
    percentiles = [i / n_stripes for i in range(1, n_stripes)]
    bounds = (
        rows.agg(F.approx_percentile(_as_bigint(first), percentiles)).first()[0] or []
    )
    lower_bounds = F.filter(
        F.lit(bounds).cast("array<bigint>"), lambda bound: bound < _as_bigint(first)
    )
    stripe_id = F.when(F.isnotnull(first), F.size(lower_bounds)).otherwise(-1)
    sort_key = F.when(stripe_id % 2 == 0, _as_bigint(second)).otherwise(
        F.bitwise_not(_as_bigint(second))
    )
    partitioned_df = rows.repartitionByRange(
        n_tiles, stripe_id, sort_key, first, F.xxhash64(*rows.columns)
    )
    return partitioned_df.sortWithinPartitions(first, second)


def _as_bigint(name: str) -> Column:
    return (F.unix_date(name) if name in DATE_COLUMNS else F.col(name)).cast("bigint")


def _file_count_and_size(snapshot: Snapshot) -> tuple[int, int]:
    return len(snapshot.read().inputFiles()), files.get_size_bytes(
        snapshot.spark, snapshot.location
    )
