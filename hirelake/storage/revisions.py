"""Merge-on-read output tables. Jobs append their changes without reading existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.joins import semi_join
from hirelake.storage import files

REVISION_COLUMN = "revision"
_TOMBSTONE_COLUMN = "_removed"


class ChangeLog:
    """A Parquet table partitioned by revision. Appending an existing revision is a no-op."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def append(self, revision: int, changes: DataFrame) -> None:
        """Append a revision's rows atomically."""
        files.write_parquet_if_absent(
            changes, f"{self.path}/{REVISION_COLUMN}={revision}"
        )

    def last_revision(self) -> int:
        """Return the latest revision number, or 0 if there is none."""
        entries = (
            name.partition("=")
            for name in files.list_entry_names(self.spark, self.path)
        )
        return max(
            (int(value) for column, _, value in entries if column == REVISION_COLUMN),
            default=0,
        )

    def changes(self) -> DataFrame:
        """Return all appended rows, each with its ``revision``."""
        return self.spark.read.parquet(self.path)


class KeyedTable(ChangeLog):
    """A table in which each revision replaces all rows for the keys it contains."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(
        self, revision: int, df: DataFrame, touched: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete keys found only in ``touched``."""
        changes = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if touched is not None:
            tombstones = touched.select(
                *self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(revision, changes)

    def read(self) -> DataFrame:
        """Return the rows from each key's latest revision, excluding tombstones."""
        changes = self.changes()
        latest_revisions = changes.groupBy(self.keys).agg(
            F.max(REVISION_COLUMN).alias(REVISION_COLUMN)
        )
        current_df = semi_join(
            changes.filter(~F.col(_TOMBSTONE_COLUMN)),
            latest_revisions,
            latest_revisions.columns,
        )
        return current_df.drop(_TOMBSTONE_COLUMN, REVISION_COLUMN)


def sum_deltas(log: ChangeLog, keys: Sequence[str], size: str) -> DataFrame:
    """Sum a log of signed deltas by key, keeping keys whose ``size`` column total is positive."""
    changes = log.changes().drop(REVISION_COLUMN)
    sums = (F.sum(name).alias(name) for name in changes.columns if name not in keys)
    return changes.groupBy(*keys).agg(*sums).filter(F.col(size) > 0)
