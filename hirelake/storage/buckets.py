"""A write-once bucketed table for looking up a few keys without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.storage import files

ROWS_PER_BUCKET = 200_000

_MAX_BUCKETS = 1 << 16


class BucketedTable:
    """A table hash-partitioned by key. The bucket count scales with the expected row count."""

    def __init__(self, rows: DataFrame, key: str, folder: str, expected_rows: int):
        n_buckets = min(expected_rows // ROWS_PER_BUCKET + 1, _MAX_BUCKETS)
        self._bucket = F.pmod(F.hash(key), F.lit(n_buckets))
        bucketed_df = rows.withColumn("bucket", self._bucket)
        files.write_parquet_if_absent(
            bucketed_df.repartition("bucket"), folder, ["bucket"]
        )
        self._rows = rows.sparkSession.read.schema(bucketed_df.schema).parquet(folder)

    def around(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys`` hash to, pruning the other buckets."""
        buckets = [
            bucket for (bucket,) in keys.select(self._bucket).distinct().collect()
        ]
        return self._rows.filter(F.col("bucket").isin(buckets)).drop("bucket")
