"""Join helpers for nullable and heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the N most frequent keys can be treated as hot. Any other key has less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000
_HOT_KEY_MIN_ROWS = 200
_ROWS_PER_TILE, _MAX_TILES = 10, 1000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality.

    No broadcast hint is added, so Spark broadcasts only if it determines that the table is small.
    Otherwise the null-safe comparison forces a separate shuffle on each side, even when the table
    was just aggregated by the same keys. Adaptive query execution (AQE) needs both shuffles to
    split a hot key across tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a bounded, broadcast-hinted set of the most frequent keys and their ``key_rows`` counts."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("key_rows"))
    hot_keys = counts.filter(F.col("key_rows") > _HOT_KEY_MIN_ROWS)
    return F.broadcast(hot_keys.orderBy(F.desc("key_rows"), *keys).limit(_MAX_HOT_KEYS))


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` that handles known key skew regardless of session configuration.

    Rows with hot keys use a broadcast join, so even exact duplicates cannot overload one task.
    Only the remaining rows are shuffled. ``df`` is scanned three times (once for its keys only),
    so it should be materialized first.
    """
    hot_keys = find_hot_keys(df, keys)
    hot_lookup = F.broadcast(semi_join(lookup_df, hot_keys, keys))
    hot_joined = lookup_join(semi_join(df, hot_keys, keys), hot_lookup, keys, how)
    return hot_joined.unionByName(
        lookup_join(anti_join(df, hot_keys, keys), lookup_df, keys, how)
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_by: str
) -> DataFrame:
    """Run an inner join, salting hot keys to spread many-to-many matches across tasks.

    For each hot key, left rows are salted by a hash of ``tile_by`` and right rows are replicated for
    every salt value. Small inputs can produce many pairs, so partitions are not coalesced by size.
    Key columns must have the same types on both sides.
    """
    # Count keys by hash to keep rows narrow. A collision only gives a key more salt values.
    left, right = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (left, right))
    hot_keys = find_hot_keys(
        left.select("_hash").union(right.select("_hash")), ["_hash"]
    )
    n_salts = F.least(
        F.ceil(F.coalesce("key_rows", F.lit(1)) / _ROWS_PER_TILE), F.lit(_MAX_TILES)
    )
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_join(df, hot_keys, ["_hash"])
            .withColumn("_tile", salt)
            .drop("_hash", "key_rows")
        )
        return salted.repartition(n_partitions, *keys, "_tile")

    row_salt = F.pmod(F.xxhash64(tile_by), n_salts)
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    joined = apply_salt(left, row_salt).join(
        apply_salt(right, F.explode(all_salts)), [*keys, "_tile"]
    )
    return joined.drop("_tile")


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``lookup_df``, using null-safe equality."""
    return lookup_join(df, lookup_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``lookup_df``, using null-safe equality."""
    return lookup_join(df, lookup_df.select(*keys), keys, "left_anti")
