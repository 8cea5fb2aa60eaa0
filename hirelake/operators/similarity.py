"""Exact string similarity joins that avoid comparing every pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import trigrams
from hirelake.operators.frames import with_pushdown_barrier
from hirelake.operators.joins import semi_join, anti_join, lookup_join
from hirelake.storage.scratch import materialize

# For keys with at most this many right rows, checking all pairs is cheaper than a trigram index.
_SMALL_GROUP_ROWS = 200
FINGERPRINT_COLUMNS = ("size", "bits")


def find_similar_spellings(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_percent: int,
    condition: Column | None = None,
) -> DataFrame:
    """Join each left ``spelling`` to all similar, non-identical right spellings with the same keys.

    Adds ``other_spelling`` and ``similarity``, the Jaccard index of the two trigram sets. Results
    are exact. Candidates come from prefix filtering with length and position bounds (Xiao, Wang,
    Lin and Yu, 2008): with trigrams sorted rarest first, similar strings must share a trigram in
    their prefixes. A 64-bit fingerprint (Sandes, Teodoro and Melo, 2020) prunes most candidates
    during the join, and only the rest are verified. Keys with few right rows skip prefix filtering
    and apply the fingerprint filter to every pair.

    Other columns from both sides are preserved, and pairs that fail ``condition`` are not verified.
    Verification runs in the join task, so candidate pairs are never shuffled. Rows used on both
    sides or under multiple keys should be passed through ``with_fingerprints`` and materialized first.
    """
    condition = F.lit(True) if condition is None else condition
    match_args = (keys, min_percent, condition)
    if not keys:
        return _match_by_rare_trigrams(left, right, *match_args)
    hot_keys = materialize(
        right.groupBy(*keys).count().filter(F.col("count") > _SMALL_GROUP_ROWS)
    )
    if hot_keys.isEmpty():
        return _match_all_pairs(left, right, *match_args)
    cold_dfs = (anti_join(df, hot_keys, keys) for df in (left, right))
    hot_dfs = (materialize(semi_join(df, hot_keys, keys)) for df in (left, right))
    return _match_all_pairs(*cold_dfs, *match_args).unionByName(
        _match_by_rare_trigrams(*hot_dfs, *match_args)
    )


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Add each spelling's trigram count (``size``) and bitmap (``bits``), unless already present."""
    if set(FINGERPRINT_COLUMNS) <= set(df.columns):
        return df
    empty_bitmap = F.lit(0).cast("bigint")
    bitmap = F.aggregate(
        "pieces",
        empty_bitmap,
        lambda acc, trigram: acc.bitwiseXOR(_trigram_bit(trigram)),
    )
    tokenized = with_pushdown_barrier(df, {"pieces": trigrams(F.col("spelling"))})
    return with_pushdown_barrier(
        tokenized, {"size": F.size("pieces"), "bits": bitmap}
    ).drop("pieces")


def _match_all_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_percent: int,
    condition: Column,
) -> DataFrame:
    """Find matches by checking all left-right pairs within each key, shuffling each input row once."""
    left_trigrams = trigrams(F.col("spelling"))
    right_trigrams = trigrams(F.col("other_spelling"))
    max_overlap = F.least("size", "other_size", _overlap_upper_bound())
    candidates = (
        with_fingerprints(left)
        .join(
            _add_other_prefix(
                with_fingerprints(right), "spelling", *FINGERPRINT_COLUMNS
            ),
            [*keys],
        )
        .filter(condition & _meets_jaccard_threshold(max_overlap, min_percent))
        .filter(F.col("spelling") != F.col("other_spelling"))
    )
    pairs = with_pushdown_barrier(
        candidates, {"common": F.array_intersect(left_trigrams, right_trigrams)}
    )
    return _filter_similar_pairs(pairs, left, right, min_percent).distinct()


def _match_by_rare_trigrams(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_percent: int,
    condition: Column,
) -> DataFrame:
    """Join on prefix trigrams, deduplicating pairs by keeping the match on the rarest shared trigram."""
    spellings = left.select("spelling").unionByName(right.select("spelling")).distinct()
    encoded = materialize(_encode_trigrams_by_rarity(spellings))
    size, position = F.col("size"), F.col("place")
    prefix = F.slice(
        "pieces", 1, (size - F.ceil(size * min_percent / 100) + 1).cast("int")
    )

    def build_prefix_index(df: DataFrame) -> DataFrame:
        enriched = lookup_join(
            df.drop(*FINGERPRINT_COLUMNS).distinct(), encoded, ["spelling"]
        )
        return enriched.select("*", F.posexplode(prefix).alias("place", "piece"))

    right_index = _add_other_prefix(
        build_prefix_index(right), *encoded.columns, "place"
    )
    max_overlap = F.least(
        size - position,
        F.col("other_size") - F.col("other_place"),
        _overlap_upper_bound(),
    )
    previous_matches = F.get("pieces", position - 1) == F.get(
        "other_pieces", F.col("other_place") - 1
    )
    # The exploded index is much larger than its source files, so it must not be broadcast.
    candidates = (
        build_prefix_index(left)
        .join(right_index.hint("merge"), ["piece", *keys])
        .filter(condition & (F.col("number") != F.col("other_number")))
        .filter(
            ~previous_matches.eqNullSafe(True)
            & _meets_jaccard_threshold(max_overlap, min_percent)
        )
    )
    pairs = with_pushdown_barrier(
        candidates, {"common": F.array_intersect("pieces", "other_pieces")}
    )
    unique_pairs = pairs.filter(F.get("common", 0) == F.col("piece"))
    return _filter_similar_pairs(unique_pairs, left, right, min_percent)


def _encode_trigrams_by_rarity(spellings: DataFrame) -> DataFrame:
    """Assign each spelling a unique ID (``number``) and encode its trigrams as integers, rarest first."""
    unique_id = F.monotonically_increasing_id()
    spelling_ids = materialize(spellings.withColumn("number", unique_id))
    trigram_rows = spelling_ids.select(
        "number", F.explode(trigrams(F.col("spelling"))).alias("piece")
    )
    counts = materialize(
        trigram_rows.groupBy("piece").count().withColumn("code", unique_id)
    )
    return (
        lookup_join(trigram_rows, counts, ["piece"])
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "code")))["code"].alias(
                "pieces"
            ),
            F.bit_xor(_trigram_bit(F.col("piece"))).alias("bits"),
        )
        .withColumn("size", F.size("pieces"))
        .join(spelling_ids, "number")
    )


def _filter_similar_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame, min_percent: int
) -> DataFrame:
    """Return pairs that meet the Jaccard threshold, with both sides' columns and ``similarity``."""
    overlap = F.size("common")
    similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
    left = left.drop(*FINGERPRINT_COLUMNS)
    right = right.drop(*FINGERPRINT_COLUMNS)
    output_cols = dict.fromkeys(
        [*left.columns, *_add_other_prefix(right, "spelling").columns]
    )
    matches = pairs.filter(_meets_jaccard_threshold(overlap, min_percent))
    return matches.select(*output_cols, similarity.alias("similarity"))


def _add_other_prefix(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in col_names})


def _trigram_bit(trigram: Column) -> Column:
    """Hash a trigram to a single-bit mask. Shared trigrams cancel out when bitmaps are XORed."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(trigram), F.lit(64))
    )


def _overlap_upper_bound() -> Column:
    hamming_distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    return F.shiftright(F.col("size") + F.col("other_size") - hamming_distance, 1)


def _meets_jaccard_threshold(overlap: Column, min_percent: int) -> Column:
    union_size = F.col("size") + F.col("other_size") - overlap
    return overlap.cast("bigint") * 100 >= union_size.cast("bigint") * min_percent
