"""Detect and rank anomalies among postings that pass all data quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import quality_rules
from hirelake.functions.dates import days_to_fill
from hirelake.functions.occupations import occupation
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.operators.sequences import with_preceding_sum
from hirelake.schema import POSTING_COLUMNS
from hirelake.storage.scratch import materialize

_PEER_GROUP_KEY = ("trait", "peers")
_OBSERVATION_KEY = (*_PEER_GROUP_KEY, "value")

# Divide text lengths by this before bucketing, so a short title like "Welder" is not an outlier.
_LONG_WORD_LENGTH = 16


def detect_anomalous_postings(
    clean_postings: DataFrame, min_bits: float = 8.0
) -> DataFrame:
    """Return valid postings with a feature value that is rare in their peer group, highest score first.

    A feature's surprisal is the log2 ratio of the typical value count in its peer group to the count
    of its own value, so 8 bits means 256 times rarer. Small or highly varied peer groups yield low
    surprisal. ``score`` sums the surprisals of at least ``min_bits``, and ``reasons`` lists those
    features by descending surprisal. Tied scores share a ``review_rank``.
    """
    postings = materialize(
        clean_postings.withColumns(quality_rules.rule_flag_columns())
        .filter(~quality_rules.has_any_issue())
        .select(*POSTING_COLUMNS, occupation(F.col("title")).alias("role"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    features = _build_features()
    feature_structs = (
        _build_observation(index, *feature)
        for index, feature in enumerate(features.values())
    )
    observations = filter_not_null(
        postings.select("row", F.inline(F.array(*feature_structs))), "value"
    )
    rare_values = materialize(
        _compute_surprisal(observations).filter(F.col("bits") >= min_bits)
    )

    reason = F.struct("bits", F.get(F.lit(list(features)), "trait").alias("name"))
    reasons = F.array_join(
        F.sort_array(F.collect_list(reason), asc=False)["name"], ", "
    )
    scored = materialize(
        lookup_join(observations, rare_values, _OBSERVATION_KEY, "inner")
        .groupBy("row")
        .agg(F.round(F.sum("bits"), 2).alias("score"), reasons.alias("reasons"))
    )
    return (
        lookup_join(scored, _rank_scores(scored), ["score"])
        .join(postings, "row")
        .select("review_rank", "score", "reasons", *POSTING_COLUMNS)
        .orderBy("review_rank", *POSTING_COLUMNS)
    )


def _build_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature's display name to its peer group key and numeric value expression."""
    global_group = F.lit("")
    company = F.col("company_name")
    role = F.col("role")

    def log2_bucket(value: Column) -> Column:
        return F.floor(F.log2(value + 1))

    def length_bucket(col_name: str) -> Column:
        return log2_bucket(F.length(col_name) / _LONG_WORD_LENGTH)

    return {
        "opening year": (global_group, F.year("open_date")),
        "days open": (global_group, log2_bucket(days_to_fill())),
        "days open for the role": (role, log2_bucket(days_to_fill())),
        "title length": (global_group, length_bucket("title")),
        "address length": (global_group, length_bucket("absolute_url")),
        "id length for the company": (
            company,
            F.length(F.col("job_id").cast("string")),
        ),
        "site for the company": (
            company,
            F.xxhash64(F.substring_index("absolute_url", "/", 3)),
        ),
        "department for the role": (role, F.xxhash64(F.lower("department"))),
        "location for the company": (company, F.xxhash64(F.lower("location"))),
    }


def _build_observation(feature_index: int, peer_group: Column, value: Column) -> Column:
    return F.struct(
        F.lit(feature_index).alias("trait"),
        F.xxhash64(peer_group).alias("peers"),
        value.cast("bigint").alias("value"),
    )


def _compute_surprisal(observations: DataFrame) -> DataFrame:
    counts = observations.groupBy(*_OBSERVATION_KEY).count()
    typical_count = F.sum(F.pow("count", 2)) / F.sum("count")
    baselines = counts.groupBy(*_PEER_GROUP_KEY).agg(typical_count.alias("typical"))
    surprisal = F.log2(F.col("typical") / F.col("count"))
    return lookup_join(counts, baselines, _PEER_GROUP_KEY).select(
        *_OBSERVATION_KEY, surprisal.alias("bits")
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    score_counts = scored.groupBy("score").count().withColumn("calm", -F.col("score"))
    cumulative_counts = with_preceding_sum(
        score_counts,
        "odder",
        F.col("count"),
        keys=[],
        order=["calm"],
        block=F.floor("calm"),
    )
    return cumulative_counts.select("score", (F.col("odder") + 1).alias("review_rank"))
