"""PII detection by bootstrapped contextual extraction, using only DataFrame operations.

Valid e-mail addresses, IP addresses, card and phone numbers are the seeds. The words next to a
mention are its context patterns, such as "contact me at _". Patterns and values form a bipartite
graph that is scored iteratively: a pattern's confidence comes from its values, and a value gets
the decayed confidence of its best pattern. Discovered values then support further patterns.
"""

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.pii_mentions import FORMATS, IDENTIFIER, find_mentions, tokenize_words
from hirelake.operators.frames import union_all
from hirelake.operators.joins import semi_join, lookup_join
from hirelake.operators.sieve import Sieve
from hirelake.storage.scratch import materialize

KINDS = (*FORMATS, IDENTIFIER)

_PATTERN_KEYS = ["side", "phrase"]
_MIN_PROPAGATED_CONFIDENCE = 0.01


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for confidence propagation.

    A pattern is eligible if at least ``min_specificity`` of its phrase's occurrences in the corpus
    are next to a mention, which rules out "of the _". Its confidence is the summed confidence of
    its distinct values divided by (their count + 1). With at least ``min_support`` scored values
    and ``min_confidence``, it propagates ``decay`` times its confidence to its other values.
    Propagation runs until convergence, or for at most ``iterations`` steps if that is set.
    """

    iterations: int | None = None
    min_support: int = 3
    min_specificity: float = 0.25
    min_confidence: float = 0.5
    decay: float = 0.95


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (kind, start, end and confidence).

    Offsets are in code points and end-exclusive. Spans are sorted by kind, in ``KINDS`` order, then
    by start. Known formats have confidence 1. Every occurrence of a discovered value is tagged as
    an ``identifier``. ``seeds`` may supply additional known identifiers in a ``value`` column.

    Null and empty texts have no spans, and texts are never truncated. Null ids and duplicate rows
    each produce their own output row, and a repeated value supports a pattern only once. Empty
    input gives empty output. Other columns are ignored regardless of their names.
    """
    row_ids, mentions = find_mentions(documents)
    mentions = mentions.withColumn("instance", _instance_hash())
    format_matches = mentions.filter(F.col("kind") != IDENTIFIER).withColumn(
        "trust", F.lit(1.0)
    )
    all_seeds = union_all(
        df.select("value") for df in (format_matches, seeds) if df is not None
    )
    all_seeds = all_seeds.select(
        _instance_hash().alias("instance"), F.lit(1.0).alias("trust")
    ).distinct()
    scores = _propagate_confidence(
        _build_pattern_graph(documents, mentions, settings), all_seeds, settings
    )
    discovered = lookup_join(
        mentions.filter(F.col("kind") == IDENTIFIER), scores, ["instance"], "inner"
    )

    span = F.struct("kind", "start", "end", F.col("trust").alias("confidence")).alias(
        "span"
    )
    sortable_span = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
    spans = (
        format_matches.unionByName(discovered)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
    joined = row_ids.join(spans, "row", "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _build_pattern_graph(
    documents: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return distinct (pattern, ``instance``) edges for sufficiently specific patterns."""
    before, after = F.col("before"), F.col("after")
    patterns = F.array(
        _pattern("before", F.try_element_at(before, F.lit(-1))),
        _pattern("before", F.get(before, 0), F.get(before, 1)),
        _pattern("after", F.get(after, 0), F.get(after, 1)),
    )
    occurrences = mentions.select("instance", F.inline(F.array_compact(patterns)))
    edges = materialize(
        occurrences.groupBy(*_PATTERN_KEYS, "instance").agg(F.count("*").alias("uses"))
    )
    candidates = (
        edges.groupBy(*_PATTERN_KEYS)
        .agg(F.count("*").alias("instances"), F.sum("uses").alias("uses"))
        .filter(F.col("instances") > settings.min_support)
    )
    specific_patterns = candidates.join(
        _phrase_counts(documents, candidates), "phrase"
    ).filter(F.col("uses") >= settings.min_specificity * F.col("count"))
    return materialize(semi_join(edges.drop("uses"), specific_patterns, _PATTERN_KEYS))


def _phrase_counts(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each pattern's phrase across the corpus, filtering out others before the shuffle."""
    words = documents.select(tokenize_words(F.col("text")).alias("word"))
    bigrams = F.arrays_zip(
        "word", F.slice("word", 2, F.array_size("word")).alias("next")
    )
    phrases = F.array(
        F.xxhash64("word"), F.when(F.isnotnull("next"), F.xxhash64("word", "next"))
    )
    all_phrases = words.select(F.inline_outer(bigrams)).select(
        F.explode_outer(phrases).alias("phrase")
    )
    return (
        Sieve.of(patterns, ["phrase"]).split(all_phrases)[0].groupBy("phrase").count()
    )


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Iterate to convergence and return the ``trust`` of each seed and discovered ``instance``."""
    scores = materialize(seeds)
    total = scores.count()
    for _ in islice(count(), settings.iterations):
        reliable_patterns = (
            lookup_join(edges, scores, ["instance"])
            .groupBy(*_PATTERN_KEYS)
            .agg(
                F.count("trust").alias("support"),
                F.round(F.sum("trust") / (F.count("*") + 1), 9).alias("confidence"),
            )
            .filter(F.col("support") >= settings.min_support)
            .filter(F.col("confidence") >= settings.min_confidence)
        )
        propagated = lookup_join(
            edges, reliable_patterns, _PATTERN_KEYS, "inner"
        ).select("instance", (settings.decay * F.col("confidence")).alias("trust"))
        max_scores = (
            scores.union(propagated)
            .groupBy("instance")
            .agg(F.max("trust").alias("trust"))
        )
        scores = materialize(max_scores)
        previous_total = total
        total = scores.agg(F.zeroifnull(F.sum("trust"))).first()[0]
        if total < previous_total + _MIN_PROPAGATED_CONFIDENCE:
            break
    return scores


def _pattern(side: str, *words: Column) -> Column:
    pattern = F.struct(F.lit(side).alias("side"), F.xxhash64(*words).alias("phrase"))
    return F.when(words[-1].isNotNull(), pattern)


def _instance_hash() -> Column:
    return F.xxhash64(F.lower("value"))
