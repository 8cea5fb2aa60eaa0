"""Suggest mapping rules for department and location labels that match no existing rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.occupations import occupation
from hirelake.functions.text import blank_to_null, without_accents, words
from hirelake.matching.label_rules import (
    LABEL_KEYS,
    normalize_label,
    label_counts,
    winning_rules,
)
from hirelake.operators.frames import filter_not_null, get_latest_records
from hirelake.operators.joins import lookup_join
from hirelake.storage.scratch import materialize

_PROPOSAL_KEY = ("target_column", "match_value")
_FEATURE_KEY = ("target_column", "clue")

# Smoothing pseudocount added to vote denominators, so one or two rows cannot give high confidence.
_PRIOR_ROWS = 2


def suggest_rules(
    postings: DataFrame, rules: DataFrame, min_confidence: float = 0.6
) -> DataFrame:
    """Suggest prefix rules for unmapped labels by inferring canonical names from mapped rows.

    ``evidence`` is either ``words`` or ``titles``. With ``words``, "Leipzig" maps to Germany because
    it shares a token with the mapped label "Leipzig, Germany". With ``titles``, "Zorg" maps to Care
    because its occupations are otherwise posted under Care. ``confidence`` is the weighted share of
    supporting evidence, and ``uncovered_rows`` is the number of rows with the label.
    """
    counts = materialize(label_counts(postings))
    labels = materialize(
        lookup_join(
            counts, winning_rules(counts, rules).drop("rows"), LABEL_KEYS
        ).select(
            *LABEL_KEYS,
            "rows",
            "rule.canonical_name",
            F.regexp_replace("value", r"(?U)(?<!\s)\s++\z", "").alias("match_value"),
        )
    ).filter(F.col("match_value") != "")
    votes = _compute_word_votes(labels).unionByName(
        _compute_title_votes(labels, postings)
    )
    best = get_latest_records(
        votes, _PROPOSAL_KEY, ["confidence", "canonical_name", "evidence"]
    )
    row_counts = (
        _filter_unmapped_labels(labels)
        .groupBy(*_PROPOSAL_KEY)
        .agg(F.sum("rows").alias("uncovered_rows"))
    )
    return lookup_join(
        best.filter(F.col("confidence") >= min_confidence), row_counts, _PROPOSAL_KEY
    ).select(
        "target_column",
        F.lit("prefix").alias("match_kind"),
        "match_value",
        "canonical_name",
        "uncovered_rows",
        "confidence",
        "evidence",
    )


def _compute_word_votes(labels: DataFrame) -> DataFrame:
    features = labels.withColumn(
        "clue", F.explode(words(without_accents(F.col("value"))))
    )
    return _compute_votes(features, abstentions=0).withColumn(
        "evidence", F.lit("words")
    )


def _compute_title_votes(labels: DataFrame, postings: DataFrame) -> DataFrame:
    titles = materialize(
        postings.groupBy(normalize_label("department").alias("value"), "title")
        .agg(F.count("*").alias("rows"))
        .groupBy("value", blank_to_null(occupation(F.col("title"))).alias("clue"))
        .agg(F.sum("rows").alias("rows"))
    )
    departments = labels.filter(F.col("target_column") == "department").drop("rows")
    features = lookup_join(
        filter_not_null(titles, "clue"), departments, ["value"], "inner"
    )
    return _compute_votes(features, abstentions=_PRIOR_ROWS).withColumn(
        "evidence", F.lit("titles")
    )


def _compute_votes(features: DataFrame, abstentions: int) -> DataFrame:
    """Score candidate canonical names for each unmapped label by a weighted vote of its features.

    Each feature votes for the names it has in mapped rows, weighted by its purity: the probability
    that two of those rows share a name. A feature found in every department, such as "coordinator",
    has almost no weight. A feature absent from the mapped rows lowers every candidate's confidence.
    """
    name_counts = (
        filter_not_null(features, "canonical_name")
        .groupBy(*_FEATURE_KEY, "canonical_name")
        .agg(F.sum("rows").alias("agreeing"))
    )
    purity = F.sum(F.pow("agreeing", 2)) / F.pow(F.sum("agreeing"), 2)
    feature_stats = name_counts.groupBy(*_FEATURE_KEY).agg(
        F.sum("agreeing").alias("seen"), purity.alias("say")
    )
    unmapped = lookup_join(
        _filter_unmapped_labels(features).drop("canonical_name"),
        feature_stats,
        _FEATURE_KEY,
    )
    weight = F.col("rows") * F.coalesce("say", F.lit(1.0))
    probability = F.col("agreeing") / (F.col("seen") + _PRIOR_ROWS)

    total_weights = unmapped.groupBy(*_PROPOSAL_KEY).agg(
        (F.sum(weight) + abstentions).alias("total")
    )
    votes = (
        unmapped.join(name_counts, list(_FEATURE_KEY))
        .groupBy(*_PROPOSAL_KEY, "canonical_name")
        .agg(F.sum(weight * probability).alias("votes"))
    )
    confidence = (F.col("votes") / F.col("total")).alias("confidence")
    return lookup_join(votes, total_weights, _PROPOSAL_KEY).select(
        *_PROPOSAL_KEY, "canonical_name", confidence
    )


def _filter_unmapped_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(F.isnull("canonical_name"))
