"""Standardize department and location names using a user-defined, ordered rule table.

A rule matches by case-insensitive literal prefix or substring. When several rules match, the one
with the lowest id takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hirelake.functions.text import blank_to_null, first_match
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.storage.scratch import materialize

LABEL_COLUMNS = ("department", "location")
LABEL_KEYS = ("target_column", "value")

# Rule tables up to this size are inlined into the query plan. Larger tables are joined instead.
MAX_INLINED_RULES = 500

_MATCH_FUNCTIONS = {"prefix": F.startswith, "contains": F.contains}
_ANCHOR_LENGTH = 4


def apply_rules(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row's raw and standardized department and location, with the applied rule ids."""
    trimmed = postings.withColumns(
        {name: blank_to_null(F.col(name)) for name in LABEL_COLUMNS}
    )
    output_columns = [
        column
        for name in LABEL_COLUMNS
        for column in (
            F.col(name).alias(f"{name}_raw"),
            F.coalesce(f"{name}_rule.canonical_name", name).alias(name),
            F.col(f"{name}_rule.rule_id").alias(f"{name}_rule_id"),
        )
    ]
    return with_winning_rules(trimmed, rules).select("job_id", *output_columns)


def with_winning_rules(
    df: DataFrame,
    rules: DataFrame,
    columns: Sequence[str] = LABEL_COLUMNS,
    max_inlined: int = MAX_INLINED_RULES,
) -> DataFrame:
    """Add ``<column>_rule``: the winning rule's id and canonical name, or null if none matches.

    Avoids a shuffle when there are at most ``max_inlined`` rules, which is the usual case.
    """
    collected_rules = (
        _prepare_rules(rules).orderBy("rule_id").limit(max_inlined + 1).collect()
    )
    winners = None
    if len(collected_rules) > max_inlined:
        winners = materialize(winning_rules(label_counts(df, columns), rules))
    for name in columns:
        df = df.withColumn("value", normalize_label(name))
        if winners is None:
            column_rules = [
                rule for rule in collected_rules if rule.target_column == name
            ]
            df = df.withColumn(
                "rule", _first_matching_rule(F.col("value"), column_rules)
            )
        else:
            column_rules = winners.filter(F.col("target_column") == name).select(
                "value", "rule"
            )
            df = lookup_join(df, column_rules, ["value"])
        df = df.withColumnRenamed("rule", f"{name}_rule").drop("value")
    return df


def label_counts(
    postings: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Count ``rows`` per ``target_column`` and trimmed, lowercased ``value``."""
    labels = F.create_map(
        *(part for name in columns for part in (F.lit(name), normalize_label(name)))
    )
    values = filter_not_null(
        postings.select(F.explode(labels).alias(*LABEL_KEYS)), "value"
    )
    return values.groupBy(*LABEL_KEYS).agg(F.count("*").alias("rows"))


def matching_rules(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matching (label, rule) pair.

    Candidates come from an equi-join between the label's character n-grams and each rule's first
    few characters (its anchor).
    """
    value = F.col("value")
    ngrams = F.regexp_extract_all(
        value, F.lit(rf"(?s)\G(?=(.{{1,{_ANCHOR_LENGTH}}}))."), 1
    )
    lengths = F.sequence(F.lit(0), F.lit(_ANCHOR_LENGTH))
    anchors = F.transform(
        ngrams, lambda ngram: F.transform(lengths, lambda n: F.left(ngram, n))
    )
    anchored_rules = _prepare_rules(rules).withColumn(
        "anchor", F.left("needle", F.lit(_ANCHOR_LENGTH))
    )
    is_match = first_match(
        (F.col("match_kind") == kind, match_fn(value, F.col("needle")))
        for kind, match_fn in _MATCH_FUNCTIONS.items()
    )
    return (
        labels.withColumn("anchor", F.explode(F.array_distinct(F.flatten(anchors))))
        .join(anchored_rules, ["target_column", "anchor"])
        .filter(is_match)
        .select(*labels.columns, "rule_id", "canonical_name")
    )


def winning_rules(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched label with the id and canonical name of its winning ``rule``."""
    lowest_id_rule = F.min(F.struct("rule_id", "canonical_name"))
    return (
        matching_rules(labels, rules)
        .groupBy(labels.columns)
        .agg(lowest_id_rule.alias("rule"))
    )


def compute_rule_coverage(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rows each rule matches and wins, and find the rule that shadows it most often."""
    matches = materialize(matching_rules(label_counts(postings), rules))
    winners = matches.groupBy(*LABEL_KEYS).agg(F.min("rule_id").alias("winner"))
    is_winner = F.col("winner") == F.col("rule_id")
    top_shadowing_rule = F.min(F.when(~is_winner, F.struct(-F.col("rows"), "winner")))
    totals = (
        matches.join(winners, list(LABEL_KEYS))
        .groupBy("rule_id", "winner")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("rule_id")
        .agg(
            F.sum("rows").alias("matched_rows"),
            F.sum(F.when(is_winner, F.col("rows"))).alias("won_rows"),
            top_shadowing_rule["winner"].alias("shadowed_by"),
        )
    )
    coverage = rules.select("rule_id").join(totals, "rule_id", "left")
    return coverage.fillna(0, ["matched_rows", "won_rows"])


def normalize_label(name: str) -> Column:
    """Trim and lowercase a label column for matching, converting blanks to null."""
    return F.lower(blank_to_null(F.col(name)))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    supported_rules = rules.filter(F.col("match_kind").isin(*_MATCH_FUNCTIONS))
    return supported_rules.withColumn("needle", F.lower("match_value"))


def _first_matching_rule(value: Column, rules: Sequence[Row]) -> Column:
    conditions = (
        _MATCH_FUNCTIONS[rule.match_kind](value, F.lit(rule.needle)) for rule in rules
    )
    match_index = first_match(
        (condition, index) for index, condition in enumerate(conditions)
    )
    ids = F.lit([rule.rule_id for rule in rules]).cast("array<bigint>")
    names = F.lit([rule.canonical_name for rule in rules]).cast("array<string>")
    rule_structs = F.arrays_zip(ids.alias("rule_id"), names.alias("canonical_name"))
    return F.get(rule_structs, match_index.cast("int"))
