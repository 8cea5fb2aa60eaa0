"""Checks for text issues that the quality rules and cleaning miss but that distort reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.csv_text import MISSING_TOKENS
from hirelake.functions.text import without_accents
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.schema import TEXT_COLUMNS
from hirelake.storage.scratch import materialize

GROUPED_COLUMNS = ("department", "location", "company_name")
OVERLONG_THRESHOLD = 500

_WHITESPACE_PATTERN = r"[\p{Z}\t\r\n]"


def count_text_issues(clean_df: DataFrame) -> DataFrame:
    """Count affected postings per text column and detected issue type."""
    issue_labels = (
        F.when(condition, issue)
        for issue, condition in _build_text_checks(F.col("text")).items()
    )
    return (
        clean_df.unpivot([], list(TEXT_COLUMNS), "column_name", "text")
        .select("column_name", F.explode(F.array(*issue_labels)).alias("fault"))
        .filter(F.isnotnull("fault"))
        .groupBy("column_name", "fault")
        .agg(F.count("*").alias("postings"))
    )


def find_label_variants(clean_df: DataFrame) -> DataFrame:
    """Find labels that differ from their most common spelling only in case, accents or whitespace.

    Reports group by exact text, so each variant appears as a separate company, department or
    location, and its ``postings`` are not counted under the ``standard_spelling``.
    """
    single_spaced = F.trim(F.regexp_replace("spelling", f"{_WHITESPACE_PATTERN}+", " "))
    labels = clean_df.unpivot([], list(GROUPED_COLUMNS), "column_name", "spelling")
    spelling_counts = materialize(
        filter_not_null(labels, "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("postings"))
        .withColumn("plain", without_accents(F.lower(single_spaced)))
    )
    label_keys = ["column_name", "plain"]
    most_frequent_spelling = F.min(F.struct(-F.col("postings"), "spelling"))["spelling"]
    standard_spellings = spelling_counts.groupBy(label_keys).agg(
        most_frequent_spelling.alias("standard_spelling")
    )
    return (
        lookup_join(spelling_counts, standard_spellings, label_keys)
        .filter(F.col("spelling") != F.col("standard_spelling"))
        .drop("plain")
    )


def _build_text_checks(text: Column) -> dict[str, Column]:
    return {
        "outer white space": F.concat(text.substr(1, 1), text.substr(-1, 1)).rlike(
            _WHITESPACE_PATTERN
        ),
        "tab": text.contains("\t"),
        "no-break space": text.rlike(r"[\x{a0}\x{2007}\x{202f}]"),
        "doubled space": text.contains("  "),
        "line break": text.contains("\n") | text.contains("\r"),
        "decomposed accent": text.rlike(r"[\x{300}-\x{36f}]"),
        "missing-value token": text.isin(*MISSING_TOKENS),
        "overlong": F.length(text) > OVERLONG_THRESHOLD,
    }
