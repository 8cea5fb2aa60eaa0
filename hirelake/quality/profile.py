"""Data profiling of the raw tables, before cleaning masks their quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import quality_rules
from hirelake.operators.frames import conform_to_schema
from hirelake.schema import DATE_COLUMNS, POSTING_SCHEMA, POSTING_COLUMNS, TEXT_COLUMNS


def rule_counts(postings: DataFrame) -> DataFrame:
    """Compute the count and share of rows that violate each of the twelve quality rules."""
    return (
        postings.withColumns(quality_rules.rule_flag_columns())
        .agg(F.count("*").alias("rows"), *quality_rules.violation_counts())
        .select("rows", F.inline(quality_rules.violations_by_rule()))
        .withColumn("failed_share", F.try_divide("failed_rows", "rows"))
        .drop("rows")
    )


def column_profile(postings: DataFrame) -> DataFrame:
    """Profile each column's missing values, cardinality, skew and maximum text length.

    Requires only one scan and one large shuffle.
    """
    # Add a zero-weight row of nulls so that every column is reported even for an empty table.
    placeholder_df = conform_to_schema(
        postings.sparkSession.range(0, 1, 1, 1).select(), POSTING_SCHEMA
    )
    weighted_df = postings.withColumn("rows", F.lit(1)).unionByName(
        placeholder_df.withColumn("rows", F.lit(0))
    )
    frequencies = (
        weighted_df.select(
            "rows", F.inline(F.array(*map(_to_generic_value, POSTING_COLUMNS)))
        )
        .groupBy("column_number", "text", "number")
        .agg(F.sum("rows").alias("rows"))
    )
    row_count = F.col("rows")
    has_value = F.isnotnull("text") | F.isnotnull("number")
    column_name = F.get(F.lit(list(POSTING_COLUMNS)), "column_number")
    return frequencies.groupBy(column_name.alias("column_name")).agg(
        F.sum(F.when(~has_value, row_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.trim("text") == "", row_count).otherwise(0)).alias("blank_rows"),
        F.count_if(has_value).alias("distinct_values"),
        F.max(F.when(has_value, row_count).otherwise(0)).alias("top_value_rows"),
        F.max(F.length("text")).alias("max_length"),
    )


def _to_generic_value(name: str) -> Column:
    """Wrap a column in a struct type common to all columns, without casting numbers to strings."""
    text, number = F.lit(None), F.col(name)
    if name in TEXT_COLUMNS:
        text, number = number, text
    elif name in DATE_COLUMNS:
        number = F.unix_date(name)
    return F.struct(
        F.lit(POSTING_COLUMNS.index(name)).alias("column_number"),
        text.cast("string").alias("text"),
        number.cast("bigint").alias("number"),
    )
