"""Continuous posting intervals (spells) for each requisition."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import evaluation_date
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.operators.timeline import assign_run_numbers
from hirelake.storage.scratch import materialize


def merge_posting_intervals(
    clean_postings: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Merge each requisition's nested, overlapping and adjacent posting intervals up to ``as_of``."""
    requisition_key = "internal_job_id"
    opening_keys = [requisition_key, "open_date"]
    job_openings = materialize(
        filter_not_null(clean_postings, requisition_key)
        .filter(F.col("open_date") <= evaluation_date(as_of))
        .groupBy(*opening_keys, "job_id")
        .agg(
            F.max(F.least("close_date", evaluation_date(as_of))).alias("until"),
            F.count("*").alias("rows"),
        )
    )
    spell_number = assign_run_numbers(
        [requisition_key], "open_date", reach=F.date_add("until", 1)
    )
    spell_lookup = (
        job_openings.groupBy(opening_keys)
        .agg(F.max("until").alias("until"))
        .select(*opening_keys, spell_number.alias("spell_number"))
    )
    return (
        lookup_join(job_openings, spell_lookup, opening_keys)
        .groupBy(requisition_key, "spell_number")
        .agg(
            F.min("open_date").alias("spell_start"),
            F.max("until").alias("spell_end"),
            F.sum("rows").alias("postings"),
            F.count_distinct("job_id").alias("distinct_jobs"),
        )
    )
