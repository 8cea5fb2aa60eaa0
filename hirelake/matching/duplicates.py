"""Detect likely duplicate jobs posted by the same company under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import salted_join
from hirelake.operators.similarity import (
    FINGERPRINT_COLUMNS,
    find_similar_spellings,
    with_fingerprints,
)
from hirelake.storage.scratch import materialize

_BLOCKING_KEYS = ("company_name", "period")


def find_likely_duplicates(
    jobs: DataFrame, min_percent: int = 70, max_days: int = 14
) -> DataFrame:
    """Return all same-company job pairs with similar titles opened at most ``max_days`` apart.

    Similarity is the Jaccard index of the titles' trigrams. The search is exact, but comparisons
    are blocked by company and time period, and within large blocks by rare trigram as well.
    Titles are matched first, and jobs are joined only for the qualifying title pairs.
    """
    postings = filter_not_null(jobs, "company_name", "title", "open_date").select(
        "job_id",
        "company_name",
        F.lower("title").alias("spelling"),
        F.unix_date("open_date").alias("day"),
    )
    period = F.floor(F.col("day") / max(max_days, 1))
    fingerprinted = materialize(with_fingerprints(postings)).withColumn(
        "period", period
    )

    postings = fingerprinted.drop(*FINGERPRINT_COLUMNS)
    titles = fingerprinted.select(*_BLOCKING_KEYS, "spelling", *FINGERPRINT_COLUMNS)
    similar_titles = find_similar_spellings(
        titles, _replicate_to_next_period(titles), _BLOCKING_KEYS, min_percent
    )
    exact_title_probes = postings.withColumns(
        {"other_spelling": F.col("spelling"), "similarity": F.lit(1.0)}
    )

    # Emit each pair once by probing from the job that opened later.
    candidates = _replicate_to_next_period(postings).withColumnsRenamed(
        {name: f"other_{name}" for name in ("job_id", "spelling", "day")}
    )
    gap_days = F.col("day") - F.col("other_day")
    other_is_earlier = (gap_days > 0) | (
        (gap_days == 0) & (F.col("other_job_id") < F.col("job_id"))
    )
    probes = materialize(
        postings.join(similar_titles, [*_BLOCKING_KEYS, "spelling"])
    ).unionByName(exact_title_probes)
    return (
        salted_join(
            probes, candidates, [*_BLOCKING_KEYS, "other_spelling"], tile_by="job_id"
        )
        .filter(other_is_earlier & (gap_days <= max_days))
        .select(
            F.least("job_id", "other_job_id").alias("job_id"),
            F.greatest("job_id", "other_job_id").alias("other_job_id"),
            "similarity",
        )
    )


def _replicate_to_next_period(rows: DataFrame) -> DataFrame:
    period = F.col("period")
    return rows.withColumn("period", F.explode(F.array(period, period + 1)))
