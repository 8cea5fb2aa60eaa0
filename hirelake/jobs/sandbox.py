"""Build a deterministic job-level sample for testing changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.cleaning import tag_sources
from hirelake.schema import POSTING_COLUMNS
from hirelake.warehouse import BRONZE_TABLES, Warehouse

_HASH_BUCKETS = 1_000_000_000


def sample_jobs(postings: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a fraction of jobs. Rows with a null id are hashed on all nine columns.

    Hash-based sampling needs no shuffle and is consistent across tables and runs.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie from 0 to 1, not {fraction}")
    fallback_key = F.when(F.isnull("job_id"), F.to_json(F.struct(*POSTING_COLUMNS)))
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "job_id", fallback_key), F.lit(_HASH_BUCKETS)
    )
    return postings.filter(bucket < fraction * _HASH_BUCKETS)


def build_sandbox(
    warehouse: Warehouse, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Store a sample of both bronze tables in the ``sandbox`` layer, and return its rows."""
    tables = [warehouse.table("sandbox", name) for name in BRONZE_TABLES]
    samples = [
        sample_jobs(warehouse.bronze(name), fraction, seed) for name in BRONZE_TABLES
    ]
    staged = [
        table.stage(sample) for table, sample in zip(tables, samples, strict=True)
    ]
    for table, snapshot in zip(tables, staged, strict=True):
        table.commit(snapshot)
    return tag_sources(*(snapshot.read() for snapshot in staged))
