"""SCD Type 2 history of each listed job's title, department and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import epoch_hour
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import semi_join
from hirelake.operators.sequences import with_lead, with_preceding_sum
from hirelake.sources.feeds import RESPONSE_ORDER
from hirelake.storage.revisions import REVISION_COLUMN, KeyedTable
from hirelake.storage.scratch import materialize
from hirelake.tracking.sightings import JOB_KEY, get_first_listings

VERSIONED_COLUMNS = ("title", "department", "location")


def job_versions(sightings: DataFrame) -> DataFrame:
    """Collapse consecutive sightings of a job with identical versioned columns into one row."""
    window_args = {
        "keys": JOB_KEY,
        "order": RESPONSE_ORDER,
        "block": epoch_hour("fetched_at"),
    }
    values = F.struct(*VERSIONED_COLUMNS)
    sighting = F.struct("fetched_at", values.alias("values"))
    with_next = with_lead(sightings, "next", sighting, **window_args)

    # Keep the text columns only on each version's last row to reduce intermediate data size.
    is_version_end = ~values.eqNullSafe(F.col("next.values"))
    version_end = F.when(
        is_version_end,
        F.struct(*VERSIONED_COLUMNS, F.col("next.fetched_at").alias("valid_to")),
    )
    flagged = materialize(
        with_next.select(*JOB_KEY, *RESPONSE_ORDER, version_end.alias("ending"))
    )
    numbered = with_preceding_sum(
        flagged, "ended", F.isnotnull("ending").cast("int"), **window_args
    )
    return (
        numbered.groupBy(
            *JOB_KEY, (F.col("ended") + 1).cast("int").alias("version_number")
        )
        .agg(
            F.max("ending").alias("ending"),
            F.min("fetched_at").alias("valid_from"),
            F.count("*").alias("sightings"),
        )
        .select(*JOB_KEY, "version_number", "ending.*", "valid_from", "sightings")
        .select(
            *JOB_KEY,
            "version_number",
            *VERSIONED_COLUMNS,
            "valid_from",
            "valid_to",
            "sightings",
        )
    )


class VersionHistory:
    """Persisted job version history that supports merging out-of-order responses.

    A late response can split an existing version, so all sightings are stored alongside the
    versions. Each merge rebuilds versions only for the affected jobs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sightings = KeyedTable(spark, f"{folder}/sightings", ["response_id"])
        self.versions = KeyedTable(spark, f"{folder}/versions", JOB_KEY)

    def merge(self, responses: DataFrame) -> None:
        """Merge responses into the history and complete any previously interrupted merge."""
        revision = self._sightings.last_revision() + 1
        new_sightings = filter_not_null(
            get_first_listings(responses, VERSIONED_COLUMNS), "job_id"
        )
        self._sightings.upsert(revision, new_sightings.drop("job_position"))

        sightings = self._sightings.read()
        if last_merged_revision := self.versions.last_revision():
            pending_changes = self._sightings.changes().filter(
                F.col(REVISION_COLUMN) > last_merged_revision
            )
            sightings = semi_join(
                sightings, pending_changes.select(*JOB_KEY).distinct(), JOB_KEY
            )
        self.versions.upsert(revision, job_versions(sightings))

    def read(self) -> DataFrame:
        """Return all job versions."""
        return self.versions.read()
