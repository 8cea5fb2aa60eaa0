"""Board and job history queries over a dataset directory."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from hirelake.dataset import DELIVERY_CUTOFF_DATE, Dataset
from hirelake.sources.feeds import audit_responses
from hirelake.storage.scratch import materialize, create_scratch_folder
from hirelake.tracking import boards, deliveries, sightings
from hirelake.tracking.versions import VersionHistory


def board_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freshness metrics for each board's loaded snapshot."""
    dataset = Dataset(spark, data_dir)
    return boards.compute_board_freshness(
        materialize(audit_responses(dataset.responses())), dataset.boards()
    )


def current_as_known_at(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DELIVERY_CUTOFF_DATE,
    weeks: int = 4,
) -> DataFrame:
    """Return weekly snapshots of the current table at UTC midnight, ending on ``as_of``."""
    dataset = Dataset(spark, data_dir)
    latest_cutoff = datetime.combine(as_of, time.min, timezone.utc)
    cutoffs = [latest_cutoff - timedelta(weeks=week) for week in range(weeks)]
    responses = dataset.responses()
    audit = materialize(audit_responses(responses))
    return boards.get_listings_as_of(responses, audit, dataset.boards(), cutoffs)


def job_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each listed job's title, department and location."""
    history = VersionHistory(spark, create_scratch_folder(spark))
    history.merge(Dataset(spark, data_dir).responses())
    return history.read()


def feed_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs added, edited and removed in each board snapshot."""
    listings = sightings.get_first_listings(Dataset(spark, data_dir).responses())
    return sightings.build_change_log(materialize(listings))


def infer_close_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer close dates from when each job was delisted, since boards do not provide them."""
    listings = sightings.get_first_listings(
        Dataset(spark, data_dir).responses(), watched=["open_date"]
    )
    return sightings.inferred_close_dates(materialize(listings))


def feed_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which removed jobs are relisted on each board."""
    return sightings.compute_relisting_rates(feed_change_log(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept, added and removed by each redelivered file."""
    return deliveries.diff_redeliveries(Dataset(spark, data_dir).deliveries())


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs each company would lose or gain in a full reload of the history table."""
    dataset = Dataset(spark, data_dir)
    return deliveries.compute_reload_impact(dataset.history(), dataset.deliveries())
