"""Versioned storage for trained pipelines, so scoring never loads a partially written model."""

from pyspark.ml import PipelineModel
from pyspark.sql.types import StructType

from hirelake.storage.versions import Snapshot, VersionedTable


def save_model(table: VersionedTable, model: PipelineModel) -> int:
    """Save a pipeline as the next version and return the version number."""
    location = table.new_location()
    model.write().session(table.spark).save(location)
    return table.commit(Snapshot(table.spark, location, StructType()))


def load_model(
    table: VersionedTable, version: int | None = None
) -> PipelineModel | None:
    """Load a pipeline version (the latest by default), or return None if the table has no versions."""
    if not table.versions():
        return None
    return (
        PipelineModel.read().session(table.spark).load(table.snapshot(version).location)
    )
