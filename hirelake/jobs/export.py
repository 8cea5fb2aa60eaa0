"""Export the cleaned postings for tools that cannot read the warehouse."""

import logging
from uuid import uuid4

from hirelake.sources.csv_export import write_by_year
from hirelake.storage import files
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)


def export_postings(warehouse: Warehouse) -> str:
    """Replace the CSV export and return its output directory, which is stable across runs.

    The export is written to a staging directory and renamed into place once complete, so the
    output never contains stale files and a failed write leaves it unchanged. The previous export
    is moved to a backup directory (see ``list_stale_exports``).
    """
    spark = warehouse.spark
    output_dir = warehouse.path("exports", "postings_csv")
    staging_dir, backup_dir = (
        f"{_staging_folder(warehouse)}/{uuid4().hex}" for _ in range(2)
    )
    write_by_year(warehouse.clean(), staging_dir)
    if files.exists(spark, output_dir):
        files.rename(spark, output_dir, backup_dir)
    files.rename(spark, staging_dir, output_dir)
    log.info("exported the cleaned postings to %s", output_dir)
    return output_dir


def list_stale_exports(warehouse: Warehouse) -> list[str]:
    """Return the directories of superseded and incomplete exports."""
    names = sorted(files.list_entry_names(warehouse.spark, _staging_folder(warehouse)))
    return [f"{_staging_folder(warehouse)}/{name}" for name in names]


def _staging_folder(warehouse: Warehouse) -> str:
    return warehouse.path("exports", "spare")
