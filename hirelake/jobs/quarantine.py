"""Quarantine raw postings that fail data quality rules."""

import logging

from pyspark.sql import DataFrame

from hirelake.functions import quality_rules
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_postings(warehouse: Warehouse) -> DataFrame:
    """Split bronze into ``faultless_postings`` and ``quarantined_postings``; return the latter.

    Both tables are in the ``audit`` layer, and are replaced only if no row was lost or doubled.
    """
    raw_df = warehouse.tagged()
    flagged_df = raw_df.withColumns(quality_rules.rule_flag_columns())
    has_issue = quality_rules.has_any_issue()
    issues = quality_rules.issue_summary().alias("issues")

    valid_table = warehouse.table("audit", "faultless_postings")
    quarantine_table = warehouse.table("audit", "quarantined_postings")
    valid_snapshot = valid_table.stage(
        flagged_df.filter(~has_issue).select(raw_df.columns)
    )
    quarantine_snapshot = quarantine_table.stage(
        flagged_df.filter(has_issue).select(*raw_df.columns, issues)
    )

    n_valid = valid_snapshot.read().count()
    n_quarantined = quarantine_snapshot.read().count()
    n_total = raw_df.count()
    if n_valid + n_quarantined != n_total:
        raise RuntimeError(
            f"{n_valid} faultless and {n_quarantined} faulty rows do not add up to {n_total}"
        )
    valid_table.commit(valid_snapshot)
    quarantine_table.commit(quarantine_snapshot)
    log.info("%d of %d raw rows are in quarantine", n_quarantined, n_total)
    return quarantine_snapshot.read()
