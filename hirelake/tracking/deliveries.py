"""Compare new deliveries with the files they replace and with the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import epoch_hour
from hirelake.operators.cleaning import normalize
from hirelake.operators.frames import compare_row_counts, filter_not_null
from hirelake.operators.joins import semi_join
from hirelake.operators.sequences import with_lead
from hirelake.schema import POSTING_COLUMNS
from hirelake.sources.history_csv import (
    DELIVERY_ORDER,
    FILE_KEY,
    get_file_statuses,
    is_accepted,
    get_latest_postings,
    read_records,
)
from hirelake.storage.scratch import materialize


def diff_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Count records kept, added and removed by each accepted redelivery versus the previous one.

    A redelivery overwrites its file, so one truncated at a record boundary passes validation and
    silently loses rows. Only files delivered more than once are parsed into records.
    """
    with_next = with_lead(
        get_file_statuses(deliveries).filter(is_accepted()),
        "next_file_id",
        F.col("file_id"),
        keys=FILE_KEY,
        order=DELIVERY_ORDER,
        block=epoch_hour("delivered_at"),
    )
    file_pairs = materialize(
        filter_not_null(with_next, "next_file_id")
        .select("next_file_id", "file_id", *FILE_KEY)
        .toDF("file_id", "previous_file_id", *FILE_KEY)
    )
    file_ids = file_pairs.select(
        F.explode(F.array("file_id", "previous_file_id")).alias("file_id")
    )
    records = materialize(read_records(semi_join(deliveries, file_ids, ["file_id"])))
    previous_records = records.withColumnRenamed("file_id", "previous_file_id")
    baseline = previous_records.join(file_pairs, "previous_file_id").select(
        "file_id", *POSTING_COLUMNS
    )

    unchanged_count = F.least("old_rows", "new_rows")
    aggregations = {
        "records_kept": F.sum(unchanged_count),
        "records_added": F.sum(F.col("new_rows") - unchanged_count),
        "records_removed": F.sum(F.col("old_rows") - unchanged_count),
    }
    changes = (
        compare_row_counts(baseline, records)
        .groupBy("file_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return file_pairs.join(changes, "file_id", "left").fillna(0, list(aggregations))


def compute_reload_impact(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the job ids that a full reload would remove from or add to each company's history.

    A company whose file is rejected or missing loses all its jobs, so its ``lost_share`` is 1.
    If no files are accepted at all, the load leaves the table unchanged and nothing is lost.
    """
    statuses = materialize(get_file_statuses(deliveries))
    no_accepted_files = statuses.filter(is_accepted()).isEmpty()
    reloaded = (
        history if no_accepted_files else get_latest_postings(deliveries, statuses)
    )
    old_jobs, new_jobs = (
        normalize(filter_not_null(postings, "job_id")).select("company_name", "job_id")
        for postings in (history, reloaded)
    )
    is_stored = F.col("old_rows") > 0
    is_delivered = F.col("new_rows") > 0
    return (
        compare_row_counts(old_jobs, new_jobs)
        .groupBy("company_name")
        .agg(
            F.count_if(is_stored).alias("stored_jobs"),
            F.count_if(~is_delivered).alias("lost_jobs"),
            F.count_if(~is_stored).alias("gained_jobs"),
        )
        .withColumn("lost_share", F.try_divide("lost_jobs", "stored_jobs"))
    )
