"""Audits of what cleaning merged, repaired, imputed or left unresolved."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import quality_rules
from hirelake.functions.dates import has_no_close_date, is_open_as_of, evaluation_date
from hirelake.operators.cleaning import fill_missing_labels, normalize
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join, skewed_lookup_join
from hirelake.schema import POSTING_COLUMNS, RAW_HISTORY


def build_company_scorecard(clean_df: DataFrame) -> DataFrame:
    """Report each company's share of flagged postings and its most frequently violated rule."""
    totals = (
        clean_df.withColumns(quality_rules.rule_flag_columns())
        .groupBy("company_name")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(quality_rules.has_any_issue()).alias("flagged_postings"),
            *quality_rules.violation_counts(),
        )
        .withColumn("breaches", quality_rules.violations_by_rule())
        .withColumn("top_issue_rows", F.array_max("breaches.failed_rows"))
    )
    top_issue_position = F.array_position(
        "breaches.failed_rows", F.col("top_issue_rows")
    ).cast("int")
    top_issue = F.element_at("breaches.issue", top_issue_position)
    return totals.select(
        "company_name",
        "postings",
        "flagged_postings",
        (F.col("flagged_postings") / F.col("postings")).alias("flagged_share"),
        F.when(F.col("top_issue_rows") > 0, top_issue).alias("top_issue"),
        "top_issue_rows",
    )


def trace_lineage(tagged_df: DataFrame) -> DataFrame:
    """Return each cleaned posting with its source row counts and a close date repair flag."""
    from_history = F.col("source_table") == RAW_HISTORY
    variants = tagged_df.groupBy(*POSTING_COLUMNS).agg(
        F.count_if(from_history).alias("history_rows"),
        F.count_if(~from_history).alias("current_rows"),
    )
    return (
        normalize(variants.withColumn("inverted", quality_rules.dates_inverted()))
        .groupBy(*POSTING_COLUMNS)
        .agg(
            F.sum("history_rows").alias("history_rows"),
            F.sum("current_rows").alias("current_rows"),
            F.count("*").alias("raw_variants"),
            F.max("inverted").alias("close_repaired"),
        )
    )


def reconcile_open_counts(raw_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Reconcile silver and gold open posting counts per department, and count suspect postings.

    The gold count equals the silver count minus ``closing_planned``. Within the silver count,
    ``close_discarded`` postings are open only because cleaning nulled an inverted close date in
    all of their source rows, and ``not_opened_yet`` postings have an open date after ``as_of``.
    """
    postings = (
        normalize(raw_df.withColumn("inverted", quality_rules.dates_inverted()))
        .filter(is_open_as_of(as_of))
        .groupBy(*POSTING_COLUMNS)
        .agg(F.min("inverted").alias("inverted"))
    )
    return (
        fill_missing_labels(postings, "department")
        .groupBy("department")
        .agg(
            F.count("*").alias("open_in_silver"),
            F.count("close_date").alias("closing_planned"),
            F.count_if(has_no_close_date()).alias("open_in_gold"),
            F.count_if("inverted").alias("close_discarded"),
            F.count_if(F.col("open_date") > evaluation_date(as_of)).alias(
                "not_opened_yet"
            ),
        )
    )


def find_conflicts(clean_df: DataFrame) -> DataFrame:
    """Find the columns that have more than one distinct non-null value within each job."""
    postings = filter_not_null(clean_df, "job_id")
    multi_row_jobs = postings.groupBy("job_id").count().filter(F.col("count") > 1)
    value_columns = [name for name in POSTING_COLUMNS if name != "job_id"]
    return (
        skewed_lookup_join(postings, multi_row_jobs, ["job_id"], "left_semi")
        .withColumns({name: F.col(name).cast("string") for name in value_columns})
        .unpivot("job_id", value_columns, "column_name", "value")
        .groupBy("job_id", "column_name")
        .agg(
            F.count_distinct("value").alias("distinct_values"),
            F.count_if(F.isnull("value")).alias("null_rows"),
            F.count("*").alias("job_rows"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def reconcile_job_statuses(
    tagged_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Classify each job by its open or closed status in history and whether it is still listed."""
    from_history = F.col("source_table") == RAW_HISTORY
    jobs = (
        normalize(filter_not_null(tagged_df, "job_id"))
        .distinct()
        .groupBy("job_id")
        .agg(
            F.count_if(from_history).alias("history_rows"),
            F.count_if(~from_history).alias("current_rows"),
            F.max(F.when(from_history, F.col("close_date"))).alias("last_close"),
        )
    )
    history_status = F.when(
        F.col("last_close") < evaluation_date(as_of), "closed"
    ).otherwise("open")
    listing_status = F.when(F.col("current_rows") > 0, "listed").otherwise("unlisted")
    status = F.when(
        F.col("history_rows") > 0, F.concat_ws("_", history_status, listing_status)
    )
    return jobs.withColumn("status", status.otherwise("current_only"))


def audit_imputed_open_dates(
    clean_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return postings missing an open date, with the dates imputed by silver and by gold."""
    is_undated = F.isnull("open_date")
    earliest_dates = (
        clean_df.groupBy("job_id")
        .agg(
            F.min("open_date").alias("of_all"),
            F.min(F.when(has_no_close_date(), F.col("open_date"))).alias("of_open"),
            F.max(is_undated).alias("needed"),
        )
        .filter(F.col("needed") & F.isnotnull("of_all"))
    )
    silver_date = F.coalesce("of_all", evaluation_date(as_of))
    imputation_source = (
        F.when(F.isnull("of_all"), "as_of")
        .when(F.isnull("job_id"), "null_id_group")
        .otherwise("same_job")
    )
    return lookup_join(clean_df.filter(is_undated), earliest_dates, ["job_id"]).select(
        "job_id",
        "title",
        "close_date",
        silver_date.alias("silver_open_date"),
        imputation_source.alias("filled_from"),
        F.when(
            has_no_close_date(), F.coalesce("of_open", evaluation_date(as_of))
        ).alias("gold_open_date"),
        (~has_no_close_date() & (silver_date > F.col("close_date"))).alias(
            "opens_after_close"
        ),
    )
