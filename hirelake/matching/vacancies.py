"""Link job ids that refer to the same vacancy through shared requisitions, URLs or reposts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import days_between
from hirelake.operators.frames import filter_not_null
from hirelake.operators.graph import connected_components, find_roots
from hirelake.operators.joins import lookup_join
from hirelake.storage.scratch import materialize

MAX_REPOST_GAP_DAYS = 30

_ROLE_KEY = ("company_name", "location", "spelling")


def group_vacancy_families(postings: DataFrame) -> DataFrame:
    """Group job ids that are transitively linked by a shared requisition id or URL.

    Jobs that share a link are connected to the lowest job id rather than pairwise, so a link
    shared by n jobs produces n edges.
    """
    valid_postings = filter_not_null(postings, "job_id")
    link_key = ["kind", "link"]
    links = F.array(F.col("internal_job_id").cast("string"), "absolute_url")
    job_links = filter_not_null(
        valid_postings.select("job_id", F.posexplode(links).alias(*link_key)), "link"
    ).distinct()
    shared_links = (
        job_links.groupBy(link_key)
        .agg(F.min("job_id").alias("b"), F.count("*").alias("jobs"))
        .filter(F.col("jobs") > 1)
    )
    edges = lookup_join(job_links, shared_links, link_key, "inner").select(
        F.col("job_id").alias("a"), "b"
    )

    members = connected_components(edges).withColumnRenamed("node", "job_id")
    families = members.groupBy("component").agg(
        F.min("job_id").alias("family_id"), F.count("*").alias("family_size")
    )
    linked_jobs = lookup_join(members, families, ["component"])
    return (
        valid_postings.select("job_id")
        .distinct()
        .join(linked_jobs, "job_id", "left")
        .select(
            "job_id",
            F.coalesce("family_id", "job_id").alias("family_id"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
        )
    )


def find_reposted_jobs(
    jobs: DataFrame, max_gap: int = MAX_REPOST_GAP_DAYS
) -> DataFrame:
    """Find jobs that repost a role within ``max_gap`` days of closing, with the previous job id."""
    output_columns = (
        "job_id",
        "company_name",
        "title",
        "open_date",
        "previous_job_id",
        "gap_days",
    )
    return _match_reposts(_prepare_adverts(jobs), max_gap).select(*output_columns)


def build_repost_chains(
    jobs: DataFrame, max_gap: int = MAX_REPOST_GAP_DAYS
) -> DataFrame:
    """Trace each job back through its reposts to the original posting for the role."""
    adverts = _prepare_adverts(jobs)
    parents = (
        _match_reposts(adverts, max_gap)
        .select("job_id", "previous_job_id")
        .toDF("node", "parent")
    )
    roots = find_roots(materialize(parents)).withColumnRenamed("node", "job_id")
    open_dates = adverts.select("job_id", "open_date").toDF("root", "root_open_date")
    first_open_date = F.coalesce("root_open_date", "open_date")
    return adverts.join(
        lookup_join(roots, open_dates, ["root"]), "job_id", "left"
    ).select(
        "job_id",
        F.coalesce("root", "job_id").alias("first_job_id"),
        (F.zeroifnull("steps") + 1).alias("attempt"),
        first_open_date.alias("first_open_date"),
        days_between(first_open_date, "close_date").alias("days_since_first"),
    )


def _prepare_adverts(jobs: DataFrame) -> DataFrame:
    required_columns = ("company_name", "title", "location", "open_date")
    adverts = materialize(
        filter_not_null(jobs, *required_columns).select(
            "job_id", *required_columns, "close_date"
        )
    )
    return adverts.withColumn("spelling", F.lower("title"))


def _match_reposts(adverts: DataFrame, max_gap: int) -> DataFrame:
    """Match each repost to its most recently closed predecessor.

    Openings and closings are deduplicated by role and date, then range-joined within time buckets
    of ``max_gap + 1`` days. This keeps the join cheap however many postings a role has.
    """

    def bucket_date(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / (max_gap + 1))

    # A master record's close date can precede its open date, and a repost must follow both.
    first_day = F.greatest("close_date", F.date_add("open_date", 1))
    closings = (
        filter_not_null(adverts, "close_date")
        .groupBy(*_ROLE_KEY, "close_date", first_day.alias("first_day"))
        .agg(F.max("job_id").alias("job_id"))
        .withColumn("last_day", F.date_add("close_date", max_gap))
        .filter(F.col("first_day") <= F.col("last_day"))
        .withColumn(
            "period",
            F.explode(F.sequence(bucket_date("first_day"), bucket_date("last_day"))),
        )
    )
    opening_key = [*_ROLE_KEY, "open_date"]
    predecessors = (
        adverts.select(opening_key)
        .distinct()
        .withColumn("period", bucket_date("open_date"))
        .join(closings, [*_ROLE_KEY, "period"])
        .filter(F.col("open_date").between(F.col("first_day"), F.col("last_day")))
        .groupBy(opening_key)
        .agg(F.max(F.struct("close_date", "job_id")).alias("previous"))
    )
    return lookup_join(adverts, predecessors, opening_key, "inner").withColumns(
        {
            "previous_job_id": F.col("previous.job_id"),
            "gap_days": days_between("previous.close_date", "open_date"),
        }
    )
