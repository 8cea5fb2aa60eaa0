"""Market reports that compare companies hiring for the same roles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import is_completed, days_to_fill
from hirelake.functions.occupations import seniority
from hirelake.functions.text import words
from hirelake.operators.cleaning import fill_missing_labels
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import lookup_join
from hirelake.operators.sequences import with_preceding_sum
from hirelake.storage.scratch import materialize


def rank_top_companies(postings: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top companies by jobs opened per department and year, with their market share.

    Spark applies the rank limit within each task before shuffling by the window's partition keys.
    """
    market_keys = ["department", "open_year"]
    company_counts = (
        fill_missing_labels(
            filter_not_null(postings, "job_id", "company_name", "open_date"),
            "department",
        )
        .withColumn("open_year", F.year("open_date"))
        .groupBy(*market_keys, "company_name")
        .agg(F.count_distinct("job_id").alias("jobs_opened"))
    )
    rank_window = Window.partitionBy(market_keys).orderBy(
        F.desc("jobs_opened"), "company_name"
    )
    ranked_df = company_counts.withColumn(
        "company_rank", F.row_number().over(rank_window)
    )
    market_totals = company_counts.groupBy(market_keys).agg(
        F.sum("jobs_opened").alias("market_jobs")
    )
    return lookup_join(
        ranked_df.filter(F.col("company_rank") <= top_n), market_totals, market_keys
    ).select(
        *market_keys,
        "company_rank",
        "company_name",
        "jobs_opened",
        (F.col("jobs_opened") / F.col("market_jobs")).alias("market_share"),
    )


def benchmark_fill_times(clean_df: DataFrame) -> DataFrame:
    """Compare each company's mean time to fill with that of all other companies, per department."""
    company_stats = materialize(
        fill_missing_labels(
            filter_not_null(clean_df.filter(is_completed()), "company_name"),
            "department",
        )
        .groupBy("company_name", "department")
        .agg(F.count("*").alias("roles_closed"), F.sum(days_to_fill()).alias("days"))
        .withColumn("mean_days", F.col("days") / F.col("roles_closed"))
    )
    department_totals = company_stats.groupBy("department").agg(
        F.sum("roles_closed").alias("all_roles"), F.sum("days").alias("all_days")
    )
    rank_keys = ["department", "mean_days"]
    rankings = with_preceding_sum(
        company_stats.groupBy(rank_keys).count(),
        "faster_companies",
        F.col("count"),
        keys=["department"],
        order=["mean_days"],
        block=F.floor("mean_days"),
    )
    peer_roles = F.col("all_roles") - F.col("roles_closed")
    return lookup_join(
        company_stats,
        lookup_join(rankings, department_totals, ["department"]),
        rank_keys,
    ).select(
        "company_name",
        "department",
        "roles_closed",
        "mean_days",
        peer_roles.alias("peer_roles"),
        F.try_divide(F.col("all_days") - F.col("days"), peer_roles).alias(
            "peer_mean_days"
        ),
        "faster_companies",
    )


def count_competing_postings(clean_df: DataFrame) -> DataFrame:
    """For each posting, count other companies' postings open in the same market on its open date.

    Avoids a pairwise self-join by subtracting the company's running count of open postings
    (openings minus closings) from the market's. Both running counts have one row per day.
    """
    market_keys = ["department", "location"]
    company_keys = ["company_name", *market_keys]
    output_columns = ["job_id", *company_keys, "open_date"]
    postings = materialize(
        filter_not_null(clean_df, *company_keys, "open_date").select(
            *output_columns, "close_date"
        )
    )

    dates_by_delta = F.create_map(
        F.lit(1), "open_date", F.lit(-1), F.date_add("close_date", 1)
    )
    events = filter_not_null(
        postings.select(*company_keys, F.explode(dates_by_delta).alias("move", "day")),
        "day",
    )

    def count_open_postings(keys: list[str], count_column: str) -> DataFrame:
        running_window = Window.partitionBy(keys).orderBy("day")
        return (
            events.groupBy(*keys, "day")
            .agg(F.sum("move").alias("net"), F.max("move").alias("top_move"))
            .withColumn(count_column, F.sum("net").over(running_window))
            .filter(F.col("top_move") > 0)
            .select(*keys, F.col("day").alias("open_date"), count_column)
        )

    joined_df = lookup_join(
        postings,
        count_open_postings(market_keys, "in_market"),
        [*market_keys, "open_date"],
    )
    joined_df = lookup_join(
        joined_df,
        count_open_postings(company_keys, "own"),
        [*company_keys, "open_date"],
    )
    return joined_df.select(
        *output_columns, (F.col("in_market") - F.col("own")).alias("rival_postings")
    )


def compute_title_word_trends(jobs: DataFrame) -> DataFrame:
    """Compute the yearly share of job titles containing each word, and its year-over-year ratio."""
    # Append an empty-string sentinel to every job's tokens; its count gives the yearly job total.
    tokens = F.array_append(words(F.col("title")), "")
    word_counts = materialize(
        filter_not_null(jobs, "title", "open_date")
        .select(F.explode(tokens).alias("word"), F.year("open_date").alias("open_year"))
        .groupBy("word", "open_year")
        .agg(F.count("*").alias("jobs"))
    )
    is_total = F.col("word") == ""
    yearly_totals = word_counts.filter(is_total).select(
        "open_year", F.col("jobs").alias("all_jobs")
    )
    prior_year_window = (
        Window.partitionBy("word").orderBy("open_year").rangeBetween(-1, -1)
    )
    return (
        lookup_join(word_counts.filter(~is_total), yearly_totals, ["open_year"])
        .withColumn("job_share", F.col("jobs") / F.col("all_jobs"))
        .withColumn(
            "share_ratio",
            F.col("job_share") / F.max("job_share").over(prior_year_window),
        )
        .drop("all_jobs")
    )


def compute_seniority_mix(jobs: DataFrame) -> DataFrame:
    """Compute each seniority level's job share and mean time to fill per department and year."""
    market_keys = ["department", "open_year"]
    seniority_level = F.coalesce(seniority(F.col("title")), F.lit("unstated"))
    fill_days = F.when(is_completed(), days_to_fill())
    return (
        fill_missing_labels(filter_not_null(jobs, "title", "open_date"), "department")
        .withColumns({"open_year": F.year("open_date"), "seniority": seniority_level})
        .groupBy(*market_keys, "seniority")
        .agg(F.count("*").alias("jobs"), F.avg(fill_days).alias("mean_days_to_fill"))
        .withColumn(
            "job_share",
            F.col("jobs") / F.sum("jobs").over(Window.partitionBy(market_keys)),
        )
    )
