"""Tests for the physical plan properties that queries need to scale to a large cluster."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.dataset import Dataset
from hirelake.directory import discover_queries
from hirelake.jobs.refresh import row_counts
from hirelake.matching import duplicates
from hirelake.matching.duplicates import find_likely_duplicates
from hirelake.matching.rivals import similar_companies
from hirelake.models.role_families import assign_role_families
from hirelake.operators.fill import fill_open_dates
from hirelake.operators.frames import union_all
from hirelake.operators.joins import skewed_lookup_join
from hirelake.plans import queries as views
from hirelake.plans.views import VIEW_LAYERS
from hirelake.schema import DELIVERY_SCHEMA
from hirelake.session import overriding
from hirelake.sources import feeds, history_csv
from hirelake.storage.scratch import materialize
from tests.made_up import AS_OF, make_delivery, make_dataframe, posting
from tests.measuring import measured

NUM_ROWS = 60_000
JIT_METHOD_SIZE_LIMIT = 8000

# Lower the size thresholds so Spark plans a few thousand rows as it would terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
CORE_QUERIES = discover_queries("plans", "sources") | {
    "read_postings": lambda *args: history_csv.read_postings(
        Dataset(*args).deliveries()
    )
}


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_postings(spark, hot_job: int | None) -> DataFrame:
    """Build postings with mostly null open dates and a third of the rows keyed to `hot_job`."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {
            "job_id": F.when(row_id % 3 == 0, hot_job).otherwise(row_id % 5000),
            "open_date": F.when(row_id % 7 == 0, AS_OF),
        }
    )


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_loads_and_views_stay_in_compiled_jvm_code(spark, small_data, explain, name):
    plan = explain(CORE_QUERIES[name](spark, small_data), "codegen")
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas|SinglePartition", plan
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_monthly_report_reads_only_id_and_date_columns(spark, small_data, explain):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", explain(views.monthly_activity(spark, small_data))
    )
    assert set(read_schemas) == {"struct<job_id:bigint,open_date:date,close_date:date>"}


def test_date_imputation_uses_column_pruning_and_predicate_pushdown(
    spark, small_data, explain
):
    plan = explain(views.open_postings(spark, small_data))
    assert "ReadSchema: struct<job_id:bigint,open_date:date>" in plan
    assert re.search(r"PushedFilters: .*IsNull\(open_date\)", plan)
    assert "Window" not in plan


@pytest.mark.parametrize("hot_job", [7, None])
def test_date_imputation_spreads_hot_key_across_partitions(spark, hot_job):
    with overriding(spark, LARGE_SCALE_CONF):
        filled = fill_open_dates(make_skewed_postings(spark, hot_job), AS_OF)
        assert (
            get_max_partition_fraction(
                filled.where(F.hash("id", "open_date_filled") != 0)
            )
            < 0.1
        )


@pytest.mark.parametrize(
    "columns", [["*"], ["job_id"]], ids=["distinct rows", "exact repeats"]
)
def test_skewed_join_spreads_hot_key_without_adaptive_execution(spark, columns):
    postings = make_skewed_postings(spark, 7).select(columns)
    jobs = spark.range(5000).toDF("job_id")
    with overriding(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_fraction(
                skewed_lookup_join(postings, jobs, ["job_id"], "left_semi")
            )
            < 0.1
        )


def test_duplicate_matching_avoids_skew_on_identical_titles_within_company(spark):
    jobs = [
        posting(n, company_name=f"Company {n if n % 3 else 0}") for n in range(3000)
    ]
    with overriding(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs = find_likely_duplicates(make_dataframe(spark, jobs))
        assert (
            pairs.count() == 1000 * 999 // 2 and get_max_partition_fraction(pairs) < 0.1
        )


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_feed_load_does_not_shuffle_response_bodies(spark, small_data, explain):
    responses = spark.read.parquet(f"{small_data}/board_responses.parquet")
    with overriding(spark, LARGE_SCALE_CONF):
        plan = explain(
            feeds.extract_postings(
                feeds.get_latest_usable_responses(feeds.parse_responses(responses))
            )
        )
    assert (
        len(get_shuffled_columns(plan)) == 1
        and "body_text" not in get_shuffled_columns(plan)[0]
    )


@pytest.mark.parametrize("max_listed", [0, history_csv.MAX_LISTED_FILES])
def test_history_load_shuffles_only_superseded_files(spark, monkeypatch, max_listed):
    monkeypatch.setattr(history_csv, "MAX_LISTED_FILES", max_listed)
    files = [make_delivery(n, f"job_id\n{n}\n", board_id=max(n, 1)) for n in range(100)]
    deliveries = materialize(make_dataframe(spark, files, DELIVERY_SCHEMA).coalesce(1))
    with overriding(spark, LARGE_SCALE_CONF):
        postings = history_csv.get_latest_postings(
            deliveries, history_csv.get_file_statuses(deliveries)
        )
        assert postings.count() == 99 and get_max_partition_fraction(postings) == 1


def test_role_family_shuffle_scales_linearly_with_title_count(spark):
    words = (
        "welder night shift dock yard heavy plant steel frame north site crew".split()
    )

    def measure_shuffle_bytes(n_titles: int) -> int:
        rng = random.Random(n_titles)
        titles = [
            (" ".join(words + rng.choices(words, k=40)),) for _ in range(n_titles)
        ]
        with measured(spark) as metrics:
            assignments = assign_role_families(
                make_dataframe(spark, titles, "title string")
            ).collect()
        assert {row.family_jobs for row in assignments} == {n_titles}
        return metrics.shuffled

    assert measure_shuffle_bytes(400) < 5 * measure_shuffle_bytes(100)


def test_similar_company_pairs_are_not_exploded_by_token(spark):
    row_id = F.col("id")
    jobs = spark.range(120_000).select(
        F.concat(F.lit("Company "), row_id % 300).alias("company_name"),
        F.concat(F.lit("w"), F.pmod(F.hash(row_id), F.lit(600))).alias("title"),
    )

    def measure_shuffle_bytes(top_k: int) -> int:
        with overriding(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
            assert (
                len(similar_companies(jobs, top_k, orderings=2).collect())
                == 300 * top_k
            )
        return metrics.shuffled

    assert measure_shuffle_bytes(30) < 1.5 * measure_shuffle_bytes(1)


def test_small_company_jobs_are_not_shuffled_once_per_trigram(spark):
    row_id = F.col("id")
    jobs = spark.range(10_000).select(
        row_id.alias("job_id"),
        F.concat(F.lit("Company "), row_id % 1000).alias("company_name"),
        F.concat(F.sha1((row_id % 5000).cast("string")), F.floor(row_id / 5000)).alias(
            "title"
        ),
        F.lit(AS_OF).alias("open_date"),
    )
    with overriding(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        assert find_likely_duplicates(jobs).count() == 5000
    assert metrics.shuffled < 10_000 * 800


def test_job_fingerprint_is_computed_once(spark, explain, monkeypatch):
    plans = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(explain(df))
        return materialize(df)

    monkeypatch.setattr(duplicates, "materialize", materialize_spy)
    rows = [(1, "Acme", "Night Welder", AS_OF), (2, "Acme", "Night Welders", AS_OF)]
    jobs = make_dataframe(
        spark, rows, "job_id long, company_name string, title string, open_date date"
    )
    assert find_likely_duplicates(jobs).collect() == [(1, 2, 10 / 11)]
    assert "".join(plans).count("aggregate(pieces") == 1


def test_history_load_scans_csv_text_once(spark, explain):
    deliveries = materialize(
        make_dataframe(spark, [make_delivery(1, "job_id\n1\n")], DELIVERY_SCHEMA)
    )
    plan = explain(history_csv.read_postings(deliveries))
    assert (
        len(
            re.findall(
                r"(?:regexp_\w+|RLIKE)\((?:CASE WHEN StartsWith\()?csv_text", plan
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "names",
    [
        ["clean_postings", "time_to_fill", "mean_time_to_fill"],
        ["open_postings"],
        ["posting_anomalies"],
        ["open_postings", "open_roles"],
    ],
)
def test_catalog_views_share_one_shuffle_of_full_posting_rows(
    spark, awkward_data, explain, names
):
    warehouse = Dataset(spark, awkward_data).warehouse()
    warehouse.set_up()
    warehouse.publish_views(AS_OF)
    counts = union_all(warehouse.read(name).agg(F.count("*")) for name in names)
    assert (
        sum(
            "absolute_url" in columns
            for columns in get_shuffled_columns(explain(counts))
        )
        == 1
    )


def test_open_roles_scans_history_once_and_shares_scan_with_open_postings(
    spark, awkward_data, explain
):
    warehouse = Dataset(spark, awkward_data).warehouse()
    warehouse.set_up()
    warehouse.publish_views(AS_OF)
    roles = warehouse.read("open_roles")
    postings = warehouse.read("open_postings")

    def count_history_scans(df: DataFrame) -> int:
        return len(
            re.findall(r"FileScan parquet \S+raw_history", explain(df, "simple"))
        )

    n_roles, n_postings = (view.agg(F.count("*")) for view in (roles, postings))
    assert count_history_scans(roles) == 1
    assert count_history_scans(n_postings.union(n_roles)) == count_history_scans(
        n_postings
    )


def test_counting_open_roles_adds_no_extra_scan_to_refresh(spark, awkward_data):
    warehouse = Dataset(spark, awkward_data).warehouse()
    warehouse.set_up()
    warehouse.publish_views(AS_OF)

    def measure_bytes_read(relations: list[str]) -> int:
        with measured(spark) as metrics:
            row_counts(warehouse, relations)
        return metrics.read

    other_views = [name for name in VIEW_LAYERS if name != "open_roles"]
    assert (
        measure_bytes_read(list(VIEW_LAYERS)) - measure_bytes_read(other_views)
        < measure_bytes_read(["open_roles"]) / 10
    )
