"""Tests for materialized views, the star schema, CSV export, quarantine and sandbox sampling."""

import random
from datetime import date
from math import sqrt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelake.dataset import Dataset
from hirelake.jobs import compaction, star_schema, stored_views
from hirelake.jobs.export import export_postings
from hirelake.jobs.quarantine import quarantine_postings
from hirelake.jobs.queries import (
    build_star_schema,
    compact_bronze_tables,
    qa_sandbox_sample,
)
from hirelake.jobs.sandbox import sample_jobs
from hirelake.plans import gold
from hirelake.plans.views import VIEW_LAYERS
from hirelake.reports.queries import approx_jobs_opened
from hirelake.schema import POSTING_COLUMNS, RAW_CURRENT, RAW_HISTORY
from hirelake.sources.csv_export import read_by_year
from hirelake.statements import render_statement
from tests.comparing import assert_rows, assert_tables_equal, collect_rows, run_sql
from tests.made_up import AS_OF, make_dataframe, posting


def load(warehouse, history_rows: list[tuple], current_rows: list[tuple]) -> None:
    warehouse.replace_bronze(RAW_HISTORY, make_dataframe(warehouse.spark, history_rows))
    warehouse.replace_bronze(RAW_CURRENT, make_dataframe(warehouse.spark, current_rows))


def test_materialized_views_match_sql_and_survive_failed_run(
    spark, awkward_data, monkeypatch
):
    warehouse = Dataset(spark, awkward_data).warehouse()
    stored_views.materialize_views(warehouse, AS_OF)

    load(warehouse, [posting(1)], [])
    failing_column = F.raise_error("lost").cast("int").alias("never")
    monkeypatch.setattr(
        gold, "roles_overview", lambda clean_df: clean_df.select(failing_column)
    )
    with pytest.raises(Exception, match="lost"):
        stored_views.materialize_views(warehouse, AS_OF)

    for name in VIEW_LAYERS:
        assert_tables_equal(
            stored_views.read_materialized(warehouse, name),
            run_sql(render_statement(name), awkward_data),
        )
    year_df = stored_views.read_materialized(warehouse, "open_roles", open_year=2023)
    partitions_df = year_df.select(
        F.regexp_extract(F.input_file_name(), r"open_year=\w+", 0)
    )
    assert_rows(partitions_df.distinct(), [("open_year=2023",)])


def test_incremental_updates_write_only_changed_partitions(warehouse):
    load(warehouse, [posting(1, "2024-01-05"), posting(2, None)], [])
    stored_views.update_monthly_openings(warehouse, AS_OF)
    table = stored_views.monthly_openings_table(warehouse)
    january_partition = table.members()["2024-01-01"]

    # The job with a null open_date moves to each new as-of month, emptying its previous partition.
    for month in (date(2025 + offset, 3, 1) for offset in range(20)):
        report_df = stored_views.update_monthly_openings(warehouse, month)
        assert table.members().keys() == {"2024-01-01", str(month)}
        assert table.members()["2024-01-01"] == january_partition
    flags_df = report_df.select("month_start", "month_changed")
    assert_rows(flags_df, [(date(2024, 1, 1), False), (month, True)])
    assert len(list(Path(table.path.removeprefix("file:")).rglob("*=2024-01-01"))) == 1

    report_df = stored_views.update_monthly_openings(warehouse, month)
    assert len(table.versions()) == 21
    assert_rows(report_df.select("month_changed"), [(False,), (False,)])


def test_compaction_preserves_rows_and_enables_data_skipping(spark, medium_data):
    compacted_df = compact_bronze_tables(spark, medium_data)
    assert_tables_equal(
        compacted_df.drop("data_file"), Dataset(spark, medium_data).tagged()
    )
    for name, columns in compaction.LOOKUP_COLUMNS.items():
        table_df = compacted_df.filter(F.col("source_table") == name)
        for column in columns:
            file_stats_df = table_df.groupBy("data_file").agg(
                F.min(column), F.max(column), F.count("*")
            )
            ranges, values = (
                file_stats_df.dropna().collect(),
                table_df.select(column).dropna().collect(),
            )
            rows_scanned = sum(
                n
                for (value,) in values
                for _, low, high, n in ranges
                if low <= value <= high
            )
            assert (
                file_stats_df.count() <= 32
                and rows_scanned / len(values) <= 0.4 * table_df.count()
            )


def test_compaction_is_not_committed_on_row_loss(warehouse, monkeypatch):
    load(warehouse, [posting(1), posting(1)], [])
    monkeypatch.setattr(compaction, "in_tiles", lambda df, *args: df.distinct())
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact_bronze(warehouse)
    assert warehouse.bronze(RAW_HISTORY).count() == 2


def test_star_schema_contains_all_postings_with_stable_surrogate_keys(
    spark, awkward_data, warehouse
):
    star_df = build_star_schema(spark, awkward_data)
    dimension_columns = list(star_schema.DIMENSIONS.values())
    assert_tables_equal(
        star_df.drop(*(key for key, _ in dimension_columns)),
        run_sql(render_statement("posting_facts"), awkward_data),
    )

    load(warehouse, [posting(1, department=None)], [])
    star_schema.build_star_schema(warehouse, AS_OF)
    for columns in dimension_columns:
        keys, values = zip(*collect_rows(star_df, *columns), strict=True)
        assert None not in keys
        assert len(keys) == len(set(keys)) == len(set(values))
        assert set(collect_rows(star_schema.read_star(warehouse), *columns)) <= set(
            zip(keys, values)
        )


@pytest.mark.parametrize("location_keys", [[], [1, 1]])
def test_referential_integrity_rejects_missing_or_duplicate_dimension_keys(
    spark, location_keys
):
    facts_df = make_dataframe(
        spark,
        [(1, 1, 1)],
        "department_key bigint, location_key bigint, month_key bigint",
    )
    tables = dict.fromkeys([star_schema.FACT_TABLE, *star_schema.DIMENSIONS], facts_df)
    tables["dim_location"] = make_dataframe(
        spark, list(zip(location_keys)), "location_key bigint"
    )
    with pytest.raises(star_schema.ReferentialIntegrityError, match="dim_location"):
        star_schema.check_referential_integrity(tables)


def test_reexport_reuses_directory_and_removes_stale_partitions(warehouse):
    load(warehouse, [posting(1, "2020-01-01"), posting(2, None)], [])
    first_dir = export_postings(warehouse)
    load(warehouse, [posting(3, title='a "b", c')], [])
    second_dir = export_postings(warehouse)

    assert second_dir == first_dir
    (file,) = Path(second_dir.removeprefix("file:")).rglob("*.csv")
    assert file.parent.name == "open_year=2024"
    assert file.read_text().splitlines() == [
        ",".join(POSTING_COLUMNS),
        '3,1,https://jobs.example/1,"a ""b"", c",Plant,Leeds,Acme,2024-01-10,',
    ]


def test_export_round_trips_special_characters(spark, warehouse):
    # Deliberately garbled synthetic text.
    rng, alphabet = random.Random(6), 'a ,"\n\r\\\t#\0\ufeff\uffff🚀'
    titles = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(2000)]
    load(
        warehouse,
        [posting(job_id, title=title) for job_id, title in enumerate(titles)],
        [],
    )
    exported_df = read_by_year(spark, export_postings(warehouse))
    assert_tables_equal(exported_df.drop("open_year"), warehouse.clean())


def test_every_raw_row_is_either_valid_or_quarantined(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    warehouse = dataset.warehouse()
    quarantine_postings(warehouse)
    quarantined_df = quarantine_postings(warehouse).drop("issues")
    assert_tables_equal(
        quarantined_df.union(warehouse.table("audit", "faultless_postings").read()),
        dataset.tagged(),
    )


@pytest.mark.parametrize("dataset", ["awkward_data", "medium_data"])
def test_sandbox_samples_ten_percent_of_jobs_with_all_their_rows(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    all_rows = collect_rows(Dataset(spark, data_dir).tagged())
    sampled_rows = collect_rows(qa_sandbox_sample(spark, data_dir))

    def get_sampling_key(row: tuple):
        return row[1:] if row[1] is None else row[1]

    sampled_keys = set(map(get_sampling_key, sampled_rows))
    all_keys = set(map(get_sampling_key, all_rows))
    assert sampled_rows == {
        row: count
        for row, count in all_rows.items()
        if get_sampling_key(row) in sampled_keys
    }
    for key_type in (int, tuple):
        num_sampled, total = (
            sum(isinstance(key, key_type) for key in keys)
            for keys in (sampled_keys, all_keys)
        )
        assert abs(num_sampled - total / 10) <= 1.5 * sqrt(total) + 1


def test_sampling_depends_on_seed_and_not_on_other_rows(spark):
    postings_df = make_dataframe(spark, [posting(job_id) for job_id in range(300)])
    sample_df = sample_jobs(postings_df, 0.1, seed=1)
    subset_df = postings_df.filter("job_id > 100").repartition(3)
    assert_tables_equal(
        sample_jobs(subset_df, 0.1, seed=1), sample_df.filter("job_id > 100")
    )
    assert collect_rows(sample_jobs(postings_df, 0.1, seed=2)) != collect_rows(
        sample_df
    )


@pytest.mark.parametrize("dataset", ["awkward_data", "medium_data"])
def test_approximate_job_counts_are_within_tolerance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_rows = run_sql(render_statement("exact_jobs_opened"), data_dir).to_pylist()
    estimates = {
        (department, year): count
        for department, year, count in approx_jobs_opened(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["department"], expected["open_year"]]
        assert estimate == pytest.approx(expected["jobs"], rel=0.05, abs=2)
