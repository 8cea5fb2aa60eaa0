"""Tests for warehouse ingestion, refresh and validation, with a focus on failure handling."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelake.jobs import merge
from hirelake.jobs.ingest import (
    LoadReport,
    prepare_current_load,
    ingest_current,
    ingest_history,
    ingest_history_export,
)
from hirelake.jobs.refresh import (
    RefreshStepError,
    UnreadableRelationsError,
    refresh,
    row_counts,
)
from hirelake.schema import (
    BOARD_SCHEMA,
    DELIVERY_SCHEMA,
    RAW_CURRENT,
    RAW_HISTORY,
    RESPONSE_SCHEMA,
    SchemaMismatchError,
)
from hirelake.sources.history_export import InvalidExportError
from hirelake.storage.versions import UnknownVersionError
from hirelake.warehouse import Warehouse
from tests.comparing import assert_rows, assert_tables_equal
from tests.made_up import AS_OF, make_delivery, make_dataframe, posting, make_response


@pytest.fixture(scope="module")
def boards(spark):
    return make_dataframe(
        spark, [(1, "Acme", "https://boards.example/1")], BOARD_SCHEMA
    )


def files(spark, *csv_texts: str):
    return make_dataframe(
        spark,
        [make_delivery(i, text) for i, text in enumerate(csv_texts)],
        DELIVERY_SCHEMA,
    )


def make_responses_df(spark, *bodies):
    return make_dataframe(
        spark,
        [make_response(i, body) for i, body in enumerate(bodies)],
        RESPONSE_SCHEMA,
    )


def with_failing_column(df, column: str):
    """Return a DataFrame that raises an error when a non-null value in the column is evaluated."""
    return df.withColumn(
        column, F.when(F.isnull(column), F.col(column)).otherwise(F.raise_error("lost"))
    )


def read_job_ids(warehouse: Warehouse, relation: str) -> list[int]:
    return sorted(row.job_id for row in warehouse.read(relation).collect())


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same storage and catalog in a new Spark session to simulate a separate run."""
    return Warehouse(warehouse.spark.newSession(), warehouse.root, warehouse.prefix)


def test_views_reflect_reloads_across_sessions(spark, warehouse):
    warehouse.set_up()
    warehouse.publish_views(AS_OF)
    reader = reopen_warehouse(warehouse)
    for ids in ([1, 2], [1, 2], [3]):
        loader = reopen_warehouse(warehouse)
        csv_text = "job_id\n" + "".join(f"{job_id}\n" for job_id in ids)
        assert ingest_history(loader, files(loader.spark, csv_text)).rows_loaded == len(
            ids
        )
        assert (
            read_job_ids(warehouse, RAW_HISTORY)
            == read_job_ids(warehouse, "open_roles")
            == ids
        )
        assert read_job_ids(reader, "clean_postings") == ids


@pytest.mark.parametrize(
    ("text", "status"),
    [
        ("", "empty"),
        ("salary\n1\n", "bad_header"),
        ('job_id,title\n2,"cut\n3,x\n', "open_quote"),
    ],
)
def test_invalid_export_leaves_history_unchanged(
    spark, warehouse, tmp_path, text, status
):
    warehouse.replace_bronze(RAW_HISTORY, make_dataframe(spark, [posting(1)]))
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(InvalidExportError, match=status):
        ingest_history_export(warehouse, str(tmp_path / "export.csv"))
    assert read_job_ids(warehouse, RAW_HISTORY) == [1]


def test_reloads_retain_three_versions_and_restore_survives_source_expiry(
    spark, warehouse
):
    warehouse.set_up()
    for job_id in range(2, 7):
        warehouse.replace_bronze(RAW_HISTORY, make_dataframe(spark, [posting(job_id)]))
    data_dir = Path(warehouse.path("bronze", RAW_HISTORY).removeprefix("file:"), "data")
    assert len(list(data_dir.iterdir())) == 3

    for version in (3, 99):
        with pytest.raises(UnknownVersionError):
            warehouse.restore_bronze(RAW_HISTORY, version)
    assert read_job_ids(warehouse, RAW_HISTORY) == [6]
    warehouse.restore_bronze(RAW_HISTORY, 4)
    assert warehouse.expire_bronze(RAW_HISTORY, keep=1).kept == [7]
    assert (
        read_job_ids(warehouse, RAW_HISTORY) == [4]
        and len(list(data_dir.iterdir())) == 1
    )


def test_rerun_completes_partial_setup(spark, warehouse, boards, monkeypatch):
    inputs = files(spark, "job_id\n2\n"), make_responses_df(spark, [3]), boards, AS_OF
    with monkeypatch.context() as patch, pytest.raises(
        RefreshStepError, match="set up"
    ):
        patch.setattr(Warehouse, "_define_view", lambda *args: 1 / 0)
        refresh(warehouse, *inputs)
    assert (
        refresh(Warehouse(spark, warehouse.root, warehouse.prefix), *inputs).count()
        == 11
    )
    assert read_job_ids(reopen_warehouse(warehouse), "open_roles") == [2, 3]


def test_rejected_files_preserve_table_but_header_only_file_truncates_it(
    spark, warehouse
):
    report = ingest_history(warehouse, files(spark, "job_id\n1\n", "salary\n2\n"))
    assert report == LoadReport(1, {"accepted": 1, "bad_header": 1})

    assert ingest_history(warehouse, files(spark, "")) == LoadReport(None, {"empty": 1})
    assert_rows(
        warehouse.table("audit", "history_files").read().select("status"), [("empty",)]
    )
    assert read_job_ids(warehouse, RAW_HISTORY) == [1]

    assert (
        ingest_history(warehouse, files(spark, "job_id\n1\n", "job_id\n")).rows_loaded
        == 0
    )
    assert read_job_ids(warehouse, RAW_HISTORY) == []


def test_unusable_responses_leave_current_table_unchanged(spark, warehouse, boards):
    report = ingest_current(
        warehouse, make_responses_df(spark, [1, 2], [2, 3], "<html>"), boards
    )
    assert report == LoadReport(2, {"invalid": 1, "ok": 2})
    assert (
        ingest_current(
            warehouse, make_responses_df(spark, [], "{}"), boards
        ).rows_loaded
        is None
    )
    assert read_job_ids(warehouse, RAW_CURRENT) == [2, 3]


def test_failed_refresh_preserves_completed_loads_and_can_be_rerun(
    spark, warehouse, boards, caplog
):
    warehouse.replace_bronze(RAW_CURRENT, make_dataframe(spark, [posting(1)]))
    warehouse.set_up()
    warehouse.publish_views(AS_OF)
    history_df = files(spark, "job_id\n2\n")
    responses_df = make_responses_df(spark, [3])

    with pytest.raises(RefreshStepError, match="load history"):
        refresh(
            warehouse,
            with_failing_column(history_df, "csv_text"),
            responses_df,
            boards,
            AS_OF,
        )
    assert read_job_ids(warehouse, "clean_postings") == [1]

    with pytest.raises(RefreshStepError, match="load current jobs"):
        refresh(
            warehouse,
            history_df,
            with_failing_column(responses_df, "body_text"),
            boards,
            AS_OF,
        )
    assert read_job_ids(warehouse, "clean_postings") == [1, 2]

    with caplog.at_level(logging.INFO, "hirelake"):
        restarted = Warehouse(spark, warehouse.root, warehouse.prefix)
        assert refresh(restarted, history_df, responses_df, boards, AS_OF).count() == 11
    assert read_job_ids(warehouse, "clean_postings") == [2, 3]
    assert "silver clean_postings has 2 rows" in caplog.messages


def test_new_catalog_reads_existing_data(spark, warehouse):
    ingest_history(warehouse, files(spark, "job_id,department\n1,data\n"))
    other_warehouse = Warehouse(spark.newSession(), warehouse.root, prefix="other_")
    other_warehouse.set_up()
    other_warehouse.publish_views()
    overview_df = spark.sql(
        "SELECT department, total_roles FROM other_gold.roles_overview"
    )
    assert_rows(overview_df, [("Data", 1)])
    assert_rows(spark.sql("SELECT job_id FROM other_bronze.raw_history"), [(1,)])


def test_adopt_bronze_rejects_schema_mismatch(spark, warehouse, tmp_path):
    mismatched_df = make_dataframe(spark, [posting(1)]).withColumn(
        "job_id", F.col("job_id").cast("string")
    )
    mismatched_df.write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(SchemaMismatchError, match=RAW_HISTORY):
        warehouse.adopt_bronze(RAW_HISTORY, str(tmp_path / "wrong"))


def test_row_counts_reports_unreadable_relations(spark, warehouse, tmp_path):
    make_dataframe(spark, [posting(1)]).write.parquet(str(tmp_path / "history"))
    warehouse.adopt_bronze(RAW_HISTORY, str(tmp_path / "history"))
    warehouse.set_up()
    warehouse.publish_views(AS_OF)
    for file in tmp_path.rglob("*.parquet"):
        file.write_text("damage made up for the test")
    with pytest.raises(UnreadableRelationsError) as exc_info:
        row_counts(warehouse, [RAW_HISTORY, RAW_CURRENT, "roles_overview"])
    assert exc_info.value.relations == [RAW_HISTORY, "roles_overview"]


def test_prefix_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), prefix="a; DROP")


def test_upsert_is_idempotent(spark, warehouse, boards):
    warehouse.replace_bronze(
        RAW_CURRENT,
        make_dataframe(spark, [posting(1), posting(1), posting(2), posting(None)]),
    )
    source_df, _ = prepare_current_load(
        warehouse, make_responses_df(spark, [1, 3, 3, None]), boards
    )
    merged_df = merge.upsert_current(warehouse, source_df)
    expected_actions = [(1, "replaced"), (2, "kept"), (None, "kept"), (3, "inserted")]
    assert_rows(merged_df.select("job_id", "merge_action"), expected_actions)
    merge.upsert_current(warehouse, source_df)
    assert_tables_equal(warehouse.bronze(RAW_CURRENT), merged_df.drop("merge_action"))


def test_history_merge_is_idempotent_and_atomic(spark, warehouse):
    warehouse.replace_bronze(
        RAW_HISTORY,
        make_dataframe(spark, [posting(1, title="Old"), posting(2), posting(None)]),
    )
    source_df = make_dataframe(
        spark, [posting(1), posting(None), posting(None, title="New")] * 2
    )
    merged_df = merge.merge_history(warehouse, source_df)
    expected_origins = [(1, "delivered")] * 2 + [
        (None, "delivered"),
        (2, "stored"),
        (None, "stored"),
    ]
    assert_rows(merged_df.select("job_id", "origin"), expected_origins)
    merge.merge_history(warehouse, source_df)
    with pytest.raises(Exception, match="lost"):
        merge.merge_history(warehouse, with_failing_column(source_df, "title"))
    assert_tables_equal(warehouse.bronze(RAW_HISTORY), merged_df.drop("origin"))
