"""Tests for streaming jobs under late-arriving data, restarts and mid-batch failures."""

import random
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hirelake.dataset import Dataset
from hirelake.schema import (
    BOARD_SCHEMA,
    DELIVERY_SCHEMA,
    POSTING_SCHEMA,
    RESPONSE_SCHEMA,
)
from hirelake.session import overriding
from hirelake.statements import render_statement
from hirelake.storage import buckets, files
from hirelake.streaming import bronze, monitors, notices, views
from hirelake.streaming.arrivals import read_folder_stream
from hirelake.streaming.base import InputChanged
from hirelake.tracking import versions
from tests.comparing import assert_rows, assert_tables_equal, run_sql
from tests.made_up import (
    AS_OF,
    SCHEMAS,
    make_arrow_table,
    make_edge_case_tables,
    make_delivery,
    make_dataframe,
    posting,
    make_response,
)


class LandingZone:
    """A streaming source directory where each added Parquet file becomes one micro-batch."""

    def __init__(self, spark, tmp_path, schema):
        self._folder = tmp_path / "landing"
        self._schema = schema
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_folder_stream(
            spark, str(self._folder), schema, files_per_batch=1
        )

    def add(self, *rows: tuple):
        table = make_arrow_table(list(rows), self._schema)
        pq.write_table(table, self._folder / f"{next(self._numbers)}.parquet")
        return self.stream


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


RAW_TABLES = ("raw_history", "raw_current")
FEED_TABLES = ("board_responses",)

# Job name -> (job factory, streaming source tables, names of its static inputs in Dataset).
JOBS = {
    "stream_history_files": (bronze.HistoryFiles, ("history_files",), ()),
    "stream_current_snapshot": (bronze.CurrentSnapshot, FEED_TABLES, ("boards",)),
    "stream_roles_overview": (views.RolesOverview, FEED_TABLES, ("history", "boards")),
    "stream_monthly_activity": (
        lambda *args: views.MonthlyActivity(*args, AS_OF),
        RAW_TABLES,
        (),
    ),
    "stream_feed_health": (monitors.FeedHealth, FEED_TABLES, ()),
    "stream_feed_quality": (monitors.FeedQuality, FEED_TABLES, ("boards",)),
    "stream_failure_bursts": (monitors.FailureBursts, FEED_TABLES, ()),
    "stream_job_closures": (notices.JobClosures, FEED_TABLES, ()),
    "stream_job_alerts": (notices.JobAlerts, FEED_TABLES, ("history",)),
}


@pytest.mark.parametrize("name", JOBS)
def test_crash_after_any_write_causes_no_data_loss_or_duplicates(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    make_job, tables, input_names = JOBS[name]
    dataset = Dataset(spark, awkward_data)
    job = make_job(
        spark,
        str(tmp_path / "job"),
        *(getattr(dataset, attr)() for attr in input_names),
    )
    rows = [row for table in tables for row in make_edge_case_tables(seed=1)[table]]
    random.Random(name).shuffle(rows)
    landing = LandingZone(spark, tmp_path, SCHEMAS[tables[0]])
    job.catch_up(landing.add(*rows[::2]))

    commit, crashes = files.rename, []

    def commit_and_crash(*args):
        crashes.append(commit(*args))
        raise OSError("power cut")

    monkeypatch.setattr(files, "rename", commit_and_crash)
    landing.add(*rows[1::2])
    result_df = None
    while result_df is None:
        try:
            result_df = job.catch_up(landing.stream)
        except StreamingQueryException as error:
            assert "power cut" in str(error) and len(crashes) < 10
    assert crashes
    assert_tables_equal(result_df, run_sql(render_statement(name), awkward_data))


@pytest.mark.parametrize("name", [name for name in JOBS if "_feed_" not in name])
def test_single_row_batch_reads_one_key_regardless_of_state_size(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    make_job, (table, *_), input_names = JOBS[name]
    status = 503 if name == "stream_failure_bursts" else 200
    make_row = {
        "history_files": lambda n: make_delivery(n, "job_id\n1\n", board_id=n),
        "board_responses": lambda n: make_response(n, [n], board_id=n, status=status),
        "raw_history": posting,
    }[table]
    static_inputs = {
        "history": make_dataframe(spark, [posting(n) for n in range(101)]),
        "boards": make_dataframe(
            spark, [(n, f"Company {n}", "") for n in range(101)], BOARD_SCHEMA
        ),
    }
    job = make_job(spark, str(tmp_path / "job"), *map(static_inputs.get, input_names))
    landing = LandingZone(spark, tmp_path, SCHEMAS[table])
    job.start(landing.add(*map(make_row, range(100)))).awaitTermination()

    for data_file in (tmp_path / "job").glob("*/revision=*/*.parquet"):
        data_file.write_text(
            "damage made up for the test, which fails any batch that reads it"
        )
    original_around = buckets.BucketedTable.around
    lookup_row_counts = []

    def around_spy(*args):
        lookup_row_counts.append(original_around(*args).count())
        return original_around(*args)

    monkeypatch.setattr(buckets.BucketedTable, "around", around_spy)
    query = job.start(landing.add(make_row(100)))
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert {(op.numRowsUpdated, op.numRowsTotal) for op in state_operators} == {
        (1, 101)
    }
    assert sum(lookup_row_counts) < 25


def test_restart_with_changed_static_inputs_raises(spark, tmp_path):
    history_df = make_dataframe(spark, [posting(1), posting(2)])
    empty_boards_df = make_dataframe(spark, [], BOARD_SCHEMA)
    cases = [
        (notices.JobAlerts, [history_df], [history_df.limit(1)]),
        (
            views.RolesOverview,
            [history_df, empty_boards_df],
            [history_df.limit(1), empty_boards_df],
        ),
        (
            views.RolesOverview,
            [history_df, empty_boards_df],
            [history_df, make_dataframe(spark, [(1, "A", "")], BOARD_SCHEMA)],
        ),
        (views.MonthlyActivity, [AS_OF], [date(2025, 1, 1)]),
    ]
    for make_job, original_inputs, changed_inputs in cases:
        job_dir = str(tmp_path / make_job.__name__)
        make_job(spark, job_dir, *original_inputs)
        with pytest.raises(InputChanged):
            make_job(spark, job_dir, *changed_inputs)
        make_job(spark, job_dir, *original_inputs)


def test_clean_postings_are_deduplicated_across_restarts(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, POSTING_SCHEMA)
    job_dir = str(tmp_path / "job")
    old_posting = posting(1, "1900-01-01")
    assert_rows(
        views.CleanPostings(spark, job_dir).catch_up(
            landing.add(old_posting, old_posting)
        ),
        [old_posting],
    )
    landing.add(posting(1, "1900-01-01", title=" Welder "), posting(None, None))
    assert_rows(
        views.CleanPostings(spark, job_dir).catch_up(landing.stream),
        [old_posting, posting(None, None)],
    )


def test_stale_delivery_does_not_restore_rows_of_emptied_file(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, DELIVERY_SCHEMA)
    job = bronze.HistoryFiles(spark, str(tmp_path / "job"))
    landing.add(make_delivery(1, "job_id\n1\n"), make_delivery(9, "salary\n"))
    assert job.catch_up(landing.stream).count() == 1
    landing.add(make_delivery(3, "job_id\n"))
    assert job.catch_up(landing.stream).isEmpty()
    assert job.catch_up(landing.add(make_delivery(2, "job_id\n2\n"))).isEmpty()
    assert_rows(
        job.audit.read().filter("file_id = 9").select("status"), [("bad_header",)]
    )


def test_snapshot_skips_stale_responses_and_is_idempotent(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, RESPONSE_SCHEMA)
    job = bronze.CurrentSnapshot(
        spark, str(tmp_path / "job"), make_dataframe(spark, [], BOARD_SCHEMA)
    )
    job.catch_up(landing.add(make_response(2, [20])))
    job.catch_up(landing.add(make_response(1, [10]), make_response(3, [])))
    assert job.rows.changes().filter("revision = 2").isEmpty()
    current_df = job.catch_up(
        landing.add(make_response(2, [20]), make_response(2, [20]))
    )
    assert_rows(current_df.select("job_id"), [(20,)])


def test_role_stays_in_overview_while_any_board_lists_it(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, RESPONSE_SCHEMA)
    job = views.RolesOverview(
        spark,
        str(tmp_path / "job"),
        make_dataframe(spark, []),
        make_dataframe(spark, [], BOARD_SCHEMA),
    )
    care_role, legal_role = (
        {"id": 1, "departments": name} for name in ("Care", "Legal")
    )
    for batch, expected in [
        (
            [make_response(1, [care_role]), make_response(2, [care_role], board_id=2)],
            [("Care", 1)],
        ),
        ([make_response(3, [legal_role])], [("Care", 1), ("Legal", 1)]),
        ([make_response(4, [legal_role], board_id=2)], [("Legal", 1)]),
    ]:
        assert_rows(
            job.catch_up(landing.add(*batch)).select("department", "total_roles"),
            expected,
        )


@pytest.mark.parametrize("n_known", [0, 30])
def test_state_is_not_skewed_by_single_company_or_unknown_boards(
    spark, tmp_path, n_known
):
    landing = LandingZone(spark, tmp_path, RESPONSE_SCHEMA)
    boards_df = make_dataframe(
        spark, [(n, "Acme", "") for n in range(n_known)], BOARD_SCHEMA
    )
    job = views.RolesOverview(
        spark, str(tmp_path / "job"), make_dataframe(spark, []), boards_df
    )
    overview_df = job.catch_up(
        landing.add(*(make_response(n, [n, 99], board_id=n) for n in range(30)))
    )
    assert_rows(overview_df.select("total_roles"), [(31,)])
    checkpoint = f"{job.folder}/checkpoint"
    state_sizes = set()
    for operator_id in files.list_entry_names(spark, f"{checkpoint}/state"):
        state_df = spark.read.load(
            checkpoint, "statestore", operatorId=operator_id
        ).select("value.*")
        state_sizes |= {
            len(row.groupState.listed)
            for row in state_df.collect()
            if "groupState" in row
        }
    assert state_sizes == {2}


def test_late_row_reassigns_undated_rows_and_removes_empty_month(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, POSTING_SCHEMA)
    job = views.MonthlyActivity(spark, str(tmp_path / "job"), AS_OF)
    assert_rows(
        job.catch_up(landing.add(posting(1, None, "2024-03-01"))),
        [(date(2024, 6, 1), 1, 1)],
    )
    assert_rows(
        job.catch_up(landing.add(posting(1, "2024-02-10"))), [(date(2024, 2, 1), 1, 1)]
    )


def test_late_failure_merges_two_bursts(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, RESPONSE_SCHEMA)
    job = monitors.FailureBursts(spark, str(tmp_path / "job"))
    landing.add(make_response(1, None, status=503), make_response(3, None, status=None))
    assert_rows(job.catch_up(landing.stream).select("failures"), [(1,), (1,)])
    assert_rows(
        job.catch_up(landing.add(make_response(2, "<html>"))).select("failures"), [(3,)]
    )


def test_late_responses_are_written_to_side_table_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, RESPONSE_SCHEMA)
    job = monitors.FeedHealth(spark, str(tmp_path / "job"))
    late_response = make_response(2, [1], hours=1, delay=25)
    landing.add(make_response(1, [1, 2], delay=24), late_response)
    assert_rows(
        job.catch_up(landing.add(late_response)).drop("hour_start"), [(1, 0, 0, 1, 2)]
    )
    assert_rows(job.late.read().select("response_id"), [(2,)])


def test_closure_is_retracted_when_job_reappears(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, RESPONSE_SCHEMA)
    job = notices.JobClosures(spark, str(tmp_path / "job"))
    closures_df = job.catch_up(
        landing.add(make_response(1, [1, 2]), make_response(30, [1]))
    )
    assert_rows(closures_df.select("job_id", "close_date"), [(2, date(2024, 6, 21))])
    assert job.catch_up(landing.add(make_response(60, [1, 2]))).isEmpty()


def test_out_of_order_version_merges_match_full_rebuild(
    spark, awkward_data, tmp_path, monkeypatch
):
    rows = make_edge_case_tables(seed=1)["board_responses"]
    first_df, second_df, third_df = (
        make_dataframe(spark, rows[start::3], RESPONSE_SCHEMA) for start in range(3)
    )
    history = versions.VersionHistory(spark, str(tmp_path))
    history.merge(first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(versions, "job_versions", lambda observations_df: 1 / 0)
        history.merge(second_df)
    history.merge(third_df)
    assert_tables_equal(
        history.read(), run_sql(render_statement("job_version_history"), awkward_data)
    )
