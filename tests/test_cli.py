"""End-to-end CLI tests, from raw input files to reports."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from hirelake.cli.main import main
from hirelake.schema import RAW_CURRENT, RAW_HISTORY
from hirelake.warehouse import Warehouse
from tests.comparing import assert_rows


@pytest.fixture
def inputs(tmp_path) -> dict[str, str]:
    contents = {
        "history/jobs.csv": "title,job_id,department,open_date\nAnalyst,1,data,2024-01-10\n",
        "history/bad.csv": "salary\n1\n",
        "responses/board_id=3/jobs.json": json.dumps(
            {"jobs": [{"id": 2, "departments": "sales"}]}
        ),
        "boards.csv": "board_id,company_name,board_url\n3,Acme,https://boards.example/3\n",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    return {
        name.removesuffix(".csv"): str(tmp_path / name)
        for name in ("history", "responses", "boards.csv")
    }


def run(warehouse: Warehouse, *words: str, **options: str) -> int:
    options |= {"store": warehouse.root, "prefix": warehouse.prefix}
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*words, *flags])


def test_refresh_then_query_and_report(spark, warehouse, inputs, tmp_path, capsys):
    assert run(warehouse, "refresh", as_of="2024-06-15", **inputs) == 0

    query = f"SELECT concat(job_id, department) FROM {warehouse.sql_name('open_roles')}"
    assert run(warehouse, "sql", query=query) == 0
    stdout = capsys.readouterr().out
    assert "1Data" in stdout and "2Sales" in stdout

    output_path = str(tmp_path / "ageing")
    assert (
        run(
            warehouse,
            "report",
            name="open_role_ageing",
            output=output_path,
            as_of="2024-02-15",
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(output_path),
        [(None, "30-59", 1, 36, 1.0), ("Acme", "0-29", 1, 0, 1.0)],
    )


def test_each_load_runs_as_standalone_command(warehouse, inputs):
    assert run(warehouse, "ingest-history", history=inputs.pop("history")) == 0
    assert run(warehouse, "ingest-current", **inputs) == 0
    assert run(warehouse, "audit-reload") == 0
    assert (
        warehouse.bronze(RAW_HISTORY).count()
        == warehouse.bronze(RAW_CURRENT).count()
        == 1
    )
    changes_df = warehouse.table("audit", "raw_history_changes").read()
    assert_rows(changes_df.select("job_id", "old_rows", "new_rows"), [(1, 0, 1)])


def test_refresh_with_fetch_tolerates_unreachable_board(warehouse, inputs, tmp_path):
    (tmp_path / "boards.csv").write_text(
        "board_id,company_name,board_url\n3,Acme,no address\n"
    )
    del inputs["responses"]
    assert run(warehouse, "refresh", "--fetch", **inputs) == 0
    audit_df = warehouse.spark.table(f"{warehouse.prefix}audit.board_responses")
    assert_rows(audit_df.select("board_id", "outcome"), [(3, "no_answer")])


def test_streams_ingest_raw_files_and_publish_results(spark, warehouse, inputs):
    sources = {"history_files": inputs["history"], "job_alerts": inputs["responses"]}
    for job, source in sources.items():
        assert run(warehouse, "stream", "--publish", job=job, source=source) == 0
    assert_rows(warehouse.read(RAW_HISTORY).select("title"), [("Analyst",)])
    alerts_df = spark.table(f"{warehouse.prefix}live.job_alerts")
    assert_rows(alerts_df.select("job_id", "alert"), [(2, "new")])


def test_stream_of_rejected_files_does_not_truncate_bronze_table(
    warehouse, inputs, tmp_path
):
    (tmp_path / "refused").mkdir()
    (tmp_path / "refused" / "bad.csv").write_text("salary\n1\n")
    assert run(warehouse, "ingest-history", history=inputs["history"]) == 0
    options = {"job": "history_files", "source": str(tmp_path / "refused")}
    assert run(warehouse, "stream", "--publish", **options) == 0
    assert warehouse.bronze(RAW_HISTORY).count() == 1


def test_command_outputs_are_queryable_by_table_name(spark, warehouse, inputs, capsys):
    history_dir = inputs.pop("history")
    commands = [
        ("merge-history", {"history": history_dir}, "bronze.raw_history", 1),
        ("upsert-current", inputs, "bronze.raw_current", 1),
        ("materialize", {}, "stored.clean_postings WHERE open_year = 2024", 1),
        ("build-star", {}, "marts.fact_postings", 2),
        ("sketch-jobs", {}, "marts.monthly_job_sketches", 2),
        ("quarantine", {}, "audit.quarantined_postings", 2),
        ("sandbox", {"fraction": "1"}, "sandbox.raw_current", 1),
    ]
    for command, options, table, expected_count in commands:
        assert run(warehouse, command, **options) == 0
        assert (
            spark.sql(f"SELECT * FROM {warehouse.prefix}{table}").count()
            == expected_count
        )

    assert run(warehouse, "update-months") == 0
    assert run(warehouse, "track-versions", responses=inputs["responses"]) == 0
    marts_prefix = f"{warehouse.prefix}marts"
    query = f"FROM {marts_prefix}_job_versions JOIN {marts_prefix}_monthly_openings USING (department)"
    assert run(warehouse, "sql", query=query) == 0
    assert run(warehouse, "list-unused", keep="1") == 0
    assert capsys.readouterr().out.count(f"{warehouse.root}/bronze") == 2


def test_load_can_be_rolled_back_and_truncated_export_fails(
    warehouse, inputs, tmp_path
):
    assert run(warehouse, "publish-views") == 0
    assert run(warehouse, "ingest-history", history=inputs["history"]) == 0
    for text, exit_code, expected_count in [
        ('title\n"cut off', 1, 1),
        ("title\n", 0, 0),
    ]:
        (tmp_path / "export.csv").write_text(text)
        assert (
            run(warehouse, "ingest-export", export=str(tmp_path / "export.csv"))
            == exit_code
        )
        assert warehouse.read("clean_postings").count() == expected_count
    assert run(warehouse, "restore", version="2") == 0
    assert run(warehouse, "compact") == run(warehouse, "expire", keep="1") == 0
    assert run(warehouse, "restore", version="2") == 1
    assert warehouse.read("clean_postings").count() == 1


def test_saved_models_predict_in_a_later_run(spark, warehouse, small_data):
    for name in (RAW_HISTORY, RAW_CURRENT):
        warehouse.adopt_bronze(name, f"{small_data}/{name}.parquet")
    rules_path = f"{small_data}/label_rules.parquet"
    assert run(warehouse, "train", rules=rules_path, test_from="2023-07-01") == 0
    assert run(warehouse, "predict") == 0
    predictions_df = spark.table(f"{warehouse.prefix}models.predictions")
    non_null_df = predictions_df.dropna(
        subset=["predicted_department", "predicted_days"]
    )
    assert non_null_df.count() == predictions_df.count() > 0


@pytest.mark.parametrize(
    "settings",
    [{}, {"history": " "}, {"history": "here"}, {"history": "here", "as_of": "soon"}],
)
def test_missing_or_invalid_option_fails_before_job_starts(warehouse, settings):
    with pytest.raises(SystemExit) as exc_info:
        run(warehouse, "refresh", boards="boards.csv", **settings)
    assert exc_info.value.code == 2
    assert not warehouse.table("bronze", RAW_HISTORY).versions()


def test_failed_step_exits_with_code_1_and_keeps_completed_loads(
    warehouse, inputs, tmp_path
):
    (tmp_path / "boards.csv").write_text(
        "board_id,company_name,board_url\nnot a number,Acme,x\n"
    )
    assert run(warehouse, "refresh", **inputs) == 1
    assert warehouse.bronze(RAW_HISTORY).count() == 1
    assert warehouse.bronze(RAW_CURRENT).isEmpty()


@pytest.mark.parametrize(("department", "exit_code"), [("Cafe", 0), ("Café", 1)])
def test_rejects_accented_input_when_jvm_encoding_is_ascii(
    inputs, tmp_path, department, exit_code
):
    feed = json.dumps({"jobs": [{"id": 2, "departments": department}]})
    Path(inputs["responses"], "more.json").write_text(feed)
    submit_args = (
        "--conf spark.ui.enabled=false --driver-java-options -Dfile.encoding=US-ASCII"
    )
    env_overrides = {
        "PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell",
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    command = [sys.executable, "-m", "hirelake", "ingest-current", "--store=store"]
    command += [f"--{name}={inputs[name]}" for name in ("responses", "boards")]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | env_overrides,
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == exit_code
    assert (b"would garble accents" in result.stderr) == bool(exit_code)
