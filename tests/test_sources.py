"""Tests for reading CSV files and JSON responses. All malformed input is synthetic."""

import csv
import gzip
import io
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from hirelake.schema import BOARD_SCHEMA, DELIVERY_SCHEMA, RESPONSE_SCHEMA
from hirelake.session import overriding
from hirelake.sources import feeds, folders, history_csv, history_export
from hirelake.sources.history_export import InvalidExportError, read_export
from hirelake.storage.scratch import materialize
from tests.comparing import assert_rows, assert_tables_equal
from tests.made_up import at, day, make_delivery, make_dataframe, make_response
from tests.measuring import measured


def deliveries(spark, *texts: str):
    return make_dataframe(
        spark,
        [make_delivery(file_id, text) for file_id, text in enumerate(texts)],
        DELIVERY_SCHEMA,
    )


def test_arbitrary_text_round_trips_through_csv(spark):
    rng = random.Random(3)
    texts, expected = [], []
    for file_id in range(200):
        records = [
            [
                "".join(rng.choices('ab ,"\n\r\\\t🚀', k=rng.randrange(6)))
                for _ in range(2)
            ]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows([["location", "title"], *records])
        texts.append(buffer.getvalue())
        expected += [
            (file_id, *(value or None for value in record)) for record in records
        ]
    actual = history_csv.read_records(deliveries(spark, *texts))
    assert_rows(actual.select("file_id", "location", "title"), expected)


def test_megabyte_field_is_not_truncated(spark):
    title = 'line, "quoted"\n' * 70_000
    text = 'title,job_id\n"' + title.replace('"', '""') + '",5\n'
    assert_rows(
        history_csv.read_records(deliveries(spark, text)).select("title", "job_id"),
        [(title, "5")],
    )


def test_file_status_reports_first_failed_check(spark):
    statuses = {
        "": "empty",
        "\ufeff\r\n\n": "empty",
        "Title\n": "bad_header",
        "title, job_id\n": "bad_header",
        "title,\n": "bad_header",
        'salary\n"cut off': "bad_header",
        'title\n"cut off""': "open_quote",
        '\ufeff\n"title"': "accepted",
        'title\n5" nails\n': "accepted",
    }
    audit = history_csv.get_file_statuses(deliveries(spark, *statuses))
    assert_rows(audit.select("file_id", "status"), list(enumerate(statuses.values())))


RAGGED_CSV = (
    'title,job_id,close_date\nNA,1\n\n" NA ",2,9999-12-31,extra\r\n"a\\",x,1/2/2024\n'
)


def test_missing_text_is_empty_but_absent_column_is_null(spark):
    postings = history_csv.read_postings(deliveries(spark, RAGGED_CSV))
    assert_rows(
        postings.select("job_id", "title", "location", "close_date"),
        [
            (1, "", None, None),
            (2, " NA ", None, None),
            (None, "a\\", None, day("2024-01-02")),
        ],
    )
    assert_rows(
        history_csv.audit_files(deliveries(spark, RAGGED_CSV)),
        [(0, 1, "accepted", 3, 1, 1, 6)],
    )


@pytest.mark.parametrize("more", ["", '"two\nlines",3\n'])
def test_export_reader_matches_delivery_reader(spark, tmp_path, more):
    text = "\ufeff" + RAGGED_CSV.replace("\r", "") + more
    (tmp_path / "export.csv").write_text(text, encoding="utf-8")
    export_df = read_export(spark, str(tmp_path))
    assert_tables_equal(
        export_df,
        history_csv.read_postings(deliveries(spark, text)).select(export_df.columns),
    )


@pytest.mark.parametrize("header", ["title,salary", "title,title"])
def test_export_with_invalid_header_is_rejected(spark, tmp_path, header):
    (tmp_path / "export.csv").write_text(f"{header}\na,b\n")
    with pytest.raises(InvalidExportError, match="bad_header"):
        read_export(spark, str(tmp_path))


def test_split_based_export_validation_matches_delivery_statuses(spark, tmp_path):
    rng = random.Random(8)
    bodies = ("".join(rng.choices('aa,,""\n', k=rng.randrange(60))) for _ in range(120))
    texts = [rng.choice(["title\n"] * 9 + ["\n\nsalary\n"]) + body for body in bodies]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "32"}):
        lines = history_export._read_lines(spark, str(tmp_path), "\n")
        statuses = history_export._validate_files(
            history_export._summarize_splits(lines)
        )
    file_id = (
        F.regexp_extract("file_path", r"(\d+)\.csv", 1).cast("bigint").alias("file_id")
    )
    expected = history_csv.get_file_statuses(deliveries(spark, *texts)).select(
        "file_id", "status"
    )
    assert_tables_equal(statuses.select(file_id, "status"), expected)


def test_large_export_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "job_id,title\n" + '1,"Welder, Nights"\n' * 1000
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        export_df = read_export(spark, str(tmp_path))
        assert export_df.rdd.getNumPartitions() > 5 and export_df.count() == 1000


@pytest.mark.parametrize("line_ends", [["\n", "\r\n", "\n\n", "\r"], ["\r"]])
def test_multiline_records_are_reassembled_across_splits(spark, tmp_path, line_ends):
    rng = random.Random(3)

    def make_record(job_id: int) -> str:
        parts = rng.choices(
            ["é", "a b", ",", '""', *line_ends], k=rng.choice([0, 2, 5, 150])
        )
        department = rng.choice([',5" nails', ',""', ",,extra", ""])
        return f'{job_id},"{"".join(parts)}"{department}{rng.choice(line_ends)}'

    headers = [
        f"{prefix}job_id,title,department\r"
        for prefix in ("", "\ufeff", line_ends[0] * 200)
    ]
    texts = [header + "".join(map(make_record, range(25))) for header in headers]
    for i, text in enumerate(texts):
        (tmp_path / f"part {i}.csv").write_bytes(text.encode())
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        export_df = read_export(spark, str(tmp_path))
    delivery_df = history_csv.read_postings(deliveries(spark, *texts))
    assert_tables_equal(export_df, delivery_df.select(export_df.columns))
    assert export_df.count() == 75


def test_multiline_export_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "job_id,title\n" + '1,"Welder\nNights"\n' * 1000
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, settings):
        partition_counts = (
            read_export(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
        )
        sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 1000 and len(sizes) > 1


def test_multiline_records_are_reassembled_without_shuffling_text(spark, tmp_path):
    rng = random.Random(2)
    titles = [
        rng.randbytes(40).hex() + "\nNights" * rng.randrange(3) for _ in range(20_000)
    ]
    (tmp_path / "export.csv").write_text(
        "title\n" + "".join(f'"{title}"\n' for title in titles)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "200k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    with overriding(spark, settings), measured(spark) as metrics:
        assert_rows(
            read_export(spark, str(tmp_path)).select("title"), list(zip(titles))
        )
    assert metrics.shuffled < (tmp_path / "export.csv").stat().st_size / 3


def test_export_rows_are_not_sorted_or_materialized_on_read(
    spark, tmp_path, monkeypatch, capsys
):
    materialized_dfs = []

    def materialize_spy(df):
        df.explain()
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(history_export, "materialize", materialize_spy)
    (tmp_path / "export.csv").write_text(
        "job_id,title\n" + '1,"Welder\nNights"\n' * 1000
    )
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        export_df = read_export(spark, str(tmp_path)).select("job_id", "title")
        assert_rows(export_df, [(1, "Welder\nNights")] * 1000)
    assert [df.count() for df in materialized_dfs] == [1]
    scan_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "FileScan text" in scan_stage and "Sort" not in scan_stage


def test_export_read_uses_same_splits_as_validation(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "job_id,title\n" + '1,"Welder\nNights"\n' * 100
    )
    export_df = read_export(spark, str(tmp_path))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert_rows(export_df.select("job_id", "title"), [(1, "Welder\nNights")] * 100)


@pytest.mark.parametrize("split_bytes", ["90", "1m"])
def test_edge_case_records_are_reassembled_across_runs_and_batches(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(history_export, "_LINES_PER_RUN", 3)
    long_title = '"' + 'a ""b""\n\n' * 12 + '"'
    edge_cases = f',\n\n,"\n"\n1,NA\n1,NA\n2,{long_title}\n3,5" nails\n4,"a\n","\nb"\n5\n6,"é\r\n"'
    texts = [
        "\n" * 9 + f"job_id,title\n{edge_cases}\n{edge_cases}",
        "job_id,title",
        f"job_id,title\n{edge_cases}\n",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    delivery_df = history_csv.read_postings(deliveries(spark, *texts))
    with overriding(spark, settings):
        export_df = read_export(spark, str(tmp_path))
        assert_tables_equal(export_df, delivery_df.select(export_df.columns))
        assert export_df.count() == 27


def test_export_line_endings_are_detected_after_decompression(spark, tmp_path):
    text = b'job_id,title\r1,"Night\rWelder"\r2,Cook\r'
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(text, mtime=0))
    export_df = read_export(spark, str(tmp_path)).select("job_id", "title")
    assert_rows(export_df, [(1, "Night\rWelder"), (2, "Cook")])


def test_export_with_mismatched_headers_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text('title,location\n"Night\nWelder",Oslo\n')
    (tmp_path / "b.csv").write_text("location,title\nOslo,Welder\n")
    with pytest.raises(InvalidExportError, match="bad_header"):
        read_export(spark, str(tmp_path))


def test_strict_multiline_export_fails_on_ragged_record(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'job_id,title\n\n1,"Night\nWelder"\n2,Cook,extra\n'
    )
    with pytest.raises(Exception, match="does not fit the header: 2,Cook,extra"):
        read_export(spark, str(tmp_path), strict=True).collect()


def test_strict_export_fails_on_ragged_record(spark, tmp_path):
    (tmp_path / "export.csv").write_text("job_id,title\n1,Welder,extra\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_export(spark, str(tmp_path), strict=True).collect()


def test_audit_classifies_response_bodies(spark):
    outcomes = {
        ' \n{ "jobs" : [ {} , {} ] }\t': ("ok", 2),
        '{"jobs": 5, "jobs": [{}]}': ("ok", 1),
        '{"jobs": [{}], "jobs": null}': ("empty", 0),
        '{"JOBS": [{}]}': ("empty", 0),
        '{"jobs": [{}]} {}': ("invalid", None),
        '{"jobs": [{}]}, 1': ("invalid", None),
        '{"jobs": [{}]}]': ("invalid", None),
        '[{"jobs": [{}]}]': ("invalid", None),
        '{"jobs": [{}, []]}': ("invalid", None),
        '{"jobs": ["{}"]}': ("invalid", None),
        '{"jobs": ""}': ("invalid", None),
        '{"jobs": false}': ("invalid", None),
        "{'jobs': []}": ("invalid", None),
        '{"jobs": [{}], "jobs": 5}': ("invalid", None),
        '{"jobs": [{}, ""]}': ("invalid", None),
        '{"jobs": [{"id": NaN}]}': ("invalid", None),
        '{"jobs": [{"id": 01e3}]}': ("invalid", None),
        '{"jobs": [{"id": 1.}]}': ("invalid", None),
        '{"jobs": [{"other": "\\x"}]}': ("invalid", None),
        '{"jobs": [{"other": '
        + "[" * 5000
        + "9" * 5000
        + "]" * 5000
        + "}]}": ("ok", 1),
    }
    responses = make_dataframe(
        spark,
        [make_response(n, body) for n, body in enumerate(outcomes)],
        RESPONSE_SCHEMA,
    )
    audit = feeds.audit_responses(responses).select(
        "response_id", "outcome", "jobs_listed"
    )
    assert_rows(audit, [(n, *expected) for n, expected in enumerate(outcomes.values())])


def test_json_keys_are_case_sensitive_and_duplicates_keep_last_value(spark):
    job = (
        '{"id": 1, "id": 2, "Title": "x", "departments": [{"name": "A", "name": "B"}]}'
    )
    body = '{"jobs": [' + job + "]}"
    jobs = feeds.extract_listed_jobs(
        make_dataframe(spark, [make_response(1, body)], RESPONSE_SCHEMA)
    )
    assert_rows(jobs.select("job_id", "title", "department"), [(2, "", "B")])


def test_schema_drift_reports_one_type_for_duplicate_key(spark):
    responses = make_dataframe(
        spark, [make_response(1, '{"jobs": [{"id": "x", "id": 1e3}]}')], RESPONSE_SCHEMA
    )
    drift = feeds.detect_schema_drift(responses).select(
        "field_name", "json_type", "occurrences"
    )
    assert_rows(drift, [("id", "number", 1)])


@pytest.mark.parametrize(("n_jobs", "content"), [(15_500, 9000), (1, 21_000_000)])
def test_extracts_all_jobs_from_very_large_response(spark, n_jobs, content):
    text = F.repeat(F.col("body_text"), content)
    job = F.concat(
        F.lit('{"id": 7, "content": "'), text, F.lit('", "departments": "Care"}')
    )
    body = F.format_string(
        '{"jobs": [%s]}', F.array_join(F.array_repeat(job, n_jobs), ",")
    )
    responses = (
        make_dataframe(spark, [make_response(1, "x")], RESPONSE_SCHEMA)
        .repartition(1)
        .withColumn("body_text", body)
    )
    counts = (
        feeds.extract_listed_jobs(materialize(responses))
        .groupBy("job_id", "department")
        .count()
    )
    assert_rows(counts, [(7, "Care", n_jobs)])


def test_exceeding_parser_limit_raises_instead_of_classifying_response(spark):
    responses = make_dataframe(
        spark, [make_response(1, [{"n" * 60_000: 1}])], RESPONSE_SCHEMA
    )
    with pytest.raises(Exception, match="too long to be read"):
        feeds.audit_responses(responses).collect()


def test_ids_are_parsed_without_precision_loss(spark):
    ids = {
        "9.007199254740993e15": 2**53 + 1,
        "1.0000000000000000001e3": None,
        "-12.0": -12,
    }
    jobs_json = ",".join(
        f'{{"id" : {literal}, "internal_job_id":{literal}}}' for literal in ids
    )
    jobs = feeds.extract_listed_jobs(
        make_dataframe(
            spark, [make_response(1, f'{{"jobs": [{jobs_json}]}}')], RESPONSE_SCHEMA
        )
    )
    assert_rows(
        jobs.select("job_id", "internal_job_id"), [(n, n) for n in ids.values()]
    )


def test_parses_job_with_many_fields(spark):
    job = {f"field {i}": i for i in range(100)} | {"id": 9, "title": "Welder"}
    jobs = feeds.extract_listed_jobs(
        make_dataframe(spark, [make_response(1, [job])], RESPONSE_SCHEMA)
    )
    assert_rows(jobs.select("job_id", "title"), [(9, "Welder")])


def test_partition_directories_set_board_id_and_distinguish_redeliveries(
    spark, tmp_path
):
    root = tmp_path / "landing (new) 100%"
    paths = [
        "board_id=7/delivery=mon/eu/a b.csv",
        "board_id=7/delivery=tue/eu/a b.csv",
        "c.CSV",
    ]
    for hours, relative_path in enumerate(paths):
        file = root / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"title\nCafé {hours}\n", encoding="utf-8")
        os.utime(file, (at(hours).timestamp(),) * 2)
    actual = folders.read_deliveries(spark, str(root))
    expected = [
        make_delivery(0, "title\nCafé 0\n", "eu/a b.csv", board_id=7),
        make_delivery(1, "title\nCafé 1\n", "eu/a b.csv", board_id=7),
        make_delivery(2, "title\nCafé 2\n", "c.CSV", board_id=0),
    ]
    assert_tables_equal(
        actual.drop("file_id"),
        make_dataframe(spark, expected, DELIVERY_SCHEMA).drop("file_id"),
    )
    assert actual.select("file_id").distinct().count() == 3


def test_zero_byte_file_is_reported_as_empty(spark, tmp_path):
    (tmp_path / "board_id=4").mkdir()
    (tmp_path / "board_id=4" / "a+b 100%.csv").touch()
    (tmp_path / "full.csv").write_text("title\n")
    audit = history_csv.get_file_statuses(folders.read_deliveries(spark, str(tmp_path)))
    expected = [(4, "a+b 100%.csv", "empty"), (0, "full.csv", "accepted")]
    assert_rows(audit.select("board_id", "file_name", "status"), expected)


def test_hidden_and_compressed_files_are_reported_as_skipped(spark, tmp_path):
    (tmp_path / "_old").mkdir()
    skipped_files = ["_c.csv", ".d.csv", "_old/e.csv", "f.csv.gz"]
    for name in [*skipped_files, "_SUCCESS"]:
        (tmp_path / name).write_text("title\n")
    audit = history_csv.get_file_statuses(folders.read_deliveries(spark, str(tmp_path)))
    assert_rows(
        audit.select("file_name", "status"),
        [(name, "skipped") for name in skipped_files],
    )


def test_reads_saved_json_files_as_responses(spark, tmp_path):
    (tmp_path / "board_id=2").mkdir()
    (tmp_path / "board_id=2" / "jobs.json").write_text(
        json.dumps({"jobs": [{"id": 5}]}, indent=2)
    )
    boards = make_dataframe(
        spark, [(2, "Acme", "https://boards.example/2")], BOARD_SCHEMA
    )
    jobs = feeds.extract_listed_jobs(
        folders.read_responses(spark, str(tmp_path)), boards
    )
    assert_rows(jobs.select("job_id", "company_name"), [(5, "Acme")])
