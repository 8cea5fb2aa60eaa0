"""Tests for feed fetching and database loading that need no network or server."""

import io
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl
from uuid import uuid4

import pytest

from hirelake.jobs import fetch
from hirelake.jobs.ingest import ingest_current
from hirelake.schema import BOARD_SCHEMA, RAW_CURRENT, RAW_HISTORY
from tests.comparing import assert_rows
from tests.made_up import make_dataframe

BOARD_ROW = {"board_url": "https://boards.example/1"}


@pytest.mark.parametrize(
    ("answer", "expected"),
    [
        (addinfourl(io.BytesIO("é".encode()), {}, "", 200), (200, "é")),
        (
            addinfourl(
                io.BytesIO(b"\x80"), {"Content-Type": "charset=cp1252"}, "", 200
            ),
            (200, "€"),
        ),
        (addinfourl(io.BytesIO(b"caf\xe9"), {}, "", 200), (200, "café")),
        (HTTPError("", 503, "busy", {}, io.BytesIO(b"later")), (503, "later")),
        (URLError("no such host"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_handles_responses_and_errors(monkeypatch, answer, expected):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, timeout))
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    assert fetch.http_get(BOARD_ROW, 30) == expected
    assert requests == [(BOARD_ROW["board_url"], 30)]


def test_http_get_rejects_file_urls(tmp_path):
    (tmp_path / "private.json").write_text("{}")
    assert fetch.http_get({"board_url": (tmp_path / "private.json").as_uri()}, 1) == (
        None,
        None,
    )


def test_fetches_each_board_once_and_ingests_saved_responses(
    spark, warehouse, tmp_path
):
    responses = {
        1: (200, '{"jobs": [{"id": 5, "title": "é"}]}'),
        2: (404, "gone"),
        3: (None, None),
    }
    boards_df = make_dataframe(
        spark,
        [(n, f"Company {n}", f"https://boards.example/{n}") for n in responses],
        BOARD_SCHEMA,
    )

    def fake_transport(board, timeout):
        Path(tmp_path, f"{board['board_id']} {timeout} {uuid4()}").touch()
        return responses[board["board_id"]]

    report_df = fetch.fetch_feeds(warehouse, boards_df, fake_transport).drop(
        "company_name"
    )
    for _ in range(2):
        assert_rows(
            report_df,
            [
                (1, "fetched", 200, 36),
                (2, "http_error", 404, None),
                (3, "no_answer", None, None),
            ],
        )
    assert sorted(file.name[:4] for file in tmp_path.iterdir()) == [
        "1 30",
        "2 30",
        "3 30",
    ]

    fetch.fetch_feeds(warehouse, boards_df, lambda board, timeout: (500, None))
    ingest_current(warehouse, fetch.read_saved_responses(warehouse), boards_df)
    assert_rows(
        warehouse.read(RAW_CURRENT).select("job_id", "company_name"), [(5, "Company 1")]
    )
