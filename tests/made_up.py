"""Synthetic test data: factories for single rows and for deliberately dirty datasets."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.schema import (
    BOARD_SCHEMA,
    DELIVERY_SCHEMA,
    LABEL_RULE_SCHEMA,
    POSTING_SCHEMA,
    POSTING_COLUMNS,
    RESPONSE_SCHEMA,
)

SCHEMAS = {
    "raw_history": POSTING_SCHEMA,
    "raw_current": POSTING_SCHEMA,
    "history_files": DELIVERY_SCHEMA,
    "board_responses": RESPONSE_SCHEMA,
    "boards": BOARD_SCHEMA,
    "label_rules": LABEL_RULE_SCHEMA,
}
AS_OF = date(2024, 6, 15)
BASE_TIMESTAMP = datetime(2024, 6, 20, tzinfo=timezone.utc)


def day(iso_date: str | None) -> date | None:
    return None if iso_date is None else date.fromisoformat(iso_date)


def at(hours: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=hours)


def posting(job_id, opened="2024-01-10", closed=None, **changes) -> tuple:
    """Build a posting row with valid defaults and optional column overrides."""
    values = (job_id, 1, "https://jobs.example/1", "Welder", "Plant", "Leeds", "Acme")
    row = (
        dict(zip(POSTING_COLUMNS, (*values, day(opened), day(closed)), strict=True))
        | changes
    )
    return tuple(row.values())


def make_delivery(
    file_id: int, content: str, file_name="jobs.csv", board_id=1, hours=None
) -> tuple:
    return (
        file_id,
        board_id,
        file_name,
        at(file_id if hours is None else hours),
        content,
    )


def make_response(
    response_id: int, body, board_id=1, hours=None, status=200, delay=0
) -> tuple:
    """Build a board response row. `body` can be raw text or a list of jobs or job IDs."""
    if isinstance(body, list):
        body = json.dumps(
            {"jobs": [job if isinstance(job, dict) else {"id": job} for job in body]}
        )
    hours = response_id if hours is None else hours
    return response_id, board_id, at(hours), at(hours + delay), status, body


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: StructType | str = POSTING_SCHEMA
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables so that ties, duplicates and conflicts are frequent."""
    rng = random.Random(seed)
    history = [_make_edge_case_posting(rng) for _ in range(900)]
    history += [posting(5000 + n, "2024-03-05", company_name="Bolt") for n in range(60)]
    return {
        "raw_history": history + rng.sample(history, 60) + [(None,) * 9] * 2,
        "raw_current": [_make_edge_case_posting(rng) for _ in range(80)]
        + rng.sample(history, 30),
        "history_files": [
            _make_edge_case_delivery(rng, file_id) for file_id in range(60)
        ],
        "board_responses": [
            row
            for n in range(170)
            for row in [_make_edge_case_response(rng, n)] * rng.choice([1, 1, 2])
        ],
        "boards": [
            (n, name, f"https://boards.example/{n}") for n, name in _BOARDS.items()
        ],
        "label_rules": _RULES,
    }


_IDS = [None, None, 0, -3, 7, 7, 7, 2**63 - 1, -(2**63), 2**53 + 1]
_TITLES = [
    *(None, "", "  ", "\t", "NA", "QA", "qa", "🚀", "Data Engineer", "data engineer"),
    *(" Data Enginer ", "Data Engineers", "Senior Data Engineer", 'The "Best", Job'),
    *("back\\slash\\", "two\nlines", "two\r\nlines", "Caf\xe9 Manager"),
    *("Cafe\N{COMBINING ACUTE ACCENT} Manager", '"', "#1 Welder", "Welder\xa0"),
]
_DEPARTMENTS = [
    None,
    "",
    "database",
    "Data",
    " SALES x",
    "Big Data",
    "Unknown Department",
    "\tOps",
]
_LOCATIONS = [
    None,
    " ",
    "Netherlands or South Africa",
    "NETHERLANDS",
    "100% remote",
    "leeds",
    "Leeds",
]
_COMPANIES = [None, "", "Acme", "Acme", " Acme", "acme", "Bolt", "Ölund"]
_EDGE_CASE_DATES = [
    date(1900, 1, 1),
    date(2022, 2, 28),
    date(2023, 6, 16),
    AS_OF,
    date(2099, 12, 31),
]
_BOARDS = {1: "Acme", 2: "Acme", 3: " Bolt", 9: "Never Asked"}
_RULES = [
    (5, "department", "contains", "DATA", "Analytics"),
    (-2, "department", "prefix", "datab", "Databases"),
    (6, "department", "prefix", "s_les", "Never"),
    (7, "department", "prefix", "sales", "Sales"),
    (8, "department", "suffix", "ops", "Never"),
    (9, "title", "prefix", "data", "Never"),
    (10, "location", "contains", "0% r", "Remote"),
    (11, "location", "prefix", "le", "England"),
    (12, "location", "contains", "'\\", "Never"),
    (13, "location", "prefix", "", "Elsewhere"),
]
_ID_TEXTS = [
    "",
    "NA",
    " NA ",
    "7",
    " 12 ",
    "12.0",
    "12.5",
    "1e3",
    "1,000",
    "007",
    "-0",
    "9" * 19,
]
_DATE_TEXTS = [
    *(
        "",
        "null",
        "soon",
        "2024-02-30",
        "2024/1/5",
        "01/05/2024",
        "9999-12-31",
        "2024-06-20",
    ),
    *("2024-01-31T23:30:00-05:00", " 2024-05-01 08:00 ", "2024-01-05 tbc"),
]
_MALFORMED_FILES = [
    "",
    "\r\n\n",
    "job_id;title\n1;x\n",
    "title,title\n",
    'title\n"cut off',
    "title\n",
]
_MALFORMED_BODIES = [
    *(
        None,
        "",
        "<html>",
        "{}",
        "[]",
        "null",
        '{"jobs":null}',
        '{"jobs":[]}',
        '{"jobs":{}}',
    ),
    *('{"jobs":[{"id":1},2]}', '{"jobs":[null]}', '{"jobs":[{"id":1}]} x'),
    *('{"jobs":[{"id"', '{"Jobs":[{}]}'),
]
_LABEL_SHAPES = [
    *(
        None,
        [],
        [{}],
        [None],
        [7],
        [True, "Data"],
        "Leeds",
        {"name": "Data"},
        5,
        [{"name": None}],
    ),
    [
        {"name": "Data", "location": "Leeds"},
        {"name": "Ops", "location": {"name": " York "}},
    ],
    [{"name": "Data", "location": {"name": "Leeds"}}],
    [{"name": "HQ", "location": 7}, {"location": {}}],
]


def _make_edge_case_posting(rng: random.Random) -> tuple:
    open_date = AS_OF - timedelta(days=rng.randrange(-10, 500))
    close_date = open_date + timedelta(days=rng.choice([-5, 0, 1, 14, 30, 31, 60, 90]))
    return (
        rng.choice(_IDS) if rng.random() < 0.3 else rng.randrange(400),
        rng.choice(_IDS) if rng.random() < 0.1 else rng.randrange(3000),
        rng.choice([None, "", f"u{rng.randrange(3000)}"]),
        *map(rng.choice, (_TITLES, _DEPARTMENTS, _LOCATIONS, _COMPANIES)),
        rng.choices([open_date, None, rng.choice(_EDGE_CASE_DATES)], [16, 3, 1])[0],
        rng.choices([close_date, None, rng.choice(_EDGE_CASE_DATES)], [14, 5, 1])[0],
    )


def _make_edge_case_delivery(rng: random.Random, file_id: int) -> tuple:
    header = rng.sample(POSTING_COLUMNS, rng.randint(1, 9))
    values_by_suffix = {"id": _ID_TEXTS, "date": _DATE_TEXTS}
    value_pools = [
        values_by_suffix.get(column.rpartition("_")[2], _TITLES[4:])
        for column in header
    ]
    records = [list(map(rng.choice, value_pools)) for _ in range(rng.randrange(12))]
    records = [rng.choice([r, r, r, r[:-1], [*r, "extra"], []]) for r in records]
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [header, *records]
    )
    csv_text = rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )
    content = rng.choice(_MALFORMED_FILES) if rng.random() < 0.25 else csv_text
    file_name = rng.choice(["a.csv", "A.csv", "b.csv", "old/b.csv", "c.csv"])
    return make_delivery(
        file_id, content, file_name, rng.randint(1, 4), hours=rng.randrange(3)
    )


def _make_edge_case_response(rng: random.Random, response_id: int) -> tuple:
    def make_job() -> dict:
        fields = {
            "id": rng.choice([*_IDS, "12", "J-1", 1, 2, 3, 900, True]),
            "internal_job_id": rng.choice([1, "1e3", None]),
            "title": rng.choice(["Welder", "Welder", "Welder", " Welder", None, 5]),
            "updated_at": rng.choice(_DATE_TEXTS),
            "departments": rng.choice(_LABEL_SHAPES),
            "offices": rng.choice(_LABEL_SHAPES),
            "odd.name ": rng.choice([1.5, False, "text"]),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    jobs = [make_job() for _ in range(rng.randint(1, 7))]
    return make_response(
        response_id,
        rng.choice(_MALFORMED_BODIES) if rng.random() < 0.3 else jobs,
        board_id=rng.choice([1, 1, 2, 3, 4]),
        hours=24 * rng.choice([0, 3, 4, 11, 18, 25])
        + rng.choice([-1, 0, 0.5, 1, 2, 3.01]),
        status=rng.choices([200, 399, 400, 503, None], [15, 1, 1, 2, 1])[0],
        delay=rng.choice([0, 0, 24, 24.01, 200]),
    )
