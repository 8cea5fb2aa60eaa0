"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_history",
    "raw_current",
    "history_files",
    "board_responses",
    "boards",
    "label_rules",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(conn.sql(sql))


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a small DataFrame into a multiset of tuples with timezone-aware timestamps."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(v.astimezone() if isinstance(v, datetime) else v for v in r) for r in rows
    )


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert collect_rows(df) == Counter(expected)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    left = _to_row_multiset(actual)
    right = _to_row_multiset(expected)
    extra = _sort_rows(left - right)
    missing = _sort_rows(right - left)
    message = f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}; {message}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        return (
            "timestamp"
            if pa.types.is_timestamp(dtype)
            else str(dtype).removeprefix("large_")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_row_multiset(table: pa.Table) -> Counter:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return Counter(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_rows(rows: Counter) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        doubles = [value for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], doubles

    return sorted(rows.elements(), key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
