"""Test exact deduplication against its reference SQL and hand-computed results."""

import duckdb
import pyarrow as pa

from hirelake.llm import exact_dedup, queries
from hirelake.statements import render_statement
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.made_up import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, write_corpus

SHARED_PREFIX = "x" * 300
ROWS = [
    (3, "a b"),
    (1, "a \t\r\n b"),
    (2, "a\x0bb"),
    (4, " a b"),
    (5, "a\xa0b"),
    (6, "A b"),
    (7, SHARED_PREFIX + "1"),
    (8, SHARED_PREFIX + "2"),
    (None, SHARED_PREFIX + "2"),
    (9, None),
    (10, ""),
    (11, "twice"),
    (11, "twice"),
    (3, "same id, other text"),
    (12, VERY_LONG_TEXT + "a"),
    (13, VERY_LONG_TEXT + "b"),
]


def test_keeps_smallest_id_per_duplicate_group(spark):
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, 7, 12, 13)]
    duplicate_rows = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    duplicate_rows += [
        (8, 8, 2, True),
        (None, 8, 2, False),
        (9, 9, 2, True),
        (10, 9, 2, False),
    ]
    duplicate_rows += [(11, 11, 2, True), (11, 11, 2, False)]
    assert_rows(
        exact_dedup.exact_duplicates(documents(spark, ROWS)),
        unique_rows + duplicate_rows,
    )


def test_drop_duplicates_keeps_canonical_rows_with_all_columns(spark):
    expected = [row for i, row in enumerate(ROWS) if i not in (0, 2, 8, 10, 12)]
    assert_tables_equal(
        exact_dedup.drop_exact_duplicates(documents(spark, ROWS)),
        documents(spark, expected),
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    docs_df = documents(
        spark, [(1, "ab"), (2, "cd"), (3, "abc"), (4, "abcd"), (5, "abce")]
    )
    candidates_df, _ = exact_dedup._find_duplicate_candidates(
        docs_df, prefix_chars=2
    ).split(docs_df)
    assert_rows(candidates_df.select("doc_id"), [(4,), (5,)])


def test_handles_skewed_duplicate_group(spark):
    docs_df = documents(
        spark, [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(1, 3001)]
    )
    counts_df = (
        exact_dedup.exact_duplicates(docs_df).groupBy("group_size", "kept").count()
    )
    assert_rows(counts_df, [(1, True, 2000), (1000, True, 1), (1000, False, 999)])


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    edge_case_data = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in ROWS + EDGE_CASE_ROWS]
    )
    for data_dir in (small_data, edge_case_data):
        with duckdb.connect() as conn:
            conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
            expected = pa.table(conn.sql(render_statement("exact_duplicates")))
        assert_tables_equal(queries.exact_duplicates(spark, data_dir), expected)
