"""Test that every query with a reference SQL statement matches DuckDB's result for it."""

import pytest

from hirelake.dataset import DELIVERY_CUTOFF_DATE, SNAPSHOT_DATE
from hirelake.directory import ALL_PACKAGES, discover_queries
from hirelake.session import overriding
from hirelake.statements import has_statement, render_statement
from tests.comparing import assert_tables_equal, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries(*ALL_PACKAGES).items()
    if has_statement(name)
}


def assert_matches_sql(spark, name: str, data_dir: str) -> int:
    as_of = DELIVERY_CUTOFF_DATE if name == "refresh_all_layers" else SNAPSHOT_DATE
    expected = run_sql(render_statement(name, as_of), data_dir)
    assert_tables_equal(QUERIES[name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_data(spark, awkward_data, name):
    assert assert_matches_sql(spark, name, awkward_data) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data_without_auto_broadcast_or_ansi_mode(
    spark, small_data, name
):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
    }
    with overriding(spark, conf_overrides):
        assert_matches_sql(spark, name, small_data)
