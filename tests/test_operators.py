"""Tests for generic DataFrame operators, checked against brute-force implementations."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hirelake.operators.frames import conform_to_schema, get_latest_records
from hirelake.operators.graph import connected_components, find_roots
from hirelake.operators.joins import anti_join, lookup_join, skewed_lookup_join
from hirelake.operators.percentiles import exact_percentiles
from hirelake.operators.sequences import with_lead, with_preceding_sum
from hirelake.operators.similarity import find_similar_spellings
from hirelake.operators.timeline import fill_gaps
from hirelake.schema import POSTING_SCHEMA, SchemaMismatchError
from hirelake.session import overriding
from tests.brute_force import find_components, jaccard_similarity
from tests.comparing import assert_rows, assert_tables_equal
from tests.made_up import make_dataframe


def test_conform_to_schema_resolves_columns_by_name(spark):
    df = make_dataframe(spark, [("Welder", "7")], "title string, job_id string")
    assert_rows(
        conform_to_schema(df, POSTING_SCHEMA), [(7, None, None, "Welder", *[None] * 5)]
    )
    with pytest.raises(SchemaMismatchError, match="salary"):
        conform_to_schema(df.withColumn("salary", F.lit(1)), POSTING_SCHEMA)


def test_joins_are_null_safe_and_distinguish_null_from_zero(spark):
    df = make_dataframe(spark, [(None,), (0,), (1,)], "key bigint")
    lookup_df = make_dataframe(
        spark, [(None, "none"), (1, "one")], "key bigint, name string"
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"]), [(None, "none"), (0, None), (1, "one")]
    )
    assert_rows(anti_join(df, lookup_df, ["key"]), [(0,)])


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [None] * 1200 + [1] * 2600 + [2] * 700 + [3, 4]
    df = make_dataframe(spark, list(enumerate(keys)), "number int, key bigint")
    lookup_df = make_dataframe(
        spark, [(None, "none"), (1, "hot"), (3, "rare")], "key bigint, name string"
    )
    assert_tables_equal(
        skewed_lookup_join(df, lookup_df, ["key"], how),
        lookup_join(df, lookup_df, ["key"], how),
    )


def test_get_latest_records_preserves_nulls_in_latest_row(spark):
    df = make_dataframe(
        spark,
        [(1, 5, 1, "old"), (1, 5, 2, None)],
        "key int, time int, id int, note string",
    )
    assert_rows(get_latest_records(df, ["key"], ["time", "id"]), [(1, 5, 2, None)])


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_block_partitioned_windows_match_standard_windows(spark, block_size):
    rng = random.Random(block_size)
    rows, expected = [], []
    for key, size in ((None, 40), (1, 1), (2, 90)):
        times = sorted(rng.sample(range(-100, 100), size))
        rows += [(key, time) for time in times]
        expected += [
            (key, *row)
            for row in zip(times, [*times[1:], None], accumulate([0, *times]))
        ]
    window_kwargs = {
        "keys": ["key"],
        "order": ["time"],
        "block": F.floor(F.col("time") / block_size),
    }
    lead_df = with_lead(
        make_dataframe(spark, rows, "key int, time int"),
        "next",
        F.col("time"),
        **window_kwargs
    )
    assert_rows(
        with_preceding_sum(lead_df, "before", F.col("time"), **window_kwargs), expected
    )


def test_gaps_are_filled_with_zeros(spark):
    counts_df = make_dataframe(
        spark, [("a", 2, 5), ("a", 4, 7)], "key string, period int, n int"
    )
    filled_df = fill_gaps(counts_df, ["key"], "period", last=F.lit(5), first=F.lit(1))
    assert_rows(filled_df.drop("key"), [(1, 0), (2, 5), (3, 0), (4, 7), (5, 0)])


def test_percentile_ranks_are_unaffected_by_floating_point_error(spark):
    df = make_dataframe(
        spark, [("a", n) for n in range(1, 101)], "key string, value int"
    )
    result_df = exact_percentiles(
        df, [["key"], []], "value", {"p7": 7, "p55": 55, "top": 100}
    )
    assert_rows(result_df, [("a", 100, 7, 55, 100), (None, 100, 7, 55, 100)])


@pytest.mark.parametrize("edges_per_batch", ["1", "50", "10000"])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_batch):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = list(zip(chain, chain[1:])) + [
        (-(2**63), leaf) for leaf in range(2000, 2200)
    ]
    edges += [tuple(rng.sample(range(400), 2)) for _ in range(190)] + [
        (2**63 - 1, 0)
    ] * 2

    nodes_by_component = defaultdict(set)
    with overriding(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        rows = connected_components(
            make_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    for node, component in rows:
        nodes_by_component[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert len(rows) == len(nodes)
    assert set(map(frozenset, nodes_by_component.values())) == find_components(
        nodes, edges
    )


def test_find_roots_on_deep_branching_forest(spark):
    rng = random.Random(8)
    parents = {node: node - rng.randint(1, 3) for node in range(3, 400)}

    def get_root_and_depth(node: int) -> tuple[int, int]:
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    result_df = find_roots(
        make_dataframe(spark, list(parents.items()), "node bigint, parent bigint")
    )
    assert_rows(result_df, [(node, *get_root_and_depth(node)) for node in parents])


@pytest.mark.parametrize("percent", [40, 70, 100])
def test_similarity_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = {"".join(rng.choices("ab🚀", k=rng.randint(1, 14))) for _ in range(150)}
    spellings_df = make_dataframe(spark, [(text,) for text in texts], "spelling string")
    expected = [
        (left, right, float(jaccard_similarity(left, right)))
        for left in texts
        for right in texts - {left}
        if jaccard_similarity(left, right) * 100 >= percent
    ]
    assert expected
    assert_rows(
        find_similar_spellings(spellings_df, spellings_df, [], percent), expected
    )


def test_conditional_similarity_join_deduplicates_pairs_and_preserves_columns(spark):
    left_df = make_dataframe(
        spark, [("night welders", 1), ("night welders", 1)], "spelling string, jobs int"
    )
    right_rows = [("night welder", 9), ("night weld", 1), ("night welders", 9)]
    right_df = make_dataframe(spark, right_rows, "spelling string, other_jobs int")
    result_df = find_similar_spellings(
        left_df, right_df, [], 40, F.col("other_jobs") > F.col("jobs")
    )
    assert_rows(result_df, [("night welders", 1, "night welder", 9, 10 / 11)])


def test_similarity_join_finds_all_pairs_in_small_and_large_key_groups(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(300)]
    groups = {"many": texts, "few": texts[:90] * 2, None: texts[:90]}
    rows = [(key, text) for key, members in groups.items() for text in members]
    spellings_df = make_dataframe(spark, rows, "key string, spelling string")
    expected = [
        (key, left, right, float(jaccard_similarity(left, right)))
        for key in ("many", "few")
        for left in set(groups[key])
        for right in set(groups[key]) - {left}
        if jaccard_similarity(left, right) * 100 >= 50
    ]
    assert_rows(
        find_similar_spellings(spellings_df, spellings_df, ["key"], 50), expected
    )
