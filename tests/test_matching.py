"""Tests for matching jobs with no SQL equivalent, checked against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import regex

from hirelake.dataset import Dataset
from hirelake.matching import label_rules, queries, rivals
from hirelake.matching.rivals import similar_companies
from hirelake.matching.title_variants import group_title_variants
from hirelake.matching.vacancies import build_repost_chains
from hirelake.schema import LABEL_RULE_SCHEMA
from hirelake.session import overriding
from tests.brute_force import find_components, is_one_edit_apart
from tests.comparing import assert_rows, assert_tables_equal
from tests.made_up import make_dataframe, posting


def test_joined_rules_match_inlined_rules(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    joined_df = label_rules.with_winning_rules(
        dataset.raw(), dataset.label_rules(), max_inlined=1
    )
    inlined_df = label_rules.with_winning_rules(dataset.raw(), dataset.label_rules())
    select_exprs = (
        "department",
        "location",
        "department_rule.*",
        "location_rule.rule_id AS place_rule",
    )
    assert_tables_equal(
        joined_df.selectExpr(*select_exprs), inlined_df.selectExpr(*select_exprs)
    )


def test_values_pass_through_without_rules(spark):
    result_df = label_rules.apply_rules(
        make_dataframe(spark, [posting(1)]),
        make_dataframe(spark, [], LABEL_RULE_SCHEMA),
    )
    assert_rows(result_df, [(1, "Plant", "Plant", None, "Leeds", "Leeds", None)])


def compute_expected_groups(titles: list[str]) -> list[tuple]:
    posting_counts = Counter(title.lower() for title in titles)
    candidates = [spelling for spelling in posting_counts if len(spelling) >= 8]
    edges = [pair for pair in combinations(candidates, 2) if is_one_edit_apart(*pair)]
    return [
        (
            spelling,
            posting_counts[spelling],
            min(group, key=lambda s: (-posting_counts[s], s)),
            len(group),
        )
        for group in find_components(posting_counts, edges)
        for spelling in group
    ]


def test_single_edits_are_detected_at_every_position_and_length(spark):
    rng = random.Random(4)
    titles = ["".join(rng.choices("aB", k=rng.randint(6, 11))) for _ in range(120)]
    for length in (8, 63, 64, 65, 128, 129, 3000):
        for position in {
            p for p in (0, 62, 63, 64, 65, 127, 128, length - 1, length) if p <= length
        }:
            for inserted, num_removed in (("🚀", 0), ("🚀", 1), ("", 1), ("🚀🚀", 1)):
                title = "".join(rng.choices("abcdé \n", k=length))
                titles += [
                    title,
                    title[:position] + inserted + title[position + num_removed :],
                ]
    titles += ["transposed", "transpsoed"]
    postings_df = make_dataframe(
        spark, [posting(job_id, title=title) for job_id, title in enumerate(titles)]
    )
    assert_rows(group_title_variants(postings_df), compute_expected_groups(titles))


@pytest.mark.parametrize("dataset", ["awkward_data", "small_data"])
def test_title_groups_match_brute_force_on_full_datasets(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    titles = [
        row.title for row in Dataset(spark, data_dir).clean().collect() if row.title
    ]
    assert_rows(
        queries.title_variant_groups(spark, data_dir), compute_expected_groups(titles)
    )


def test_repost_chain_spans_multiple_years(spark):
    months = [
        f"{year}-{month:02}" for year in range(2018, 2024) for month in range(1, 13)
    ]
    jobs = [posting(-n, f"{month}-01", f"{month}-20") for n, month in enumerate(months)]
    chains_df = build_repost_chains(make_dataframe(spark, jobs)).select(
        "job_id", "first_job_id", "attempt"
    )
    assert_rows(chains_df, [(-n, 0, n + 1) for n in range(len(months))])


@pytest.mark.parametrize("dataset", ["awkward_data", "medium_data"])
def test_similar_companies_have_exact_cosine_scores_and_are_near_optimal(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    term_counts = defaultdict(Counter)
    for job in (
        Dataset(spark, data_dir)
        .jobs()
        .dropna(subset=["company_name", "title"])
        .collect()
    ):
        for term in set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", job.title.lower())):
            term_counts[job.company_name][term] += 1
    norms = {
        company: math.hypot(*counts.values()) for company, counts in term_counts.items()
    }

    def cosine_similarity(left: str, right: str) -> float:
        dot_product = sum(
            count * term_counts[right][term]
            for term, count in term_counts[left].items()
        )
        return dot_product / norms[left] / norms[right]

    matches_by_company = defaultdict(list)
    for company, neighbour, rank, similarity in queries.similar_companies(
        spark, data_dir
    ).collect():
        assert neighbour != company
        assert 0 < similarity == pytest.approx(cosine_similarity(company, neighbour))
        matches_by_company[company].append((rank, similarity))
    for matches in matches_by_company.values():
        assert sorted(matches) == list(
            enumerate(sorted((s for _, s in matches), reverse=True), 1)
        )
        assert len(matches) <= 5
    optimal_total = sum(
        sum(
            sorted(cosine_similarity(c, other) for other in term_counts if other != c)[
                -5:
            ]
        )
        for c in term_counts
    )
    assert (
        sum(s for matches in matches_by_company.values() for _, s in matches)
        >= 0.98 * optimal_total
    )


def test_small_neighbourhood_search_is_near_optimal_and_independent_of_partitioning(
    spark, medium_data
):
    jobs_df = Dataset(spark, medium_data).jobs()
    exhaustive = similar_companies(jobs_df, orderings=1, neighbourhood=1000).toArrow()
    approximate = similar_companies(jobs_df, neighbourhood=12).toArrow()
    assert sum(approximate["similarity"].to_pylist()) >= 0.95 * sum(
        exhaustive["similarity"].to_pylist()
    )
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_tables_equal(
            similar_companies(jobs_df.repartition(5), neighbourhood=12), approximate
        )


def test_hash_collisions_do_not_affect_cosine_similarity(spark, monkeypatch):
    monkeypatch.setattr(rivals, "_SKETCH_SLOTS", 1)
    titles = {
        "Vast": "a b c d e f g h i",
        "Small": "a b c d",
        "Tiny": "a",
        "Apart": "z",
    }
    jobs_df = make_dataframe(
        spark, list(titles.items()), "company_name string, title string"
    )
    pairs = [
        ("Vast", "Small", 2 / 3),
        ("Vast", "Tiny", 1 / 3),
        ("Small", "Tiny", 1 / 2),
    ]
    reversed_pairs = [(right, left, similarity) for left, right, similarity in pairs]
    assert_rows(similar_companies(jobs_df).drop("rival_rank"), pairs + reversed_pairs)
