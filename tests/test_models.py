"""Tests for model holdout accuracy, data leakage and handling of insufficient training data."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.dataset import Dataset
from hirelake.matching.label_rules import apply_rules
from hirelake.models import departments, fill_times, queries
from hirelake.models.forecast import (
    DEPARTMENT_GROUPS,
    department_group,
    forecast_openings,
)
from hirelake.models.queries import TEST_FROM
from hirelake.models.role_families import assign_role_families
from hirelake.models.rule_suggestions import suggest_rules
from hirelake.models.segments import segment_companies
from hirelake.models.unusual import detect_anomalous_postings
from hirelake.plans.silver import posting_anomalies
from hirelake.schema import GLOSSARY_SCHEMA, LABEL_RULE_SCHEMA
from hirelake.storage.scratch import materialize
from tests.comparing import assert_rows, assert_tables_equal
from tests.made_up import AS_OF, make_dataframe, posting

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture(scope="module")
def data(spark, medium_data):
    return Dataset(spark, medium_data)


@pytest.fixture(scope="module")
def jobs(data):
    return materialize(data.jobs())


def with_test_split_value(jobs_df, column: str, value):
    return jobs_df.withColumn(
        column, F.when(F.col("open_date") >= TEST_FROM, value).otherwise(F.col(column))
    )


def test_department_model_is_accurate_without_label_leakage(warehouse, data, jobs):
    predictions_df = departments.train_department_model(
        warehouse, jobs, data.label_rules(), TEST_FROM
    )
    test_rows = [job for job in predictions_df.collect() if job.is_test]
    assert len(test_rows) >= 1000
    assert (
        np.mean([job.predicted_department == job.known_department for job in test_rows])
        >= 0.8
    )
    assert all(0 <= job.confidence <= 1 for job in test_rows)

    columns = ("job_id", "predicted_department", "confidence")
    assert_tables_equal(
        departments.predict_departments(warehouse, jobs).select(*columns),
        predictions_df.select(*columns),
    )
    relabelled_df = with_test_split_value(jobs, "department", "Legal")
    retrained_df = departments.train_department_model(
        warehouse, relabelled_df, data.label_rules(), TEST_FROM
    )
    assert_tables_equal(retrained_df.select(*columns), predictions_df.select(*columns))


@pytest.mark.parametrize(
    ("opened", "expected"), [("2020-01-01", "Works"), ("2024-01-01", None)]
)
def test_department_model_handles_single_class_or_empty_training_set(
    spark, warehouse, opened, expected
):
    rules_df = make_dataframe(
        spark, [(1, "department", "prefix", "plant", "Works")], LABEL_RULE_SCHEMA
    )
    jobs_df = make_dataframe(
        spark, [posting(1, opened), posting(2, None, title="🚀", department=None)]
    )
    predictions_df = departments.train_department_model(
        warehouse, jobs_df, rules_df, TEST_FROM
    )
    assert_rows(predictions_df.select("predicted_department"), [(expected,)] * 2)


def test_fill_time_model_beats_median_baseline_without_label_leakage(warehouse, jobs):
    predictions_df = fill_times.train_fill_time_model(warehouse, jobs, TEST_FROM)
    actual, predicted = np.log1p(
        predictions_df.dropna().select("actual_days", "predicted_days").collect()
    ).T
    closed_jobs = jobs.filter(
        F.col("close_date").between(F.col("open_date"), date(2023, 6, 30))
    ).collect()
    median = np.log1p(
        np.median([(job.close_date - job.open_date).days for job in closed_jobs])
    )
    assert len(actual) >= 1000
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(median - actual).mean()

    expected_df = predictions_df.drop("actual_days")
    reloaded_df = fill_times.FillTimeModel.load(warehouse).predict(
        jobs.filter(F.col("open_date") >= TEST_FROM)
    )
    assert_tables_equal(reloaded_df.select(expected_df.columns), expected_df)
    retrained_df = fill_times.train_fill_time_model(
        warehouse, with_test_split_value(jobs, "close_date", AS_OF), TEST_FROM
    )
    assert_tables_equal(retrained_df.drop("actual_days"), expected_df)


@pytest.mark.parametrize(("examples", "expected"), [(0, None), (1, 9.0), (30, 9.0)])
def test_fill_time_model_handles_small_or_empty_training_set(
    spark, warehouse, examples, expected
):
    null_features = dict.fromkeys(["title", "department", "location", "company_name"])
    rows = [posting(n, "2020-01-01", "2020-01-10") for n in range(examples)]
    rows.append(posting(-1, **null_features))
    (prediction,) = fill_times.train_fill_time_model(
        warehouse, make_dataframe(spark, rows), TEST_FROM
    ).collect()
    assert prediction.predicted_days == pytest.approx(expected)


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(jobs):
    forecast_df = forecast_openings(jobs, NEW_YEAR, AS_OF)
    monthly_counts = Counter(
        map(
            tuple,
            jobs.select(department_group(), F.trunc("open_date", "month")).collect(),
        )
    )
    observed_rows = forecast_df.dropna().collect()
    assert (forecast_df.count(), len(observed_rows)) == (84, 35)
    assert all(
        actual == monthly_counts[group, month]
        for group, month, actual, _ in observed_rows
    )
    forecast_error = sum(
        abs(predicted - actual) for _, _, actual, predicted in observed_rows
    )
    baseline_error = sum(
        abs(monthly_counts[group, month.replace(year=2023)] - actual)
        for group, month, actual, _ in observed_rows
    )
    assert forecast_error <= 0.9 * baseline_error

    train_only_forecast_df = forecast_openings(
        jobs.filter(F.col("open_date") < NEW_YEAR), NEW_YEAR, AS_OF
    )
    assert_tables_equal(
        train_only_forecast_df.drop("actual_jobs"), forecast_df.drop("actual_jobs")
    )


def test_forecast_uses_long_history_but_ignores_placeholder_dates(spark):
    def forecast_total(rows: list[tuple]) -> float:
        forecast_df = forecast_openings(make_dataframe(spark, rows), NEW_YEAR, AS_OF)
        return forecast_df.agg(F.sum("forecast_jobs")).first()[0]

    def make_postings(start_year: int, end_year: int, per_month: int) -> list[tuple]:
        open_dates = (
            f"{year}-{month:02}-01"
            for year in range(start_year, end_year + 1)
            for month in range(1, 13)
        )
        return [posting(1, open_date) for open_date in open_dates] * per_month

    recent_rows = make_postings(2019, 2023, per_month=4)
    assert forecast_total(
        recent_rows + [posting(1, "1970-01-01")] * 9
    ) == pytest.approx(48)
    assert forecast_total(recent_rows + make_postings(2012, 2018, per_month=2)) > 50


def test_forecast_is_zero_for_empty_input(spark):
    forecast_df = forecast_openings(make_dataframe(spark, []), NEW_YEAR, AS_OF)
    assert_rows(forecast_df.select("forecast_jobs"), [(0.0,)] * 84)


def test_segmentation_converges_to_compact_clusters(warehouse, jobs):
    companies = segment_companies(warehouse, jobs).collect()
    counts = Counter(
        map(tuple, jobs.select("company_name", department_group()).collect())
    )
    features = np.array(
        [
            [counts[c.company_name, g] / c.jobs for g in DEPARTMENT_GROUPS]
            for c in companies
        ]
    )
    segments = np.array([company.segment for company in companies])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), segments - 1]

    assert [company.distance for company in companies] == pytest.approx(
        assigned_distances
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert (assigned_distances**2).sum() <= 0.45 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    stored_df = (
        warehouse.table("models", "company_segments")
        .read()
        .select("segment", "companies")
    )
    assert dict(stored_df.collect()) == Counter(segments.tolist())


@pytest.mark.parametrize("distinct_mixes", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(
    spark, warehouse, distinct_mixes
):
    groups = DEPARTMENT_GROUPS[:distinct_mixes]
    rows = [
        posting(1, department=g, company_name=f"{g} {suffix}")
        for g in groups
        for suffix in "AB"
    ] * 10
    result_df = segment_companies(warehouse, make_dataframe(spark, rows)).select(
        "segment", "distance"
    )
    assert_rows(
        result_df, [(segment + 1, 0.0) for segment in range(distinct_mixes)] * 2
    )


def test_held_out_rules_are_recovered_and_can_be_applied(spark, data):
    held_out = {
        "berlin": "Germany",
        "nairobi": "Kenya",
        "clinical": "Care",
        "commercial": "Sales",
    }
    rules_df = data.label_rules().filter(~F.lower("match_value").isin(*held_out))
    suggestions = {
        rule.match_value: rule for rule in suggest_rules(data.raw(), rules_df).collect()
    }
    assert {value: suggestions[value].canonical_name for value in held_out} == held_out
    assert not {"anywhere", "emea", "unknown department"} & set(suggestions)

    suggested_rules_df = make_dataframe(
        spark,
        [(n, *rule[:4]) for n, rule in enumerate(suggestions.values())],
        LABEL_RULE_SCHEMA,
    )
    result_df = apply_rules(
        make_dataframe(spark, [posting(1, department="Clinical", location="Berlin")]),
        suggested_rules_df,
    )
    assert_rows(result_df.select("department", "location"), [("Care", "Germany")])


def test_role_families_normalize_seniority_wording_language_and_typos(spark):
    families = {
        "software engineer": [
            "Sr. Software Developer (m/f/d)",
            "Ingénieur logiciel",
            "Sofware Engineer II",
            "Software Develope",
            "Softwareentwickler",
        ],
        "registered nurse": [
            "Junior Infirmier Diplômé, Nights",
            "Seior Registered Nurse",
        ],
        "test engineer": ["TEST ENGINEERS - Remote"],
        "team lead": ["Lead Team Lead"],
        "nurse": ["Krankenpfleger"],
        "welder": ["Soudeur"],
        "sales manager": ["Vertriebsleiter"],
        "engineering manager": ["Manager, Engineering"],
    }
    titles = [*families] * 20 + [
        title for variants in families.values() for title in variants
    ]
    result_df = assign_role_families(
        make_dataframe(
            spark, [posting(1, title=t) for t in [*titles, "Beekeeper", "\t"]]
        )
    )
    expected = [
        (title, name)
        for name, variants in families.items()
        for title in [name, *variants]
    ]
    assert_rows(
        result_df.select("title", "role_family"),
        [*expected, ("Beekeeper", "beekeeper"), ("\t", None)],
    )


def test_custom_glossary_adds_translations(spark):
    jobs_df = make_dataframe(
        spark, [posting(1, title=title) for title in ["Beekeeper"] * 2 + ["Včelař"]]
    )
    glossary_df = make_dataframe(
        spark, [("VČELAŘ", "Beekeeper"), (None, "x")], GLOSSARY_SCHEMA
    )
    assert_rows(
        assign_role_families(jobs_df, glossary_df).select("role_family"),
        [("beekeeper",)] * 2,
    )


def test_rare_title_variants_are_grouped_in_large_table(spark):
    title_expr = F.when(F.col("id") == 0, "Beekeper").when(F.col("id") < 9, "Beekeeper")
    jobs_df = spark.range(400_000).select(title_expr.otherwise("Welder").alias("title"))
    assert (
        assign_role_families(jobs_df).filter("title = 'Beekeper'").first().role_family
        == "beekeeper"
    )


def test_fill_time_model_handles_large_title_vocabulary(spark):
    words_df = spark.range(40_000).select((F.col("id") % 1000).alias("word"))
    train_df = words_df.withColumns(
        {name: F.lit("x") for name in ("company_name", "department", "location")}
        | {
            "title": F.concat(F.lit("w"), "word"),
            "actual_days": 5 + 95 * (F.col("word") % 2),
        }
    )
    predictions_df = fill_times.FillTimeModel.train(train_df).predict(
        train_df.distinct()
    )
    assert (
        predictions_df.filter("(predicted_days > 23) = (actual_days > 23)").count()
        >= 990
    )


def test_top_100_role_families_cover_nearly_all_jobs(jobs):
    sizes = [
        size
        for _, size in assign_role_families(jobs)
        .groupBy("role_family")
        .sum("jobs")
        .collect()
    ]
    assert sum(sorted(sizes)[-100:]) >= 0.99 * sum(sizes)
    assert max(sizes) <= 0.1 * sum(sizes)


def test_injected_anomalies_are_ranked_with_reasons(spark, data):
    defaults = {"department": "Plant", "title": "Welder"}
    injected_rows = [
        posting(1, "1985-01-01", "2024-01-01", **defaults),
        posting(2, **defaults | {"title": "Welder " * 3000}),
        posting(3, "2024-01-01", "2024-02-01", **defaults),
        posting(4, "1985-01-01", **defaults | {"location": None}),
    ]
    clean_df = data.clean().union(make_dataframe(spark, injected_rows))
    anomalies = detect_anomalous_postings(clean_df).collect()
    by_job_id = {job.job_id: job for job in anomalies}
    assert by_job_id[1].review_rank <= 5
    assert (
        "opening year" in by_job_id[1].reasons
        and "title length" in by_job_id[2].reasons
    )
    assert 4 not in by_job_id
    assert 3 not in by_job_id or by_job_id[3].reasons == "address length"
    assert len(anomalies) <= 0.03 * clean_df.count()
    assert all(
        job.review_rank == 1 + sum(other.score > job.score for other in anomalies)
        for job in anomalies
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_department,
        queries.predict_time_to_fill,
        queries.forecast_monthly_openings,
        queries.company_segments,
    ],
)
def test_model_outputs_are_finite_on_edge_cases(spark, awkward_data, query):
    result_df = query(spark, awkward_data)
    values = [row[-1] for row in result_df.collect()]
    assert values
    assert all(0 <= value < np.inf for value in values)


def test_edge_case_titles_get_one_family_each_and_counts_reconcile(spark, awkward_data):
    title_counts = Counter(
        job.title for job in Dataset(spark, awkward_data).jobs().collect()
    )
    del title_counts[None]
    rows = queries.discover_role_families(spark, awkward_data).collect()
    assert sorted((row.title, row.jobs) for row in rows) == sorted(title_counts.items())
    for row in rows:
        family_rows = [other for other in rows if other.role_family == row.role_family]
        assert row.family_jobs == sum(member.jobs for member in family_rows)


def test_rules_are_suggested_only_for_unmatched_values_on_edge_cases(
    spark, awkward_data
):
    rules_df = make_dataframe(
        spark,
        [(1, "location", "prefix", "netherlands or", "Abroad")],
        LABEL_RULE_SCHEMA,
    )
    suggestions_df = suggest_rules(Dataset(spark, awkward_data).raw(), rules_df)
    assert_rows(
        suggestions_df.select("match_value", "canonical_name"),
        [("netherlands", "Abroad")],
    )


def test_only_valid_postings_are_scored_on_edge_cases(spark, awkward_data):
    clean_df = Dataset(spark, awkward_data).clean()
    scored_df = detect_anomalous_postings(clean_df, min_bits=1).select(clean_df.columns)
    valid_df = clean_df.subtract(
        posting_anomalies(clean_df, AS_OF).select(clean_df.columns)
    )
    assert not scored_df.isEmpty()
    assert scored_df.exceptAll(valid_df).isEmpty()
