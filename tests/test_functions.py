"""Boundary-value and edge-case tests for column functions."""

import json

import pytest
from pyspark.sql import functions as F

from hirelake.functions import job_json, occupations, text
from hirelake.functions.parsing import parse_date, parse_id
from hirelake.session import overriding
from tests.made_up import day, make_dataframe


def check(spark, column_fn, expected: dict) -> None:
    input_df = make_dataframe(spark, [(value,) for value in expected], "value string")
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_id(spark, either_ansi_mode):
    valid_ids = {
        "12": 12,
        " 13 ": 13,
        "+007": 7,
        "-4.000": -4,
        "1e3": 1000,
        "1200e-2": 12,
        "-4.0001E+9": -4_000_100_000,
        ".5e1": 5,
        "0e99999999999999999999": 0,
        "0" * 60 + "1": 1,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    malformed = [
        None,
        "",
        ".",
        "-",
        "e3",
        "x",
        "1,000",
        "12 34",
        "0x1F",
        "12d",
        "NaN",
        "١٢",
    ]
    malformed += ["\t1", "1\n"]
    unrepresentable = [
        "12.5",
        "1e-1",
        "1." + "0" * 50 + "1",
        "9223372036854775808",
        "1e19",
        "1e99999999999",
    ]
    unrepresentable += ["0.5", "9.5", "0." + "9" * 30, "1e-999999999"]
    check(spark, parse_id, valid_ids | dict.fromkeys(malformed + unrepresentable))


def test_parse_date(spark, either_ansi_mode):
    date_variants = [
        "2024-01-05",
        "2024-1-5",
        "2024/1/5",
        " 01/05/2024 ",
        "1/5/2024 08:30",
    ]
    date_variants += [
        "2024-01-05T23:30:00-05:00",
        "2024-01-05T00:00:00.123456789+1400",
        "2024/1/5 00:00Z",
    ]
    boundary_dates = {
        iso_date: day(iso_date)
        for iso_date in ("1677-09-22", "2262-04-11", "2024-02-29")
    }
    malformed = [
        None,
        "",
        "soon",
        "2024-01",
        "24-01-05",
        "2024-01/05",
        "2024-01-05 tbc",
        "2024-01-05T",
    ]
    out_of_range = [
        "2023-02-29",
        "13/01/2024",
        "1677-09-21",
        "2262-04-12",
        "2024-01-05 25:00",
    ]
    expected = (
        dict.fromkeys(date_variants, day("2024-01-05"))
        | boundary_dates
        | dict.fromkeys(malformed + out_of_range)
    )
    check(spark, parse_date, expected)


def test_custom_date_formats_take_precedence(spark, either_ansi_mode):
    date_variants = ["5/1/2024", "05/01/2024 08:30", "5 Jan 2024", "2024-01-05"]
    expected = dict.fromkeys(date_variants, day("2024-01-05")) | dict.fromkeys(
        ["31/2/2024", "1/1/9999"]
    )
    check(spark, lambda value: parse_date(value, ["d/M/yyyy", "d MMM yyyy"]), expected)


def check_json(spark, column_fn, cases: list[tuple]) -> None:
    expected = {json.dumps(value): result for value, result in cases}
    check(spark, lambda value: column_fn(F.parse_json(value)), expected)


def test_first_department(spark):
    with_name = [[{"name": "Data"}, {"name": "Sales"}], ["Data"], "Data"]
    without_name = [
        [],
        [{}],
        [None],
        [{"name": None}, "Data"],
        {"name": "Data"},
        None,
        7,
    ]
    literal_cases = [([7], "7"), ([True], "true"), ('{"name": "x"}', '{"name": "x"}')]
    cases = (
        [(value, "Data") for value in with_name]
        + [(value, None) for value in without_name]
        + literal_cases
    )
    check_json(spark, job_json.first_department, cases)


def test_first_location(spark):
    with_location = [
        [{"location": {"name": "Berlin"}}],
        [{"location": "Berlin"}],
        ["Berlin"],
        "Berlin",
    ]
    without_location = [
        [{"name": "HQ"}],
        [{"location": 7}],
        [{"location": {}}],
        [],
        {"location": "Berlin"},
    ]
    without_location += [[{"location": None}, {"location": "Berlin"}]]
    cases = [(value, "Berlin") for value in with_location] + [
        (value, None) for value in without_location
    ]
    check_json(spark, job_json.first_location, cases)


def test_json_types(spark):
    cases = [(None, "null"), (False, "boolean"), (-1.5, "number"), ("null", "string")]
    check_json(spark, job_json.json_type, [*cases, ([], "array"), ({}, "object")])


def test_words(spark):
    expected = {
        "C++ / c_2": ["c", "2"],
        "Cafe\u0301 東京": ["cafe\u0301", "東京"],
        "🚀": [],
    }
    check(spark, text.words, expected)


def test_trigrams_count_code_points(spark):
    expected = {
        "ab": ["ab"],
        "aaaa": ["aaa"],
        "🚀a🚀\n": ["🚀a🚀", "a🚀\n"],
        "🚀🚀": ["🚀🚀"],
    }
    check(spark, text.trigrams, expected)


def test_removes_composed_and_decomposed_accents(spark):
    check(
        spark,
        text.without_accents,
        {"Zürich": "Zurich", "Zu\u0308rich": "Zurich", "ジ": "ジ"},
    )


def test_canonical_names_ignore_case_and_word_boundaries(spark):
    canonical_names = {"data": "Data", "big": "Large"}
    prefix_cases = {
        "DATABASE": "Data",
        "Big Data": "Large",
        "My Data": "My Data",
        None: None,
    }
    check(
        spark, lambda value: text.canonical_prefix(value, canonical_names), prefix_cases
    )
    check(
        spark,
        lambda value: text.canonical_contains(value, canonical_names),
        {"Big Data": "Data"},
    )


def test_occupation_and_seniority(spark):
    titles = {
        "Sr. Welder II, Nights": ("welder", "senior"),
        "LEAD  C++ Developer (m/f/d)": ("c++ developer", "lead"),
        "Team Lead – Hybrid": ("team lead", None),
        "Lead": ("lead", None),
        "Staff Nurse": ("nurse", None),
        "Staff Software Engineer": ("software engineer", "principal"),
        "Lead Generation Specialist": ("lead generation specialist", None),
        "Senior Lead Generation Specialist": ("lead generation specialist", "senior"),
        "Marketing Intern (m/f/d)": ("marketing", "entry"),
        "Engineer, Senior": ("engineer", "senior"),
        "Welder (Lead)": ("welder", "lead"),
        "School Principal": ("school principal", None),
        "Nurse, Senior Care": ("nurse", None),
        "Manager, Engineering": ("engineering manager", None),
        "Sr. Manager, Field Sales - Remote": ("field sales manager", "senior"),
        "\xa0Front-end Engineer 🚀\t": ("front-end engineer", None),
    }
    check(
        spark,
        occupations.occupation,
        {title: role for title, (role, _) in titles.items()},
    )
    check(
        spark,
        occupations.seniority,
        {title: level for title, (_, level) in titles.items()},
    )
