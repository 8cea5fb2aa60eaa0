"""Tests for the nine views on twelve sample postings with hand-computed results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hirelake.dataset import Dataset
from hirelake.plans import gold, silver
from hirelake.plans.master import build_job_master_records
from hirelake.plans.views import VIEW_LAYERS, build_views_from_clean
from hirelake.schema import RAW_HISTORY
from tests.comparing import assert_rows, assert_tables_equal
from tests.made_up import AS_OF, day, make_dataframe, posting


def row(
    job_id,
    internal_id,
    url,
    title,
    department,
    location,
    open_date,
    close_date,
    company="Acme",
):
    """Build a posting row from dates given as MM-DD strings in 2024."""
    dates = (
        month_day and day(f"2024-{month_day}") for month_day in (open_date, close_date)
    )
    return job_id, internal_id, url, title, department, location, company, *dates


HISTORY = [
    row(
        1,
        11,
        "u1",
        "Analyst",
        "Data Science",
        "Cape Town, South Africa",
        "01-10",
        "01-12",
    ),
    row(1, 11, " u1 ", " Analyst", "database", "SOUTH AFRICA", "01-10", "01-12"),
    row(
        2,
        12,
        "u2",
        "Scientist",
        "Data",
        "Netherlands or South Africa",
        "01-30",
        "02-02",
    ),
    row(
        3,
        13,
        "u3",
        "Developer",
        "engineering ops",
        "Amsterdam, Netherlands",
        "02-10",
        "02-01",
    ),
    row(4, 14, "u4", "Manager", "Production", "Remote", "03-01", "03-01"),
    row(4, 14, "u4", "Manager", "Product", "Remote", None, None),
    row(5, 15, "u5", "Rep", "sales EMEA", "Remote", "05-01", "06-15"),
    row(None, None, "", "  ", "", "", "04-05", None, company=""),
    row(None, 16, "u6", "Writer", "marketing", "Remote", None, "03-20"),
    row(-7, -17, "u7", "Planner", "OPERATIONS", "Berlin", "02-28", "03-01"),
]
CURRENT = [
    row(2, 12, "u2", "Scientist", "Data", "South Africa", "05-20", None),
    row(8, 18, "u8", "Architect", "Big Data", "Remote", "06-01", None),
]


@pytest.fixture(scope="module")
def views(spark):
    return build_views_from_clean(
        silver.clean_postings(make_dataframe(spark, HISTORY + CURRENT)), AS_OF
    )


def collect_in_order(df) -> list[tuple]:
    return [tuple(record) for record in df.collect()]


def month(number: int) -> date:
    return date(2024, number, 1)


def test_cleaning_deduplicates_variants_and_nulls_close_date_before_open_date(views):
    clean_df = views["clean_postings"]
    assert clean_df.count() == 11
    assert_rows(
        clean_df.filter("job_id IN (1, 3)"),
        [
            row(1, 11, "u1", "Analyst", "Data", "South Africa", "01-10", "01-12"),
            row(3, 13, "u3", "Developer", "Engineering", "Netherlands", "02-10", None),
        ],
    )


def test_silver_imputes_open_date_from_closed_rows_and_keeps_postings_closing_today(
    views,
):
    assert_rows(
        views["open_postings"].select("job_id", F.col("open_date").cast("string")),
        [
            (3, "2024-02-10"),
            (4, "2024-03-01"),
            (5, "2024-05-01"),
            (None, "2024-04-05"),
            (2, "2024-05-20"),
            (8, "2024-06-01"),
        ],
    )


def test_time_to_fill_counts_calendar_days(views):
    days_to_fill_df = views["time_to_fill"].select("job_id", "days_to_fill")
    assert_rows(days_to_fill_df, [(1, 2), (2, 3), (4, 0), (5, 45), (-7, 2)])


def test_monthly_openings_keep_groups_with_only_null_job_ids(views):
    assert_rows(
        views["monthly_openings"],
        [
            (month(1), "Data", "South Africa", 2),
            (month(2), "Engineering", "Netherlands", 1),
            (month(2), "Operations", "Berlin", 1),
            (month(3), "Product", "Remote", 1),
            (month(4), None, None, 0),
            (month(4), "Marketing", "Remote", 0),
            (month(5), "Sales", "Remote", 1),
            (month(5), "Data", "South Africa", 1),
            (month(6), "Big Data", "Remote", 1),
        ],
    )


def test_anomalies_list_their_issues_in_rule_order(views):
    all_missing = (
        "missing job_id, missing internal_job_id, missing absolute_url, missing title,"
        " missing department, missing location, missing company_name"
    )
    assert_rows(
        views["posting_anomalies"].select(
            F.col("open_date_filled").cast("string"), "issues"
        ),
        [
            ("2024-03-01", "missing both dates"),
            ("2024-04-05", all_missing),
            ("2024-04-05", "missing job_id, missing open date (has close date)"),
            ("2024-02-28", "negative job_id, negative internal_job_id"),
        ],
    )


def test_overview_counts_roles_by_department_and_location(views):
    assert collect_in_order(views["roles_overview"]) == [
        ("Big Data", "Remote", 1, 1, 0),
        ("Data", "South Africa", 3, 1, 2),
        ("Engineering", "Netherlands", 1, 1, 0),
        ("Marketing", "Remote", 1, 0, 1),
        ("Operations", "Berlin", 1, 0, 1),
        ("Product", "Remote", 2, 1, 1),
        ("Sales", "Remote", 1, 0, 1),
        ("Unknown Department", "Unknown Location", 1, 1, 0),
    ]


def test_overview_sorts_by_unicode_collation_but_groups_by_exact_value(spark):
    rows = [posting(1, department=name) for name in ("Zorg", "care", "Care", "École")]
    overview_df = gold.roles_overview(make_dataframe(spark, rows))
    assert [record.department for record in overview_df.collect()] == [
        "care",
        "Care",
        "École",
        "Zorg",
    ]


def test_monthly_activity_counts_closings_by_opening_month(views):
    counts = [(6, 1, 0), (5, 2, 1), (4, 0, 0), (3, 1, 1), (2, 2, 1), (1, 2, 2)]
    assert collect_in_order(views["monthly_activity"]) == [
        (month(m), *rest) for m, *rest in counts
    ]


def test_mean_time_to_fill_rounds_half_up(views):
    expected = [
        ("Product", 0, 1),
        ("Operations", 2, 1),
        ("Data", 3, 2),
        ("Sales", 45, 1),
    ]
    assert collect_in_order(views["mean_time_to_fill"]) == expected


def test_gold_does_not_impute_open_date_from_closed_rows(views):
    assert collect_in_order(views["open_roles"]) == [
        (4, "Manager", "Product", "Remote", "Acme", AS_OF),
        (8, "Architect", "Big Data", "Remote", "Acme", day("2024-06-01")),
        (2, "Scientist", "Data", "South Africa", "Acme", day("2024-05-20")),
        (
            None,
            "Untitled Role",
            "Unknown Department",
            "Unknown Location",
            None,
            day("2024-04-05"),
        ),
        (3, "Developer", "Engineering", "Netherlands", "Acme", day("2024-02-10")),
    ]


def test_report_date_defaults_to_today(spark):
    imputed_date = (
        gold.open_roles(make_dataframe(spark, [posting(1, opened=None)]))
        .first()
        .open_date
    )
    assert abs(imputed_date - date.today()) <= timedelta(days=1)


def test_cleaning_trims_only_spaces(spark):
    rows = [posting(1, title=title) for title in (" a ", "\t", "\xa0a", "   ")]
    titles_df = silver.clean_postings(make_dataframe(spark, rows)).select("title")
    assert_rows(titles_df, [("a",), ("\t",), ("\xa0a",), (None,)])


def test_cleaning_is_idempotent_and_ignores_duplicate_rows(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    assert_tables_equal(
        silver.clean_postings(dataset.clean(), dataset.current(), dataset.history()),
        dataset.clean(),
    )


def test_totals_reconcile_across_views(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    views = build_views_from_clean(dataset.clean(), AS_OF)
    total_count, open_count = (
        views["roles_overview"].groupBy().sum("total_roles", "currently_open").first()
    )
    (closed_count,) = views["mean_time_to_fill"].groupBy().sum("roles_closed").first()
    assert total_count == views["clean_postings"].count()
    assert open_count == views["open_roles"].count()
    assert closed_count == views["time_to_fill"].count()


def test_master_record_takes_latest_non_null_attributes(spark):
    rows = [
        posting(1, "2024-01-01", "2024-05-01", title="Old", location="York"),
        posting(1, "2024-02-01", title="New", location=None),
        posting(1, None, title="Zzz undated"),
        posting(None),
    ]
    merged = posting(1, "2024-01-01", "2024-05-01", title="New", location="York")
    assert_rows(build_job_master_records(make_dataframe(spark, rows)), [(*merged, 3)])


def test_catalog_views_match_dataframe_views(spark, awkward_data):
    warehouse = Dataset(spark, awkward_data).warehouse()
    warehouse.set_up()
    warehouse.publish_views(AS_OF)
    expected = build_views_from_clean(warehouse.clean(), AS_OF)
    for name in VIEW_LAYERS:
        assert_tables_equal(warehouse.read(name), expected[name])


def test_catalog_open_roles_exclude_future_closures_from_output_and_imputation(
    spark, warehouse
):
    warehouse.set_up()
    warehouse.publish_views(AS_OF)
    assert_rows(warehouse.read("open_roles"), [])

    future_closures = [
        posting(job_id, "2024-01-01", "2024-12-01") for job_id in (1, 2, None)
    ]
    dated = [posting(2, "2024-02-01", "2024-01-31"), posting(None, "2024-03-01")]
    undated = [posting(job_id, None) for job_id in (0, 1, 2)] + [(None,) * 9]
    warehouse.replace_bronze(
        RAW_HISTORY, make_dataframe(spark, (future_closures + dated + undated) * 2)
    )
    assert_rows(
        warehouse.read("open_roles").select("job_id", "open_date"),
        [(0, AS_OF), (1, AS_OF)] + [(2, month(2)), (None, month(3))] * 2,
    )


def test_catalog_view_defaults_to_current_date_at_query_time(spark, warehouse):
    warehouse.set_up()
    warehouse.publish_views()
    warehouse.replace_bronze(RAW_HISTORY, make_dataframe(spark, [posting(1, None)]))
    assert (
        warehouse.read("open_roles").filter("open_date = current_date()").count() == 1
    )
