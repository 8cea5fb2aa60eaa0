"""Boundary tests for the hiring reports, using small inputs and hand-computed expected results."""

from datetime import date, timedelta

from hirelake.reports import queries
from tests.comparing import assert_rows
from tests.made_up import AS_OF, day, posting

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MAY = date(2024, 5, 1)


def filled(job_id: int, days: int, **overrides) -> tuple:
    return posting(
        job_id, "2023-01-01", str(date(2023, 1, 1) + timedelta(days)), **overrides
    )


def make_posting_with_age(days: int, **overrides) -> tuple:
    return posting(days, str(AS_OF - timedelta(days)), **overrides)


def test_cube_counts_distinct_jobs_and_imputes_dates_only_for_month(run):
    history = [
        posting(1, "2024-01-10", "2024-01-13"),
        posting(1, None),
        posting(2, "2024-02-01"),
    ]
    months = [(JANUARY, 2, 1, 1, 3.0), (FEBRUARY, 1, 1, 1, None), (None, 3, 2, 2, 3.0)]
    markets = [("Plant", "Leeds"), ("Plant", None), (None, "Leeds"), (None, None)]
    expected = [market + month for market in markets for month in months]
    assert_rows(run(queries.hiring_cube, history), expected)


def test_backlog_excludes_posting_on_its_close_date(run):
    history = [
        posting(1, "2020-01-01", "2024-06-14"),
        posting(2, "2024-06-13", "2024-06-13"),
        posting(3, "2024-06-15", "2024-07-01"),
        posting(4, None),
    ]
    inactive_days = [
        ("Plant", AS_OF - timedelta(days_ago), 0, 0, 1) for days_ago in range(3, 366)
    ]
    active_days = [
        ("Plant", day("2024-06-13"), 1, 1, 1),
        ("Plant", day("2024-06-14"), 0, 1, 0),
        ("Plant", day("2024-06-15"), 1, 0, 1),
    ]
    assert_rows(run(queries.daily_open_backlog, history), inactive_days + active_days)


def test_trend_fills_missing_months_and_computes_year_over_year_change(run):
    history = [posting(1, "2023-06-05"), posting(2, "2023-06-06", "2024-05-01")]
    history += [posting(n, "2024-06-01") for n in (3, 4, 5, None)] + [
        posting(3, "2024-06-02")
    ]
    trend = run(queries.monthly_hiring_trend, history)
    assert trend.count() == 13
    assert_rows(
        trend.filter("opened_mean_3m > 0 OR jobs_closed > 0"),
        [
            ("Plant", day("2023-06-01"), 2, 0, 2.0, None),
            ("Plant", day("2023-07-01"), 0, 0, 1.0, None),
            ("Plant", day("2023-08-01"), 0, 0, 2 / 3, None),
            ("Plant", day("2024-05-01"), 0, 1, 0.0, None),
            ("Plant", day("2024-06-01"), 3, 0, 1.0, 0.5),
        ],
    )


def test_no_spike_at_exactly_three_stddevs_or_with_eleven_month_baseline(run):
    def make_monthly_postings(name: str, counts: list[int]) -> list[tuple]:
        months = [f"2023-{month:02}-01" for month in range(1, 13)] + ["2024-01-01"]
        monthly_counts = zip(months, counts, strict=True)
        return [
            posting(n, month, company_name=name)
            for month, n_jobs in monthly_counts
            for n in range(n_jobs)
        ]

    history = make_monthly_postings("Three", [1, 3] * 6 + [5]) + make_monthly_postings(
        "Over", [1, 3] * 6 + [6]
    )
    history += make_monthly_postings(
        "Young", [0] + [1] * 11 + [30]
    ) + make_monthly_postings("Small", [1] * 12 + [4])
    assert_rows(run(queries.hiring_spikes, history), [("Over", JANUARY, 6, 2.0, 1.0)])


def test_percentiles_use_nearest_rank_method(run):
    percentiles = run(
        queries.time_to_fill_percentiles, [filled(n, n) for n in range(1, 11)]
    )
    assert_rows(percentiles, [("Plant", 2023, 10, 3, 5, 8, 9, 10)])


def test_percentiles_by_location_and_overall(run):
    history = [filled(n, n) for n in range(1, 11)] + [filled(11, 100, location=None)]
    expected = [("Leeds", 10, 5, 9, 10), ("Unknown Location", 1, 100, 100, 100)]
    assert_rows(
        run(queries.approx_fill_percentiles, history),
        [*expected, (None, 11, 6, 10, 100)],
    )


def test_age_bands_include_both_bounds(run):
    assert_rows(
        run(
            queries.open_role_ageing,
            [make_posting_with_age(days) for days in (-1, 0, 29, 30, 59, 60, 179, 180)],
        ),
        [
            ("Acme", "future", 1, -1, 0.125),
            ("Acme", "0-29", 2, 29, 0.25),
            ("Acme", "30-59", 2, 59, 0.25),
            ("Acme", "60-89", 1, 60, 0.125),
            ("Acme", "90-179", 1, 179, 0.125),
            ("Acme", "180+", 1, 180, 0.125),
        ],
    )


def test_overdue_threshold_requires_at_least_twenty_peers(run):
    history = [filled(1000 + n, n) for n in range(1, 21)]
    history += [filled(2000 + n, 100, location="York") for n in range(19)]
    history += [filled(3000 + n, 200, department="Care") for n in range(11)]
    history += [
        make_posting_with_age(18),
        make_posting_with_age(19),
        make_posting_with_age(100, location="York"),
        make_posting_with_age(101, location="York"),
    ]
    overdue = run(
        queries.overdue_open_roles,
        [*history, make_posting_with_age(201, department="Care")],
    )
    assert_rows(
        overdue.select("age_days", "limit_days", "peer_level"),
        [(19, 18, "department_location"), (101, 100, "department"), (201, 200, "all")],
    )


def test_cohort_posting_is_eligible_on_last_day_of_horizon(run):
    history = [
        posting(1, "2024-05-16", "2024-06-15"),
        posting(2, "2024-05-17", "2024-05-18"),
        posting(3, "2024-05-01", "2024-06-01"),
        posting(4, "2024-05-02"),
        posting(5, "2024-07-01"),
    ]
    expected = [(MAY, 30, 3, 1, 1 / 3), (MAY, 60, 0, 0, None), (MAY, 90, 0, 0, None)]
    assert_rows(run(queries.cohort_fill_rates, history), expected)


def test_survival_curve_censors_open_jobs_at_current_age(run):
    history = [
        filled(11, 2),
        make_posting_with_age(2),
        filled(12, 5),
        posting(13, "2024-06-12", "2024-07-01"),
    ]
    expected = [("Plant", 2, 4, 1, 0.75), ("Plant", 5, 1, 1, 0.0)]
    assert_rows(run(queries.fill_survival_curve, history), expected)


def test_top_companies_break_ties_by_name_and_compute_share_over_all_companies(run):
    history = [posting(n, company_name=name) for n, name in enumerate("KKJIHGFEDCBA")]
    tied_rows = [
        ("Plant", 2024, rank, name, 1, 1 / 12)
        for rank, name in enumerate("ABCDEFGHI", 2)
    ]
    expected = [("Plant", 2024, 1, "K", 2, 2 / 12), *tied_rows]
    assert_rows(run(queries.top_hiring_companies, history), expected)


def test_benchmark_excludes_self_from_peers_and_gives_tied_means_same_rank(run):
    fill_times = [("Acme", 2), ("Acme", 4), ("Bolt", 3), ("Cog", 9)]
    history = [filled(days, days, company_name=name) for name, days in fill_times]
    assert_rows(
        run(
            queries.company_fill_benchmark, [*history, filled(5, 5, department="Care")]
        ),
        [
            ("Acme", "Plant", 2, 3.0, 2, 6.0, 0),
            ("Bolt", "Plant", 1, 3.0, 3, 5.0, 0),
            ("Cog", "Plant", 1, 9.0, 3, 3.0, 2),
            ("Acme", "Care", 1, 5.0, 0, None, 0),
        ],
    )


def test_competing_posting_counts_from_open_to_close_date_inclusive(run):
    history = [
        posting(1, "2024-01-10", "2024-01-20"),
        posting(2, "2024-01-10", company_name="Bolt"),
        posting(3, "2024-01-20", "2024-01-20", company_name="Cog"),
        posting(4, "2024-01-21", company_name="Bolt"),
        posting(5, "2024-01-21", location="York"),
    ]
    competing_counts = run(queries.competing_postings, history).select(
        "job_id", "rival_postings"
    )
    assert_rows(competing_counts, [(1, 1), (2, 1), (3, 2), (4, 0), (5, 0)])


def test_word_counts_once_per_job_and_share_includes_jobs_without_tokens(run):
    history = [
        posting(1, "2023-01-01", title="Data data Clerk"),
        posting(3, title="DATA"),
    ]
    assert_rows(
        run(
            queries.title_word_trends, [*history, posting(2, "2023-01-01", title="🚀")]
        ),
        [
            ("data", 2023, 1, 0.5, None),
            ("clerk", 2023, 1, 0.5, None),
            ("data", 2024, 1, 1.0, 2.0),
        ],
    )


def test_seniority_matches_title_prefix_or_suffix_but_not_occupation_names(run):
    titles = [
        "Staff Nurse",
        "Lead Generation Specialist",
        "Marketing Intern",
        "Engineer, Senior",
    ]
    history = [
        filled(n, n, title=title) for n, title in enumerate([*titles, "Staff Engineer"])
    ]
    assert_rows(
        run(queries.seniority_mix, history),
        [
            ("Plant", 2023, "unstated", 2, 0.5, 0.4),
            ("Plant", 2023, "entry", 1, 2.0, 0.2),
            ("Plant", 2023, "senior", 1, 3.0, 0.2),
            ("Plant", 2023, "principal", 1, 4.0, 0.2),
        ],
    )


def test_requisition_spells_merge_adjacent_intervals(run):
    history = [
        posting(1, "2024-01-01", "2024-01-10"),
        posting(1, "2024-01-03", "2024-01-04"),
        posting(2, "2024-01-11", "2024-01-12"),
        posting(None, "2024-01-14"),
    ]
    expected = [
        (1, 1, JANUARY, day("2024-01-12"), 3, 2),
        (1, 2, day("2024-01-14"), AS_OF, 1, 0),
    ]
    assert_rows(run(queries.requisition_spells, history), expected)


def test_job_opened_in_two_years_counts_once_in_total(run):
    history = [posting(1, "2023-01-01"), posting(1), posting(2), posting(None)]
    years = [(2023, 1), (2024, 2), (None, 2)]
    expected = [(department, *year) for department in ("Plant", None) for year in years]
    assert_rows(run(queries.approx_jobs_opened, history), expected)


def test_title_in_two_per_thousand_rows_meets_frequency_threshold(run):
    titles = ["Welder"] * 997 + [" NURSE ", "nurse", "Rare", " ", None]
    title_counts = run(
        queries.frequent_titles, [posting(1, title=title) for title in titles]
    )
    assert_rows(title_counts, [("welder", 997), ("nurse", 2)])
