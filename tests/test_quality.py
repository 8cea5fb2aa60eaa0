"""Tests for the data quality audits, using small inputs and hand-computed expected results."""

from hirelake.quality import queries
from tests.comparing import assert_rows
from tests.made_up import AS_OF, day, posting

INVERTED_DATES = ("2024-01-10", "2024-01-09")


def test_rule_counts_include_duplicate_raw_rows(run):
    history = [
        *[posting(-1, *INVERTED_DATES)] * 2,
        posting(0, title="\t"),
        posting(1, None, title=" "),
    ]
    counts = run(queries.bronze_rule_counts, history)
    assert counts.count() == 24 and counts.filter("failed_share IS NULL").count() == 12
    assert_rows(
        counts.filter("failed_rows > 0"),
        [
            ("raw_history", 4, "missing title", 1, 0.25),
            ("raw_history", 8, "missing both dates", 1, 0.25),
            ("raw_history", 9, "close before open", 2, 0.5),
            ("raw_history", 11, "negative job_id", 2, 0.5),
        ],
    )


def test_column_profile_counts_blanks_as_values_and_length_in_code_points(run):
    history = [posting(1, title=title) for title in (None, "", " ", " ", "🚀\t")]
    assert_rows(
        run(queries.bronze_column_profile, history).filter(
            "column_name IN ('title', 'job_id')"
        ),
        [
            ("raw_history", "title", 1, 3, 3, 2, 2),
            ("raw_history", "job_id", 0, 0, 1, 5, None),
            ("raw_current", "title", 0, 0, 0, 0, None),
            ("raw_current", "job_id", 0, 0, 0, 0, None),
        ],
    )


def test_scorecard_breaks_issue_ties_by_rule_order(run):
    history = [
        posting(-1, title=None),
        posting(2),
        posting(2),
        posting(3, company_name="Bolt"),
    ]
    assert_rows(
        run(
            queries.company_quality_scorecard, [*history, posting(4, company_name=" ")]
        ),
        [
            ("Acme", 2, 1, 0.5, "missing title", 1),
            ("Bolt", 1, 0, 0.0, None, 0),
            (None, 1, 1, 1.0, "missing company_name", 1),
        ],
    )


def test_lineage_counts_raw_rows_per_clean_posting(run):
    history = [posting(1), posting(1), posting(1, *INVERTED_DATES)]
    lineage = run(
        queries.posting_lineage, history, [posting(1, title=" Welder"), posting(2)]
    )
    assert_rows(lineage, [(*posting(1), 3, 1, 3, True), (*posting(2), 0, 1, 1, False)])


def test_nulls_do_not_conflict(run):
    history = [posting(0, title=title) for title in ("Welder", "welder", None)]
    history += [
        posting(2),
        posting(2, title=None),
        posting(None),
        posting(None, title="Other"),
    ]
    assert_rows(run(queries.conflicting_job_records, history), [(0, "title", 2, 1, 3)])


def test_reconciliation_treats_job_closing_on_report_date_as_open(run):
    history = [posting(1, closed="2024-06-14"), posting(2, closed="2024-06-15")]
    history += [
        posting(3, *INVERTED_DATES),
        posting(3),
        posting(4, closed="2024-02-01"),
    ]
    assert_rows(
        run(queries.reconcile_sources, history, [posting(n) for n in (1, 2, 5, None)]),
        [
            (1, 1, 1, day("2024-06-14"), "closed_listed"),
            (2, 1, 1, AS_OF, "open_listed"),
            (3, 1, 0, None, "open_unlisted"),
            (4, 1, 0, day("2024-02-01"), "closed_unlisted"),
            (5, 0, 1, None, "current_only"),
        ],
    )


def test_silver_imputes_open_date_from_closed_row_but_gold_does_not(run):
    history = [posting(1, closed="2024-02-01"), posting(1, None), posting(2, None)]
    history += [posting(None), posting(None, None, "2024-01-09")]
    assert_rows(
        run(queries.open_date_fill_audit, history).drop("title"),
        [
            (1, None, day("2024-01-10"), "same_job", AS_OF, False),
            (2, None, AS_OF, "as_of", AS_OF, False),
            (None, day("2024-01-09"), day("2024-01-10"), "null_id_group", None, True),
        ],
    )


def test_posting_with_open_duplicate_is_not_attributed_to_discarded_close_date(run):
    history = [
        posting(1, *INVERTED_DATES),
        posting(2, *INVERTED_DATES),
        posting(3, closed="2024-06-15"),
    ]
    history += [posting(4, "2024-06-16"), posting(5, closed="2024-06-14")]
    assert_rows(
        run(queries.explain_open_counts, history, [posting(2)]),
        [("Plant", 4, 1, 3, 1, 1)],
    )


def test_detects_tabs_and_no_break_spaces_at_any_position(run):
    history = [posting(1, location="South\xa0Africa"), posting(2, title="a\tb")]
    assert_rows(
        run(
            queries.hidden_text_faults,
            [*history, posting(3, title="a  b\t", department="NA")],
        ),
        [
            ("location", "no-break space", 1),
            ("title", "tab", 2),
            ("title", "outer white space", 1),
            ("title", "doubled space", 1),
            ("department", "missing-value token", 1),
        ],
    )


def test_label_variants_map_to_most_frequent_spelling(run):
    locations = ["São Paulo", "São Paulo", "sao\xa0 paulo", "Santos"]
    history = [posting(n, location=location) for n, location in enumerate(locations)]
    assert_rows(
        run(queries.split_labels, history),
        [("location", "sao\xa0 paulo", 1, "São Paulo")],
    )
