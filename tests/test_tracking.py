"""Tests for board, job and file change tracking on small inputs with hand-computed results."""

from hirelake.tracking import queries
from tests.comparing import assert_rows
from tests.made_up import at, day, make_delivery, posting, make_response

BOARDS = [
    (1, "Acme", "https://boards.example/1"),
    (2, "Bolt", "https://boards.example/2"),
]

# Job 2 is removed and reappears; job 3 never does. The last two responses share a timestamp.
JOB_LIFECYCLE_RESPONSES = [
    make_response(1, [{"id": 1, "title": "A", "updated_at": "2024-05-01"}, 2, 3, None]),
    make_response(2, None, status=503),
    make_response(3, []),
    *[make_response(24, [{"id": 1, "title": "B"}, {"id": 1, "title": "listed twice"}])]
    * 2,
    make_response(25, [{"id": 1, "title": "A"}, 2], hours=24),
]


def test_board_freshness_breaks_timestamp_ties_by_highest_response_id(run):
    responses = [
        make_response(1, "x", hours=5),
        make_response(2, [7, 7], hours=5),
        make_response(3, [], hours=5),
    ]
    responses += [responses[-1], make_response(9, [1], board_id=9)]
    assert_rows(
        run(queries.board_freshness, board_responses=responses, boards=BOARDS),
        [(1, "Acme", 3, "empty", at(5), 2, 1), (2, "Bolt", 0, None, None, 0, 0)],
    )


def test_point_in_time_snapshot_excludes_responses_not_yet_arrived(run):
    # The second response arrives exactly at the first cutoff, and the oldest arrives last.
    responses = [
        make_response(2, [20]),
        make_response(6, [60], delay=90),
        make_response(1, [10], delay=300),
    ]
    result_df = run(
        queries.current_as_known_at, board_responses=responses, boards=BOARDS
    )
    expected = [(at(96), 20), (at(264), 60), (at(432), 60), (at(600), 60)]
    assert_rows(result_df.select("known_at", "job_id"), expected)


def test_reverted_values_create_new_version_but_absence_does_not(run):
    assert_rows(
        run(queries.job_version_history, board_responses=JOB_LIFECYCLE_RESPONSES),
        [
            (1, 1, 1, "A", "", "", at(1), at(24), 1),
            (1, 1, 2, "B", "", "", at(24), at(24), 1),
            (1, 1, 3, "A", "", "", at(24), None, 1),
            (1, 2, 1, "", "", "", at(1), None, 2),
            (1, 3, 1, "", "", "", at(1), None, 1),
        ],
    )


def test_changes_are_logged_between_usable_responses(run):
    assert_rows(
        run(queries.feed_change_log, board_responses=JOB_LIFECYCLE_RESPONSES),
        [
            *((1, job_id, 1, at(1), "added", None) for job_id in (1, 2, 3)),
            (24, 1, 1, at(24), "edited", "title, open_date"),
            (24, 2, 1, at(24), "removed", None),
            (24, 3, 1, at(24), "removed", None),
            (25, 1, 1, at(24), "edited", "title"),
            (25, 2, 1, at(24), "added", None),
        ],
    )


def test_reappearing_job_has_no_close_date(run):
    assert_rows(
        run(queries.infer_close_dates, board_responses=JOB_LIFECYCLE_RESPONSES),
        [
            (1, 1, at(1), at(24), day("2024-05-01"), None),
            (1, 2, at(1), at(24), None, None),
            (1, 3, at(1), at(1), None, day("2024-06-21")),
        ],
    )


def test_feed_dropouts_reports_reappearance_rate(run):
    assert_rows(
        run(queries.feed_dropouts, board_responses=JOB_LIFECYCLE_RESPONSES),
        [(1, 3, 2, 1, 0.5)],
    )


def test_redelivery_is_compared_with_last_accepted_delivery(run):
    csv_texts = ["job_id\n1\n1\n2\n", "salary\n", "job_id\n1\n3\n", "job_id\n"]
    files = [make_delivery(n, text) for n, text in enumerate(csv_texts)] + [
        make_delivery(9, csv_texts[0], "b.csv")
    ]
    assert_rows(
        run(queries.redelivery_changes, history_files=files),
        [(2, 0, 1, "jobs.csv", 1, 1, 2), (3, 2, 1, "jobs.csv", 0, 0, 2)],
    )


def test_reload_drops_company_whose_file_is_rejected(run):
    history = [posting(1), posting(2), posting(3, company_name="Bolt")]
    files = [
        make_delivery(1, "job_id,company_name\n1,Acme\n4,Acme\n5,Cog\n"),
        make_delivery(2, "", "b.csv"),
    ]
    assert_rows(
        run(queries.reload_impact, history, history_files=files),
        [("Acme", 2, 1, 1, 0.5), ("Bolt", 1, 1, 0, 1.0), ("Cog", 0, 0, 1, None)],
    )


def test_reload_without_accepted_files_drops_no_rows(run):
    result_df = run(
        queries.reload_impact,
        [posting(1)],
        history_files=[make_delivery(1, "salary\n")],
    )
    assert_rows(result_df, [("Acme", 1, 0, 0, 0.0)])
