"""Spark SQL definitions of the nine views, since a catalog can only persist views as SQL.

The views return the same rows as ``silver`` and ``gold``, and can be queried without this
library's code or configuration. Spark pushes filters down to the file scan, so reads of the
cleaned postings with different filters each get their own scan and shuffle. Where pushdown would
save little, a view filters on a generated or aggregated column instead to allow exchange reuse.
"""

from collections.abc import Callable
from datetime import date

from hirelake.functions.quality_rules import RULES
from hirelake.operators.cleaning import MAIN_COUNTRIES, MAIN_DEPARTMENTS, MISSING_LABELS
from hirelake.schema import POSTING_COLUMNS, RAW_CURRENT, RAW_HISTORY, TEXT_COLUMNS


def build_view_statements(
    qualify_name: Callable[[str], str], as_of: date | None = None
) -> dict[str, str]:
    """Return each view's query in dependency order, resolving table names with ``qualify_name``."""
    as_of_sql = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
    source_tables = qualify_name(RAW_HISTORY), qualify_name(RAW_CURRENT)
    normalized_sql = _build_normalize_sql(*source_tables)
    clean_view = qualify_name("clean_postings")
    title, department, location = (
        f"coalesce({name}, '{label}') AS {name}"
        for name, label in MISSING_LABELS.items()
    )

    def build_filtered_sql(condition: str) -> str:
        filtered_sql = _build_normalize_sql(*source_tables, condition)
        return f"(SELECT *, max(open_date IS NULL) AS undated FROM {filtered_sql} GROUP BY ALL)"

    open_sql = build_filtered_sql(f"close_date IS NULL OR close_date >= {as_of_sql}")
    no_close_date_sql = f"""(
        SELECT * FROM {open_sql}
        LATERAL VIEW explode(array(close_date)) plans AS planned_close
        WHERE planned_close IS NULL
    )"""
    with_duplicates_sql = (
        f"(SELECT *, open_date IS NULL AS undated FROM {normalized_sql})"
    )
    completed_sql = f"""(
        SELECT * FROM {clean_view}
        LATERAL VIEW explode(array(datediff(close_date, open_date))) spans AS days_to_fill
        WHERE days_to_fill >= 0
    )"""
    anomalies_sql = build_filtered_sql(
        " OR ".join(f"({rule.condition})" for rule in RULES)
    )
    flags = ", ".join(f"{rule.condition} AS {rule.flag}" for rule in RULES)
    issues = ", ".join(
        f"CASE WHEN {rule.condition} THEN '{rule.label}' END" for rule in RULES
    )
    return {
        "clean_postings": f"SELECT DISTINCT * FROM {normalized_sql}",
        "open_postings": f"""
            SELECT {_build_select_list(open_date="open_date_filled")}
            FROM {_build_fill_open_dates_sql(open_sql, with_duplicates_sql, as_of_sql)}""",
        "time_to_fill": f"""
            SELECT job_id, title, department, location, open_date, close_date, days_to_fill
            FROM {completed_sql}""",
        "monthly_openings": f"""
            SELECT trunc(open_date_filled, 'month') AS month_start, department, location,
                   count(DISTINCT job_id) AS jobs_opened
            FROM {_build_fill_open_dates_sql(with_duplicates_sql, with_duplicates_sql, as_of_sql)}
            GROUP BY ALL""",
        "posting_anomalies": f"""
            SELECT *, {flags}, concat_ws(', ', {issues}) AS issues
            FROM {_build_fill_open_dates_sql(anomalies_sql, with_duplicates_sql, as_of_sql)}""",
        "roles_overview": f"""
            SELECT department, location, count(*) AS total_roles,
                   count_if(close_date IS NULL) AS currently_open, count(close_date) AS closed_roles
            FROM (SELECT {department}, {location}, close_date FROM {clean_view})
            GROUP BY ALL
            ORDER BY department COLLATE UNICODE, location COLLATE UNICODE""",
        "monthly_activity": f"""
            WITH months AS (
                SELECT job_id, trunc(open_date, 'month') AS month_start,
                       max(close_date IS NOT NULL) AS has_closed
                FROM {clean_view}
                GROUP BY ALL
            ),
            filled AS (
                SELECT job_id, has_closed,
                       coalesce(month_start, min(month_start) OVER (PARTITION BY job_id),
                                trunc({as_of_sql}, 'month')) AS month_start
                FROM months
            )
            SELECT month_start, count(job_id) AS roles_opened,
                   count(job_id) FILTER (WHERE closed) AS roles_closed
            FROM (SELECT job_id, month_start, max(has_closed) AS closed FROM filled GROUP BY ALL)
            GROUP BY ALL
            ORDER BY month_start DESC""",
        "mean_time_to_fill": f"""
            SELECT {department},
                   CAST(round(avg(days_to_fill)) AS INT) AS avg_days_to_fill,
                   count(*) AS roles_closed
            FROM {completed_sql}
            GROUP BY ALL
            ORDER BY avg_days_to_fill""",
        "open_roles": f"""
            SELECT job_id, {title}, {department}, {location}, company_name,
                   open_date_filled AS open_date
            FROM {_build_fill_open_dates_sql(no_close_date_sql, no_close_date_sql, as_of_sql)}
            ORDER BY open_date DESC, xxhash64(job_id, title, department, location, company_name)""",
    }


def _build_select_list(**overrides: str) -> str:
    return ", ".join(
        f"{overrides.get(name, name)} AS {name}" for name in POSTING_COLUMNS
    )


def _build_normalize_sql(
    history_table: str, current_table: str, condition: str = "true"
) -> str:
    """Build the normalization subquery, applying ``condition`` before standardizing labels."""

    def build_label_case(column: str, labels: tuple[str, ...], match_fn: str) -> str:
        cases = (
            f"WHEN {match_fn}(lower_{column}, '{label.lower()}') THEN '{label}'"
            for label in labels
        )
        return f"CASE {' '.join(cases)} ELSE {column} END"

    cleaned_columns = _build_select_list(
        **{name: f"nullif(trim({name}), '')" for name in TEXT_COLUMNS},
        close_date="CASE WHEN open_date IS NULL OR close_date >= open_date THEN close_date END",
    )
    lowercase_columns = (
        "*, lower(department) AS lower_department, lower(location) AS lower_location"
    )
    standardized_columns = _build_select_list(
        department=build_label_case("department", MAIN_DEPARTMENTS, "startswith"),
        location=build_label_case("location", MAIN_COUNTRIES, "contains"),
    )
    union_sql = f"SELECT * FROM {history_table} UNION ALL SELECT * FROM {current_table}"
    filtered_sql = f"SELECT {lowercase_columns} FROM (SELECT {cleaned_columns} FROM ({union_sql})) WHERE {condition}"
    return f"(SELECT {standardized_columns} FROM ({filtered_sql}))"


def _build_fill_open_dates_sql(
    postings_sql: str, donors_sql: str, as_of_sql: str
) -> str:
    """Build a subquery that adds ``open_date_filled``.

    As in ``fill_open_dates``, only ``undated`` rows are joined. The donor rows are also filtered
    on that column, so the shuffle is reused when both inputs are the same query.
    """
    return f"""(
        SELECT {_build_select_list()}, open_date AS open_date_filled FROM {postings_sql} WHERE NOT undated
        UNION ALL
        SELECT undated.*, coalesce(earliest, {as_of_sql})
        FROM (SELECT {_build_select_list()} FROM {postings_sql} WHERE undated) AS undated
        LEFT JOIN (
            SELECT job_id, min(open_date) AS earliest
            FROM {donors_sql}
            GROUP BY job_id
            HAVING max(undated) AND earliest IS NOT NULL
        ) AS jobs ON undated.job_id <=> jobs.job_id
    )"""
