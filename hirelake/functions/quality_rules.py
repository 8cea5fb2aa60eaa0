"""The twelve data quality rules shared by all audits, quarantine jobs and monitors."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATES_INVERTED_SQL = "coalesce(close_date < open_date, false)"


@dataclass(frozen=True)
class Rule:
    """A data quality rule: its flag column, report label and SQL predicate for violations."""

    flag: str
    label: str
    condition: str


def _is_blank_sql(col_name: str) -> str:
    return f"coalesce(trim({col_name}), '') = ''"


def _is_negative_sql(col_name: str) -> str:
    return f"{col_name} IS NOT NULL AND {col_name} < 0"


def dates_inverted() -> Column:
    """Return true if the close date precedes the open date; false if either date is null."""
    return F.expr(_DATES_INVERTED_SQL)


# Rules in reporting order. Predicates never evaluate to null on either raw or cleaned rows.
RULES = (
    Rule("is_missing_job_id", "missing job_id", "job_id IS NULL"),
    Rule(
        "is_missing_internal_id", "missing internal_job_id", "internal_job_id IS NULL"
    ),
    Rule(
        "is_missing_absolute_url", "missing absolute_url", _is_blank_sql("absolute_url")
    ),
    Rule("is_missing_title", "missing title", _is_blank_sql("title")),
    Rule("is_missing_department", "missing department", _is_blank_sql("department")),
    Rule("is_missing_location", "missing location", _is_blank_sql("location")),
    Rule(
        "is_missing_company_name", "missing company_name", _is_blank_sql("company_name")
    ),
    Rule(
        "is_missing_both_dates",
        "missing both dates",
        "open_date IS NULL AND close_date IS NULL",
    ),
    Rule("is_close_before_open", "close before open", _DATES_INVERTED_SQL),
    Rule(
        "is_missing_open",
        "missing open date (has close date)",
        "open_date IS NULL AND close_date IS NOT NULL",
    ),
    Rule("is_negative_job_id", "negative job_id", _is_negative_sql("job_id")),
    Rule(
        "is_negative_internal_id",
        "negative internal_job_id",
        _is_negative_sql("internal_job_id"),
    ),
)


def rule_flag_columns() -> dict[str, Column]:
    """Return one boolean flag column per rule, for use with ``DataFrame.withColumns``."""
    return {rule.flag: F.expr(rule.condition) for rule in RULES}


def has_any_issue() -> Column:
    """Check whether a row violates any rule. Requires the flag columns."""
    return reduce(or_, (F.col(rule.flag) for rule in RULES))


def issue_summary() -> Column:
    """Concatenate the labels of violated rules in rule order. Requires the flag columns."""
    return F.concat_ws(", ", *(F.when(F.col(rule.flag), rule.label) for rule in RULES))


def violation_counts() -> list[Column]:
    """Count violations per rule, aliased to each rule's flag name. Requires the flag columns."""
    return [F.count_if(rule.flag).alias(rule.flag) for rule in RULES]


def violations_by_rule() -> Column:
    """Build a rule-ordered ``(rule_number, issue, failed_rows)`` array from ``violation_counts``."""
    return F.array(
        *(
            F.struct(
                F.lit(rule_number).alias("rule_number"),
                F.lit(rule.label).alias("issue"),
                F.col(rule.flag).alias("failed_rows"),
            )
            for rule_number, rule in enumerate(RULES, start=1)
        )
    )
