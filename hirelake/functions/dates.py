"""Date arithmetic and posting status predicates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def evaluation_date(as_of: date | None = None) -> Column:
    """Return the report date: ``as_of`` if provided, otherwise the current date."""
    return F.current_date() if as_of is None else F.lit(as_of)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; 0 for the same day."""
    return F.datediff(end, start)


def days_to_fill() -> Column:
    """Return the number of days a posting was open, or null if either date is missing."""
    return days_between("open_date", "close_date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        F.pmod(month_index, F.lit(12)) + 1,
        F.lit(1),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def nullify_invalid_close_date(open_date: Column, close_date: Column) -> Column:
    """Nullify a close date that precedes the open date. Keep it if the open date is null."""
    return F.when(open_date.isNull() | (close_date >= open_date), close_date)


def is_open_as_of(as_of: date | None = None) -> Column:
    """Check that the close date is null or has not passed (the silver definition of open)."""
    return has_no_close_date() | (F.col("close_date") >= evaluation_date(as_of))


def has_no_close_date() -> Column:
    """Check that there is no close date, even a future one (the gold definition of open)."""
    return F.isnull("close_date")


def is_completed() -> Column:
    """Check that both dates are present and the close date is on or after the open date."""
    return F.col("close_date") >= F.col("open_date")
