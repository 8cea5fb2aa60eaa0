"""Lenient ID and date parsing. Invalid input returns null instead of raising an error."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates outside this range are sentinel values, such as 9999-12-31 for "no end date".
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

_PLAIN_INTEGER = r"\A[+-]?\d+(?:\.0*)?\z"
_DECIMAL = r"\A[+-]?(?=\.?\d)\d*+\.?+\d*+(?:[eE][+-]?\d++)?\z"

_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d(?::(?:[0-5]\d|60)(?:\.\d+)?)?"
_TIME_SUFFIX = rf"(?:[T ]{_TIME_OF_DAY}(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
_YEAR_FIRST = rf"\A\d{{4}}([-/])\d\d?\1\d\d?{_TIME_SUFFIX}\z"
_MONTH_FIRST = rf"\A(\d\d?)/(\d\d?)/(\d{{4}}){_TIME_SUFFIX}\z"


def parse_id(text: Column) -> Column:
    """Parse a numeric string representing a 64-bit integer, such as 007, 12.0 or 1e3.

    The result never passes through a floating-point type, so IDs above 2^53 keep full precision.
    """
    number = F.trim(text)
    integer_digits = F.when(
        number.rlike(_PLAIN_INTEGER), F.substring_index(number, ".", 1)
    )
    # A higher-order function keeps this rare case out of codegen. Inlining it makes the generated
    # record-parsing method too large for the JIT compiler, which triples the load time.
    fallback_digits = F.transform(F.array(number), _to_plain_digits)[0]
    return integer_digits.when(number.rlike(_DECIMAL), fallback_digits).try_cast(
        "bigint"
    )


def _to_plain_digits(number: Column) -> Column:
    """Convert a decimal to an integer string, or null if rounding alters its significant digits."""
    significant_digits = F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))
    # Check the magnitude first, because rounding 1e-999999999 would compute a billion digits.
    is_in_range = F.abs(number.try_cast("double")).between(1.0, 1e19)
    rounded = F.when(is_in_range, number.try_cast("decimal(20,0)").cast("string"))
    return F.when(significant_digits == "", "0").when(
        F.btrim(rounded, F.lit("-0")) == significant_digits, rounded
    )


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date in year-month-day, year/month/day or month/day/year format.

    An optional time and UTC offset never shift the date, regardless of the session time zone.
    ``formats`` are Spark date patterns to try first, such as ``d/M/yyyy`` for a day-first source.
    """
    trimmed = F.trim(text)
    iso_text = F.when(
        trimmed.rlike(_YEAR_FIRST), F.replace(trimmed, F.lit("/"), F.lit("-"))
    ).when(
        trimmed.rlike(_MONTH_FIRST), F.regexp_replace(trimmed, _MONTH_FIRST, "$3-$1-$2")
    )
    date_text = F.regexp_replace(trimmed, rf"{_TIME_SUFFIX}\z", "")
    custom_format_dates = (F.try_to_date(date_text, pattern) for pattern in formats)
    parsed_date = F.coalesce(*custom_format_dates, iso_text.try_cast("date"))
    return F.when(parsed_date.between(EARLIEST_DATE, LATEST_DATE), parsed_date)
