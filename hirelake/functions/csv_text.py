"""Expressions for parsing CSV text stored in a column.

Spark's CSV source applies one header to every file in a read and cannot detect truncated files.
Each delivery has its own header and must be validated individually, so deliveries are parsed with
these expressions instead. Every repeated regex group is possessive, so matching takes linear time
and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens from spreadsheets and DataFrame libraries. Matched exactly, before trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark CSV options that match this module's quoting: quotes are escaped by doubling and backslashes
# are literal. Without the second option, Spark drops a NUL character adjacent to a quote.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_STRAY_QUOTE = r'(?<=[^,\r\n])"'
_RECORD = rf'(?:[^"\r\n]+|{_STRAY_QUOTE}|"{_INSIDE_QUOTES}"?+)++'
_QUOTES_CLOSED = rf'\A(?:[^"]+|{_STRAY_QUOTE}|"{_INSIDE_QUOTES}")*+\z'
_COMMA_AND_FIELD = rf',((?:"{_INSIDE_QUOTES}"?+)?+[^,]*)'


def records(text: Column) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(without_bom, F.lit(_RECORD), 0)


def header(text: Column) -> Column:
    """Parse only the first record into column names; return null if there are no records."""
    first_record = F.regexp_extract(
        text, rf"\A{_BYTE_ORDER_MARK}?+[\r\n]*+({_RECORD})", 1
    )
    non_empty_records = F.array_remove(F.array(first_record), "")
    return F.get(
        F.transform(
            non_empty_records, lambda record: F.transform(fields(record), unquote)
        ),
        0,
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check for an unterminated quoted field, which usually indicates a truncated upload."""
    return text.contains('"') & ~text.rlike(_QUOTES_CLOSED)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def replace_missing(value: Column, replacement: str | None = None) -> Column:
    """The value, or the replacement if it is null or a missing-value token."""
    return F.when(~value.isin(*MISSING_TOKENS), value).otherwise(replacement)
