"""Schemas for the records ingested into the warehouse."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_COLUMNS = ("job_id", "internal_job_id")
TEXT_COLUMNS = ("absolute_url", "title", "department", "location", "company_name")
DATE_COLUMNS = ("open_date", "close_date")
POSTING_COLUMNS = ID_COLUMNS + TEXT_COLUMNS + DATE_COLUMNS

RAW_HISTORY = "raw_history"
RAW_CURRENT = "raw_current"
DELIVERIES_TABLE = "history_files"
RESPONSES_TABLE = "board_responses"

# One row per posting. There is no primary key and all columns are nullable.
POSTING_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ID_COLUMNS]
    + [StructField(name, StringType()) for name in TEXT_COLUMNS]
    + [StructField(name, DateType()) for name in DATE_COLUMNS]
)

# One row per delivered CSV file. A redelivery has the same board and file name but a new file id.
DELIVERY_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("board_id", LongType())
    .add("file_name", StringType())
    .add("delivered_at", TimestampType())
    .add("csv_text", StringType())
)

# One row per saved job board response. Rows with the same response id are duplicates.
RESPONSE_SCHEMA = (
    StructType()
    .add("response_id", LongType())
    .add("board_id", LongType())
    .add("fetched_at", TimestampType())
    .add("landed_at", TimestampType())
    .add("http_status", IntegerType())
    .add("body_text", StringType())
)

# One row per job board, with the company name assigned to its jobs.
BOARD_SCHEMA = (
    StructType()
    .add("board_id", LongType())
    .add("company_name", StringType())
    .add("board_url", StringType())
)

# Rules mapping departments or locations to canonical names. The lowest matching id takes precedence.
LABEL_RULE_SCHEMA = (
    StructType()
    .add("rule_id", LongType())
    .add("target_column", StringType())
    .add("match_kind", StringType())
    .add("match_value", StringType())
    .add("canonical_name", StringType())
)

# One row per synonym or translation of a word in job titles.
GLOSSARY_SCHEMA = (
    StructType().add("word", StringType()).add("standard_word", StringType())
)


class SchemaMismatchError(ValueError):
    """Raised when a table or file does not match the expected schema."""


def require_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise unless both schemas have the same column names and types, in any order."""
    if {f.name: f.dataType for f in actual} != {f.name: f.dataType for f in expected}:
        raise SchemaMismatchError(
            f"{name} has columns {actual.simpleString()}, expected {expected.simpleString()}"
        )
