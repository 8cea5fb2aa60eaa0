"""Validate delivered CSV history exports and parse their records by header name."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import csv_text
from hirelake.functions.parsing import parse_date, parse_id
from hirelake.operators.frames import with_pushdown_barrier, get_latest_records
from hirelake.operators.joins import anti_join
from hirelake.operators.sieve import Sieve
from hirelake.schema import DATE_COLUMNS, ID_COLUMNS, POSTING_COLUMNS

ACCEPTED = "accepted"
BAD_HEADER = "bad_header"
EMPTY = "empty"
SKIPPED = "skipped"
FILE_KEY = ("board_id", "file_name")
DELIVERY_ORDER = ("delivered_at", "file_id")
MAX_LISTED_FILES = 10_000


def is_accepted() -> Column:
    """Return a predicate matching deliveries that can be loaded."""
    return F.col("status") == ACCEPTED


def file_status(header: Column, has_unclosed_quote: Column) -> Column:
    """Validate a file's header and quoting, returning ``ACCEPTED`` or the first rejection reason."""
    known_names = F.array_intersect(header, F.lit(list(POSTING_COLUMNS)))
    return (
        F.when(header.isNull(), EMPTY)
        .when(F.size(known_names) < F.size(header), BAD_HEADER)
        .when(has_unclosed_quote, "open_quote")
        .otherwise(ACCEPTED)
    )


def with_status(deliveries: DataFrame) -> DataFrame:
    """Add ``header`` and ``status`` columns without splitting files into records."""
    text = F.col("csv_text")
    files = with_pushdown_barrier(deliveries, {"header": csv_text.header(text)})
    status = file_status(F.col("header"), csv_text.has_unclosed_quote(text))
    return with_pushdown_barrier(
        files, {"status": F.when(text.isNull(), SKIPPED).otherwise(status)}
    )


def get_file_statuses(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's metadata and status (accepted or a rejection reason)."""
    return with_status(deliveries).select(*FILE_KEY, *DELIVERY_ORDER, "status")


def audit_files(deliveries: DataFrame) -> DataFrame:
    """Report each delivery's status and, if accepted, how its field counts compare to the header."""
    field_counts = F.transform(
        "records", lambda record: F.size(csv_text.fields(record))
    )
    header_size = F.size("header")

    def count_records(predicate: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter("widths", predicate)).cast("bigint")

    return with_pushdown_barrier(
        _with_records_and_status(deliveries),
        {"widths": F.when(is_accepted(), field_counts)},
    ).select(
        "file_id",
        "board_id",
        "status",
        (F.array_size("widths") - 1).cast("bigint").alias("data_records"),
        count_records(lambda field_count: field_count < header_size).alias(
            "short_records"
        ),
        count_records(lambda field_count: field_count > header_size).alias(
            "long_records"
        ),
        F.when(is_accepted(), len(POSTING_COLUMNS) - header_size).alias(
            "absent_columns"
        ),
    )


def read_records(deliveries: DataFrame) -> DataFrame:
    """Read records from accepted files as untrimmed strings, with null for missing values."""
    return _extract_records(deliveries, missing=None).select(
        "file_id", *POSTING_COLUMNS
    )


def read_postings(deliveries: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Read records from accepted files as bronze rows, with the source file's id and key.

    Missing text values default to '', unless the column is absent from the file.
    """
    return parse_ids_and_dates(_extract_records(deliveries, missing=""), date_formats)


def get_latest_postings(
    deliveries: DataFrame, statuses: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return bronze rows from each file's latest accepted delivery, ignoring rejected deliveries.

    A small set of superseded deliveries is excluded with a ``NOT IN`` filter. For a large set, a
    ``Sieve`` prefilters the anti join so that only possibly superseded file contents are shuffled.
    """
    accepted = statuses.filter(is_accepted())
    superseded = anti_join(
        accepted, get_latest_records(accepted, FILE_KEY, DELIVERY_ORDER), ["file_id"]
    )
    superseded_ids = (
        superseded.select("file_id").orderBy("file_id").take(MAX_LISTED_FILES + 1)
    )
    if len(superseded_ids) <= MAX_LISTED_FILES:
        id_literals = ", ".join(f"{file_id}L" for (file_id,) in superseded_ids)
        current_deliveries = (
            deliveries.filter(f"file_id NOT IN ({id_literals})")
            if superseded_ids
            else deliveries
        )
    else:
        maybe_superseded, not_superseded = Sieve.of(superseded, ["file_id"]).split(
            deliveries
        )
        current_deliveries = not_superseded.union(
            anti_join(maybe_superseded, superseded, ["file_id"])
        )
    return read_postings(current_deliveries, date_formats).select(*POSTING_COLUMNS)


def audit_type_coercion(records: DataFrame) -> DataFrame:
    """Report each distinct raw id and date with its parsed value to expose lossy conversions."""
    is_id = F.col("column_name").isin(*ID_COLUMNS)
    values_by_column = F.create_map(
        *(c for name in ID_COLUMNS + DATE_COLUMNS for c in (F.lit(name), name))
    )
    return (
        records.select(F.explode(values_by_column).alias("column_name", "raw_value"))
        .filter(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("parsed_id", F.when(is_id, parse_id(F.col("raw_value"))))
        .withColumn("parsed_date", F.when(~is_id, parse_date(F.col("raw_value"))))
    )


def parse_ids_and_dates(records: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Parse the id and date columns from strings."""
    return records.withColumns(
        {name: parse_id(F.col(name)) for name in ID_COLUMNS}
        | {name: parse_date(F.col(name), date_formats) for name in DATE_COLUMNS}
    )


def _with_records_and_status(deliveries: DataFrame) -> DataFrame:
    """Split files into ``records`` and derive the ``with_status`` columns in a single text scan.

    An unclosed quote consumes the rest of the file, so only the last record needs checking.
    """
    files = with_pushdown_barrier(
        deliveries, {"records": csv_text.records(F.col("csv_text"))}
    )
    first_record = F.get("records", 0)
    last_record = F.try_element_at("records", F.lit(-1))
    header = F.transform(csv_text.fields(first_record), csv_text.unquote)
    status = file_status(header, csv_text.has_unclosed_quote(last_record))
    new_cols = {
        "header": header,
        "status": F.when(F.isnull("records"), SKIPPED).otherwise(status),
    }
    return with_pushdown_barrier(files.drop("csv_text"), new_cols)


def _extract_records(deliveries: DataFrame, missing: str | None) -> DataFrame:
    """Extract posting columns as strings: null for absent columns, ``missing`` for missing values."""
    file_cols = ("file_id", *FILE_KEY)
    header_indices = F.transform(
        F.lit(list(POSTING_COLUMNS)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    index_by_name = {name: F.get("places", i) for i, name in enumerate(POSTING_COLUMNS)}
    # Use an outer explode; otherwise Spark splits every file again to check that it has records.
    return (
        _with_records_and_status(deliveries)
        .filter(is_accepted())
        .select(*file_cols, "records", header_indices.alias("places"))
        .select("*", F.posexplode_outer("records").alias("line", "record"))
        .filter(F.col("line") > 0)
        .withColumn("fields", csv_text.fields(F.col("record")))
        .withColumns(
            {
                name: csv_text.unquote(F.get("fields", index_by_name[name]))
                for name in index_by_name
            }
        )
        .select(
            *file_cols,
            *(
                F.when(
                    index_by_name[name] >= 0,
                    csv_text.replace_missing(F.col(name), missing),
                ).alias(name)
                for name in POSTING_COLUMNS
            ),
        )
    )
