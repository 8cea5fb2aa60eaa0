"""Row-level cleaning of postings. All transformations are shuffle-free and support streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import nullify_invalid_close_date
from hirelake.functions.text import blank_to_null, canonical_contains, canonical_prefix
from hirelake.operators.frames import union_all
from hirelake.schema import POSTING_COLUMNS, RAW_CURRENT, RAW_HISTORY, TEXT_COLUMNS

# A department that starts with one of these names is normalized to that name.
MAIN_DEPARTMENTS = (
    "Data",
    "Engineering",
    "Product",
    "Marketing",
    "Sales",
    "Operations",
)

# A location that contains one of these countries is normalized to that country. If several
# match, the first one listed here takes precedence.
MAIN_COUNTRIES = ("South Africa", "Netherlands")

# Placeholder labels shown in reports for null values.
MISSING_LABELS = {
    "title": "Untitled Role",
    "department": "Unknown Department",
    "location": "Unknown Location",
}


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union postings from multiple sources without source precedence or deduplication."""
    return union_all(source.select(*POSTING_COLUMNS) for source in sources)


def tag_sources(history: DataFrame, current: DataFrame) -> DataFrame:
    """Union both bronze tables, recording each row's origin in a leading ``source_table`` column."""
    return union_all(
        df.select(F.lit(table_name).alias("source_table"), *POSTING_COLUMNS)
        for table_name, df in ((RAW_HISTORY, history), (RAW_CURRENT, current))
    )


def normalize(
    postings: DataFrame,
    departments: Sequence[str] = MAIN_DEPARTMENTS,
    countries: Sequence[str] = MAIN_COUNTRIES,
) -> DataFrame:
    """Trim text, standardize departments and locations, and set invalid close dates to null."""
    trimmed = postings.withColumns(
        {name: blank_to_null(F.col(name)) for name in TEXT_COLUMNS}
    )
    prefixes, phrases = (
        {name: name for name in names} for names in (departments, countries)
    )
    return trimmed.withColumns(
        {
            "department": canonical_prefix(F.col("department"), prefixes),
            "location": canonical_contains(F.col("location"), phrases),
            "close_date": nullify_invalid_close_date(
                F.col("open_date"), F.col("close_date")
            ),
        }
    )


def fill_missing_labels(postings: DataFrame, *col_names: str) -> DataFrame:
    """Replace nulls in the given columns with their placeholder labels."""
    return postings.fillna({name: MISSING_LABELS[name] for name in col_names})
