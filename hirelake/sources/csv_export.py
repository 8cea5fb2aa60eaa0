"""Lossless CSV export of postings for BI tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hirelake.functions.csv_text import QUOTE_OPTIONS
from hirelake.schema import POSTING_SCHEMA, POSTING_COLUMNS

_YEAR_COLUMN = "open_year"
EXPORT_SCHEMA = StructType([*POSTING_SCHEMA, StructField(_YEAR_COLUMN, IntegerType())])

# Preserve whitespace, which is part of the field per RFC 4180.
CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_by_year(postings: DataFrame, export_dir: str) -> None:
    """Write postings to a new directory as CSV, partitioned by opening year.

    Rows are not repartitioned by year first, since that would send a large year to a single task.
    """
    postings_with_year = postings.select(
        *POSTING_COLUMNS, F.year("open_date").alias(_YEAR_COLUMN)
    )
    postings_with_year.write.options(**CSV_OPTIONS).partitionBy(_YEAR_COLUMN).csv(
        export_dir
    )


def read_by_year(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported postings with the export schema, including the year partition column."""
    reader = spark.read.schema(EXPORT_SCHEMA).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(export_dir)
