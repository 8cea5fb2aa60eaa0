"""Model postings as a fact table with department, location and month dimensions for BI tools."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import days_to_fill, month_start
from hirelake.operators.cleaning import fill_missing_labels
from hirelake.operators.fill import fill_open_dates
from hirelake.operators.frames import union_all
from hirelake.operators.joins import lookup_join
from hirelake.storage.scratch import materialize
from hirelake.storage.versions import VersionedSet
from hirelake.warehouse import Warehouse

FACT_TABLE = "fact_postings"
FACT_COLUMNS = ("job_id", "title", "company_name", "days_to_fill")

# Maps each dimension table to its (key column, value column).
DIMENSIONS = {
    "dim_department": ("department_key", "department"),
    "dim_location": ("location_key", "location"),
    "dim_month": ("month_key", "month_start"),
}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key does not match exactly one dimension row."""


def build_star_schema(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Stage the fact and dimension tables, and commit them if referential integrity holds.

    Surrogate keys are derived from the dimension value alone, so they need no join or global
    sequence and are stable across runs.
    """
    postings = fill_open_dates(warehouse.clean(), as_of)
    postings = fill_missing_labels(postings, "department", "location").withColumns(
        {"days_to_fill": days_to_fill(), "month_start": month_start("open_date_filled")}
    )
    value_columns = [column for _, column in DIMENSIONS.values()]
    keyed_df = materialize(postings.select(*FACT_COLUMNS, *value_columns)).withColumns(
        _keys()
    )

    tables = {
        name: keyed_df.select(*columns).distinct()
        for name, columns in DIMENSIONS.items()
    }
    tables[FACT_TABLE] = keyed_df.drop(*value_columns)
    table_set = _star_table_set(warehouse)
    staged = {name: table_set.stage(df) for name, df in tables.items()}
    check_referential_integrity(
        {name: snapshot.read() for name, snapshot in staged.items()}
    )
    table_set.commit(staged)


def check_referential_integrity(tables: dict[str, DataFrame]) -> None:
    """Raise ``ReferentialIntegrityError`` on an orphaned foreign key or duplicate dimension key."""

    def select_keys(dimension: str, table: str) -> DataFrame:
        return tables[table].select(
            F.lit(dimension).alias("dimension"),
            F.col(DIMENSIONS[dimension][0]).alias("key"),
            F.lit(table == dimension).alias("defines"),
        )

    violation = (
        union_all(
            select_keys(name, table)
            for name in DIMENSIONS
            for table in (name, FACT_TABLE)
        )
        .groupBy("dimension", "key")
        .agg(F.count_if("defines").alias("rows"))
        .filter(F.col("rows") != 1)
        .first()
    )
    if violation:
        raise ReferentialIntegrityError(
            f"{violation.dimension} has {violation.rows} rows for key {violation.key}"
        )


def read_star(warehouse: Warehouse) -> DataFrame:
    """Return the stored fact table joined to its dimensions."""
    tables = _star_table_set(warehouse).members()
    facts = tables[FACT_TABLE].read()
    for name, (join_key, _) in DIMENSIONS.items():
        facts = lookup_join(facts, tables[name].read(), [join_key])
    return facts.select(
        *FACT_COLUMNS, *(name for columns in DIMENSIONS.values() for name in columns)
    )


def _star_table_set(warehouse: Warehouse) -> VersionedSet:
    return warehouse.table_set("marts", "star")


def _keys() -> dict[str, Column]:
    return {
        "department_key": F.xxhash64("department"),
        "location_key": F.xxhash64("location"),
        "month_key": F.year("month_start").cast("bigint") * 100
        + F.month("month_start"),
    }
