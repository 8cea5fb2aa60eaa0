"""Access to a dataset: a directory of input tables, each stored as ``<name>.parquet``.

Each package's ``queries`` module exposes functions that take ``(spark, data_dir)`` and read such a
directory. A warehouse root is also a valid dataset: its bronze layer supplies the two raw tables,
fetched responses are saved in it, and any other table can be stored alongside them.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake import schema
from hirelake.operators.cleaning import union_sources, normalize, tag_sources
from hirelake.plans.master import build_job_master_records
from hirelake.plans.silver import clean_postings
from hirelake.storage import files
from hirelake.warehouse import BRONZE_TABLES, Warehouse

# Default report dates for a dataset: the date of its bronze snapshot, and the cutoff date by which
# all subsequent deliveries and responses had arrived.
SNAPSHOT_DATE = date(2024, 6, 15)
DELIVERY_CUTOFF_DATE = date(2024, 7, 15)


@dataclass(frozen=True)
class Dataset:
    """Lazy access to a dataset's tables and the base DataFrames used by most queries."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return a table's storage path, preferring its bronze snapshot if one exists."""
        bronze_table = Warehouse(self.spark, self.folder).table("bronze", table_name)
        if bronze_table.versions():
            return bronze_table.snapshot().location
        return f"{self.folder}/{table_name}.parquet"

    def history(self) -> DataFrame:
        """Read the bronze history table."""
        return self._read(schema.RAW_HISTORY, schema.POSTING_SCHEMA)

    def current(self) -> DataFrame:
        """Read the bronze table of currently listed jobs."""
        return self._read(schema.RAW_CURRENT, schema.POSTING_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read the table of delivered CSV files."""
        return self._on_all_cores(
            self._read(schema.DELIVERIES_TABLE, schema.DELIVERY_SCHEMA)
        )

    def responses(self) -> DataFrame:
        """Read the saved job board responses."""
        return self._on_all_cores(
            self._read(schema.RESPONSES_TABLE, schema.RESPONSE_SCHEMA)
        )

    def boards(self) -> DataFrame:
        """Read the job board reference table."""
        return self._read("boards", schema.BOARD_SCHEMA)

    def label_rules(self) -> DataFrame:
        """Read the user-defined rules for normalizing department and location names."""
        return self._read("label_rules", schema.LABEL_RULE_SCHEMA)

    def glossary(self) -> DataFrame | None:
        """Read the user-defined occupation glossary, or return None if it does not exist."""
        table_exists = files.exists(self.spark, self.path("occupation_glossary"))
        return (
            self._read("occupation_glossary", schema.GLOSSARY_SCHEMA)
            if table_exists
            else None
        )

    def raw(self) -> DataFrame:
        """Return the union of both bronze tables."""
        return union_sources(self.history(), self.current())

    def tagged(self) -> DataFrame:
        """Return the union of both bronze tables with a ``source_table`` column."""
        return tag_sources(self.history(), self.current())

    def normalized(self) -> DataFrame:
        """Return normalized postings without deduplication, saving a shuffle if it isn't needed."""
        return normalize(self.raw())

    def clean(self) -> DataFrame:
        """Return the cleaned postings."""
        return clean_postings(self.history(), self.current())

    def jobs(self) -> DataFrame:
        """Return one master record per job."""
        return build_job_master_records(self.clean())

    def warehouse(self) -> Warehouse:
        """Create a temporary warehouse from the dataset's bronze tables without modifying them."""
        warehouse = Warehouse.temporary(self.spark)
        for table_name in BRONZE_TABLES:
            warehouse.adopt_bronze(table_name, self.path(table_name))
        return warehouse

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.path(table_name))

    def _on_all_cores(self, df: DataFrame) -> DataFrame:
        """Repartition data that compresses into too few splits. Large tables are unchanged."""
        parallelism = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() * 2 >= parallelism:
            return df
        return df.repartition(parallelism)
