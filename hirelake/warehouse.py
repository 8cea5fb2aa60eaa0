"""Manage a layered warehouse: versioned tables under one root and their catalog entries."""

import hashlib
import logging
import re
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.cleaning import union_sources, tag_sources
from hirelake.operators.frames import conform_to_schema
from hirelake.plans.catalog import build_view_statements
from hirelake.plans.silver import clean_postings
from hirelake.plans.views import VIEW_LAYERS
from hirelake.schema import POSTING_SCHEMA, RAW_CURRENT, RAW_HISTORY, require_schema
from hirelake.storage import files
from hirelake.storage.scratch import create_scratch_folder
from hirelake.storage.versions import (
    ExpiryResult,
    Snapshot,
    VersionedStore,
    VersionedSet,
    VersionedTable,
)

log = logging.getLogger(__name__)

MAIN_LAYERS = ("bronze", "silver", "gold")
TABLE_LAYERS = ("bronze", "audit", "marts", "stored", "live", "sandbox", "models")
BRONZE_TABLES = (RAW_HISTORY, RAW_CURRENT)
RELATION_LAYERS = dict.fromkeys(BRONZE_TABLES, "bronze") | VIEW_LAYERS
RETAINED_VERSIONS = 3

_SET_SUFFIX = ".set"


class Warehouse:
    """A collection of versioned tables stored under ``root``.

    Tables and views are registered in the catalog as ``<layer>.<name>``, such as
    ``bronze.raw_history`` and ``gold.roles_overview``. ``prefix`` is prepended to the layer name
    so that several warehouses can share a catalog. Each load expires all but the latest
    ``kept_versions`` versions of its bronze table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        kept_versions: int = RETAINED_VERSIONS,
    ):
        if prefix and not _is_plain_name(prefix):
            raise ValueError(
                f"a prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        if kept_versions < 1:
            raise ValueError("at least the newest version must be kept")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self.kept_versions = kept_versions
        self._is_set_up = False

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, uniquely prefixed warehouse whose files last until the application ends."""
        return cls(
            spark, create_scratch_folder(spark), prefix=f"tmp_{uuid4().hex[:12]}_"
        )

    def path(self, layer: str, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> VersionedTable:
        """Return a versioned table in any layer, such as ``audit`` or ``sandbox``."""
        return VersionedTable(self.spark, self.path(layer, name))

    def table_set(self, layer: str, name: str) -> VersionedSet:
        """Return a set of tables, or parts of one table, that are committed together."""
        return VersionedSet(self.spark, self.path(layer, name + _SET_SUFFIX))

    def stored(self) -> dict[tuple[str, str], VersionedStore]:
        """Return all tables and table sets with a committed version, keyed by layer and name."""
        stores = {}
        for layer in TABLE_LAYERS:
            for entry in sorted(
                files.list_entry_names(self.spark, f"{self.root}/{layer}")
            ):
                name = entry.removesuffix(_SET_SUFFIX)
                stores[layer, name] = (self.table if name == entry else self.table_set)(
                    layer, name
                )
        return {key: store for key, store in stores.items() if store.versions()}

    def set_up(self) -> None:
        """Create any missing layers and bronze tables, and register the tables in the catalog.

        Each step is idempotent, so this also completes an interrupted setup.
        """
        if self._is_set_up:
            return
        for layer in MAIN_LAYERS:
            self._create_layer(layer)
        for name in BRONZE_TABLES:
            table = self.table("bronze", name)
            if not table.versions():
                table.commit(table.stage_empty(POSTING_SCHEMA))
            snapshot = table.snapshot()
            require_schema(name, snapshot.schema, POSTING_SCHEMA)
            self._register("bronze", name, snapshot)
        self._is_set_up = True

    def register_tables(self) -> None:
        """Register the latest version of every stored table in the catalog."""
        for (layer, name), store in self.stored().items():
            is_set = isinstance(store, VersionedSet)
            members = store.members() if is_set else {name: store.snapshot()}
            for member, snapshot in members.items():
                if _is_plain_name(member) and snapshot.schema.fields:
                    self._register(layer, member, snapshot)

    def publish_views(self, as_of: date | None = None) -> None:
        """Create or update the nine catalog views, which reflect later loads in every session.

        Without ``as_of``, the views use the current date at query time.
        """
        for name, query in build_view_statements(self.sql_name, as_of).items():
            self._define_view(self.sql_name(name), query)

    def adopt_bronze(self, name: str, location: str) -> None:
        """Commit existing Parquet files as a new bronze table version without copying them."""
        require_schema(name, self.spark.read.parquet(location).schema, POSTING_SCHEMA)
        self.commit_bronze(name, files.qualify_path(self.spark, location))

    def replace_bronze(self, name: str, postings_df: DataFrame) -> int:
        """Atomically overwrite a bronze table and return the number of rows loaded."""
        snapshot = self.table("bronze", name).stage(
            conform_to_schema(postings_df, POSTING_SCHEMA)
        )
        row_count = snapshot.read().count()
        self.commit_bronze(name, snapshot.location)
        log.info("loaded %d rows into %s", row_count, self.sql_name(name))
        return row_count

    def restore_bronze(self, name: str, version: int) -> None:
        """Roll back by committing an earlier version's files as a new version, if readable."""
        snapshot = self.table("bronze", name).snapshot(version)
        row_count = snapshot.read().count()
        self.commit_bronze(name, snapshot.location)
        log.info(
            "restored %d rows of %s from version %d",
            row_count,
            self.sql_name(name),
            version,
        )

    def commit_bronze(self, name: str, location: str) -> None:
        """Commit written files to a bronze table, update the catalog and expire old versions."""
        snapshot = Snapshot(self.spark, location, POSTING_SCHEMA)
        self.table("bronze", name).commit(snapshot)
        if self.spark.catalog.tableExists(self.sql_name(name)):
            self._register("bronze", name, snapshot)
        self.expire_bronze(name, self.kept_versions)

    def expire_bronze(self, name: str, keep: int) -> ExpiryResult:
        """Expire all but the latest ``keep`` versions of a bronze table."""
        expiry = self.table("bronze", name).expire(keep)
        log.info(
            "%s keeps versions %s; %s expired",
            name,
            expiry.kept,
            expiry.expired or "none",
        )
        for folder in expiry.removable:
            log.info("no longer needed: %s", folder)
        return expiry

    def bronze(self, name: str, version: int | None = None) -> DataFrame:
        """Read a bronze table at the given version, defaulting to the latest."""
        return self.table("bronze", name).read(version)

    def raw(self) -> DataFrame:
        """Return the union of the latest versions of both bronze tables."""
        return union_sources(*map(self.bronze, BRONZE_TABLES))

    def tagged(self) -> DataFrame:
        """Return the same rows as ``raw`` with an added ``source_table`` column."""
        return tag_sources(*map(self.bronze, BRONZE_TABLES))

    def clean(self) -> DataFrame:
        """Return the cleaned postings from the latest versions of the bronze tables."""
        return clean_postings(self.raw())

    def sql_name(self, relation: str) -> str:
        """Return the schema-qualified name of a bronze table or a view."""
        return f"{self.prefix}{RELATION_LAYERS[relation]}.{relation}"

    def read(self, relation: str) -> DataFrame:
        """Read a bronze table or a view through the catalog."""
        return self.spark.table(self.sql_name(relation))

    def _create_layer(self, layer: str) -> None:
        if not self.spark.catalog.databaseExists(f"{self.prefix}{layer}"):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{layer} LOCATION :folder",
                {"folder": f"{self.root}/{layer}"},
            )

    def _register(self, layer: str, name: str, snapshot: Snapshot) -> None:
        """Register a snapshot in the catalog as a view over an external table.

        A session caches the file listing of a table it has read, but resolves a view on every
        query. Each location therefore gets its own backing table, and the view is repointed to it.
        """
        catalog = self.spark.catalog
        view = f"{self.prefix}{layer}.{name}"
        table = f"{view}__{hashlib.sha256(snapshot.location.encode()).hexdigest()[:12]}"
        previous_table = self._table_behind(view) if catalog.tableExists(view) else None
        if previous_table == table:
            return
        self._create_layer(layer)
        schema_ddl = snapshot.schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet LOCATION :folder",
            {"folder": snapshot.location},
        )
        self._define_view(view, f"SELECT * FROM {table}")
        if previous_table:
            self.spark.sql(f"DROP TABLE IF EXISTS {previous_table}")

    def _table_behind(self, view: str) -> str | None:
        (view_ddl,) = self.spark.sql(f"SHOW CREATE TABLE {view}").collect()[0]
        match = re.search(rf"{re.escape(view)}__[0-9a-f]{{12}}", view_ddl)
        return match and match[0]

    def _define_view(self, name: str, query: str) -> None:
        """Create or alter a view. Replacing it instead would briefly drop it from the catalog."""
        command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {name} AS {query}")


def _is_plain_name(name: str) -> bool:
    return re.fullmatch(r"\w+", name, re.ASCII) is not None
