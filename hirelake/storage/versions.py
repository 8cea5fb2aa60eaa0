"""Versioned tables that are replaced atomically, so readers never see a partial load.

Overwriting a Parquet folder deletes its contents first, so a failed load loses the table. Instead,
each write goes to a new folder and becomes visible once a small numbered commit file references
it. Earlier versions remain readable until they expire.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.storage import files

_DATA_DIR = "data"
_COMMITS_DIR = "commits"
_EXPIRED_DIR = "expired"


class UnknownVersionError(FileNotFoundError):
    """Raised when a version was never committed or has expired."""


@dataclass(frozen=True)
class Snapshot:
    """A fully written Parquet folder and its schema."""

    spark: SparkSession
    location: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the snapshot as a DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.location)


@dataclass(frozen=True)
class ExpiryResult:
    """The retained and expired versions, and the unreferenced folders that were not deleted."""

    kept: list[int]
    expired: list[int]
    removable: list[str]


class VersionedStore(ABC):
    """Base class for numbered versions stored under one path. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)

    @abstractmethod
    def snapshots(self, version: int) -> list[Snapshot]:
        """Return the snapshots that make up a version."""

    def versions(self) -> list[int]:
        """List the readable version numbers, oldest first."""
        names = files.list_entry_names(self.spark, f"{self.path}/{_COMMITS_DIR}")
        return sorted(int(name) for name in names if name.isdigit())

    def next_version(self) -> int:
        """Return the next version number, starting at 1."""
        return max(self.versions(), default=0) + 1

    def new_location(self) -> str:
        """Allocate a unique data folder path for a future version."""
        return files.allocate_owned_folder(f"{self.path}/{_DATA_DIR}")

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Snapshot:
        """Write an uncommitted snapshot, so it can be validated before readers see it."""
        location = self.new_location()
        df.write.partitionBy(*partition_by).parquet(location)
        return Snapshot(self.spark, location, df.schema)

    def expire(self, keep: int) -> ExpiryResult:
        """Expire all but the latest ``keep`` versions.

        Their folders are deleted if this process wrote them and no retained version references
        them. Folders from earlier runs are only reported, since another application may still be
        reading them.
        """
        versions = self.versions()
        retained = _latest_versions(versions, keep)
        expired = versions[:-keep]
        unreferenced = (
            sorted(self._folders(expired) - self._folders(retained)) if expired else []
        )
        for version in expired:
            commit_path, expired_path = (
                f"{self.path}/{folder}/{version}"
                for folder in (_COMMITS_DIR, _EXPIRED_DIR)
            )
            files.rename(self.spark, commit_path, expired_path)
        removable = [
            folder
            for folder in unreferenced
            if not files.remove_owned_folder(self.spark, folder)
        ]
        return ExpiryResult(retained, expired, removable)

    def unused_folders(self, keep: int) -> list[str]:
        """List the data folders not referenced by the latest ``keep`` versions.

        This includes orphaned folders from failed runs, and the folder of any write in progress.
        """
        names = files.list_entry_names(self.spark, f"{self.path}/{_DATA_DIR}")
        referenced = self._folders(_latest_versions(self.versions(), keep))
        return sorted(
            {f"{self.path}/{_DATA_DIR}/{name}" for name in names} - referenced
        )

    def _folders(self, versions: Sequence[int]) -> set[str]:
        prefix = f"{self.path}/{_DATA_DIR}/"
        locations = (
            snapshot.location
            for version in versions
            for snapshot in self.snapshots(version)
        )
        relative_paths = (
            location[len(prefix) :]
            for location in locations
            if location.startswith(prefix)
        )
        return {
            prefix + relative_path.split("/")[0] for relative_path in relative_paths
        }

    def _read_commit(self, version: int | None) -> dict:
        versions = self.versions()
        version = max(versions, default=1) if version is None else version
        if version not in versions:
            raise UnknownVersionError(
                f"{self.path} has no version {version}; it has {versions}"
            )
        return json.loads(
            files.read_text(self.spark, f"{self.path}/{_COMMITS_DIR}/{version}")
        )

    def _write_commit(self, commit: dict, version: int | None) -> int:
        version = self.next_version() if version is None else version
        files.write_text_atomic(
            self.spark, f"{self.path}/{_COMMITS_DIR}/{version}", json.dumps(commit)
        )
        return version

    def _entry(self, snapshot: Snapshot) -> dict:
        """Build a commit entry. Paths inside the table are relative, so a copy is self-contained."""
        location = snapshot.location.removeprefix(f"{self.path}/")
        return {"location": location, "schema": snapshot.schema.jsonValue()}

    def _snapshot(self, entry: dict) -> Snapshot:
        location = entry["location"]
        if location.startswith(f"{_DATA_DIR}/"):
            location = f"{self.path}/{location}"
        return Snapshot(self.spark, location, StructType.fromJson(entry["schema"]))


class VersionedTable(VersionedStore):
    """A table with one snapshot per version."""

    def snapshots(self, version: int) -> list[Snapshot]:
        return [self.snapshot(version)]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for the given version, defaulting to the latest."""
        return self._snapshot(self._read_commit(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        return self.snapshot(version).read()

    def stage_empty(self, schema: StructType) -> Snapshot:
        """Stage an empty snapshot with the given schema."""
        location = self.new_location()
        files.create_folder(self.spark, location)
        return Snapshot(self.spark, location, schema)

    def commit(self, snapshot: Snapshot, version: int | None = None) -> int:
        """Commit a snapshot, by default as the next version, and return the version number."""
        return self._write_commit(self._entry(snapshot), version)

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version and read it back from storage."""
        snapshot = self.stage(df)
        self.commit(snapshot)
        return snapshot.read()


class VersionedSet(VersionedStore):
    """Named snapshots that are committed atomically: related tables, or parts of one table."""

    def snapshots(self, version: int) -> list[Snapshot]:
        return list(self.members(version).values())

    def members(self, version: int | None = None) -> dict[str, Snapshot]:
        """Return the snapshots by name for the given version, defaulting to the latest."""
        return {
            name: self._snapshot(entry)
            for name, entry in self._read_commit(version).items()
        }

    def commit(self, members: Mapping[str, Snapshot]) -> int:
        """Commit exactly these snapshots as the next version and return the version number."""
        return self._write_commit(
            {name: self._entry(snapshot) for name, snapshot in members.items()}, None
        )


def _latest_versions(versions: list[int], keep: int) -> list[int]:
    if keep < 1:
        raise ValueError("at least the newest version must be kept")
    return versions[-keep:]
