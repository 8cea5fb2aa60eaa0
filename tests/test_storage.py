"""Tests for versioned tables, keyed tables and scratch storage."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from hirelake.storage.revisions import KeyedTable
from hirelake.storage.scratch import materialize
from hirelake.storage.versions import ExpiryResult, Snapshot, VersionedTable
from tests.comparing import assert_rows
from tests.made_up import make_dataframe

KEY_VALUE_SCHEMA = "key int, value int"


def test_earlier_versions_stay_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_dataframe(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    table.replace(make_dataframe(spark, [], KEY_VALUE_SCHEMA))
    assert table.versions() == [1, 2]
    assert_rows(table.read(1), [(1, 1)])
    assert_rows(table.read(), [])


def test_failed_and_uncommitted_writes_are_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    table.stage(spark.range(5))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(50).filter(
                F.assert_true(F.col("id") < 49, "disk on fire").isNull()
            )
        )
    assert_rows(table.read(), [(0,), (1,)])


def test_copied_table_reads_its_own_files(spark, tmp_path):
    VersionedTable(spark, str(tmp_path / "original")).replace(spark.range(2))
    shutil.copytree(tmp_path / "original", tmp_path / "copy, 2")
    copied_df = VersionedTable(spark, str(tmp_path / "copy, 2")).read()
    assert_rows(copied_df, [(0,), (1,)])
    assert not any("original" in file for file in copied_df.inputFiles())


def test_old_and_uncommitted_folders_are_listed_as_unused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for size in range(3):
        table.replace(spark.range(size))
    uncommitted = table.stage(spark.range(1))
    assert table.unused_folders(keep=2) == sorted(
        [table.snapshot(1).location, uncommitted.location]
    )


def test_expiry_removes_only_folders_written_by_current_process(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    previous_run_path = f"{table.path}/data/earlier"
    spark.range(1).write.parquet(previous_run_path)
    table.commit(Snapshot(spark, previous_run_path, spark.range(1).schema))
    for size in (2, 3):
        table.replace(spark.range(size))
    assert table.expire(keep=1) == ExpiryResult(
        kept=[3], expired=[1, 2], removable=[previous_run_path]
    )
    assert table.expire(keep=1) == ExpiryResult(kept=[3], expired=[], removable=[])
    assert table.unused_folders(keep=1) == [previous_run_path]
    assert (table.read().count(), table.next_version()) == (3, 4)


def test_committing_existing_version_raises(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(table.stage(spark.range(2)), version=1)
    assert table.versions() == [1]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_keyed_table_upserts_match_in_memory_model(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    rng = random.Random(2)
    keys, expected = [None, 0, 1, 2, 3], []
    for revision in (0, 1, 2, 5, 9, 10, 11):
        rows = [(key, revision) for key in rng.choices(keys, k=3)]
        affected_keys = {key for key, _ in rows} | {rng.choice(keys)}
        table.upsert(
            revision,
            make_dataframe(spark, rows, KEY_VALUE_SCHEMA),
            make_dataframe(spark, list(zip(affected_keys)), "key int"),
        )
        expected = [row for row in expected if row[0] not in affected_keys] + rows
        assert_rows(table.read(), expected)
    assert table.last_revision() == 11


def test_upsert_with_existing_revision_is_noop(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(1, make_dataframe(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    table.upsert(1, make_dataframe(spark, [(1, 2)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [(1, 1)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)
