"""Tests for warehouse tables: version publishing, incremental writes and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from matinee.sources import scratch
from matinee.sources.warehouse import TableVersion, Warehouse
from tests.comparing import collect_by_key

SCHEMA = "key string, day date, n bigint"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
FRIDAY = date(2025, 1, 10)


def read_table_by_key(warehouse: Warehouse) -> dict:
    return collect_by_key(warehouse.read("t"), "key", "day", "n")


def list_partition_files(warehouse: Warehouse, day: date) -> list[str]:
    return [path for path in warehouse.read("t").inputFiles() if str(day) in path]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(3))
    warehouse.replace("t", original_df.filter("id > 1"))
    assert (original_df.count(), warehouse.read("t").count()) == (3, 1)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    Warehouse(snappy_session, warehouse.root).append("t", snappy_session.range(2))
    appended_df = warehouse.append("t", spark.range(3))
    assert {path.split(".")[-2] for path in appended_df.inputFiles()} == {"zstd"}
    assert {path.split(".")[-2] for path in warehouse.read("t").inputFiles()} == {
        "snappy",
        "zstd",
    }
    assert warehouse.read("t").count() == 5


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        warehouse.replace(
            "t",
            spark.range(80).selectExpr(
                "if(id < 79, id, raise_error('made-up failure')) AS id"
            ),
        )
    assert Warehouse(spark, warehouse.root).read("t").count() == 3


def test_second_concurrent_writer_fails_to_publish(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    staged_version = warehouse.stage("t", spark.range(1))
    conflicting_version = concurrent_writer.stage("t", spark.range(2))
    warehouse.publish(staged_version)
    with pytest.raises(FileExistsError):
        concurrent_writer.publish(conflicting_version)
    assert concurrent_writer.read("t").count() == 1


def test_new_reader_resolves_latest_version_for_any_version_count(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.read("t")
    for version_number in range(1, 20):
        warehouse.publish(
            TableVersion("t", version_number, spark.range(0).schema.jsonValue(), [])
        )
        assert Warehouse(spark, warehouse.root).current_number("t") == version_number


def test_unused_folders_are_listed_but_not_deleted(spark, warehouse):
    for row_count in (1, 2, 3):
        warehouse.replace("t", spark.range(row_count))
    warehouse.append("t", spark.range(4))
    assert [
        spark.read.parquet(folder).count()
        for folder in warehouse.unused_folders("t", keep_versions=1)
    ] == [1, 2]


def test_scratch_table_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.materialized(spark, spark.range(3), "probe") as materialized_df:
        [folder] = Path(spark.conf.get("spark.checkpoint.dir")).glob("probe-*")
        assert materialized_df.count() == 3
    assert not folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark, "probe")
