"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage, outlives executors and tells the optimizer its true size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from matinee.session import is_local
from matinee.sources.files import resolve_hadoop_path, generate_unique_name


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory, which may be unset only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/{label}-{generate_unique_name()}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back. The table is deleted when the application exits."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    rows.write.parquet(folder)
    fs, path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, label: str, codec: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the table back with ``spark`` and delete it when the context exits."""
    folder = create_scratch_folder(spark, label)
    rows.write.parquet(folder, compression=codec)
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the scratch directory for local mode. Python deletes it when the process exits."""
    return tempfile.TemporaryDirectory(prefix="matinee-", ignore_cleanup_errors=True)
