"""Library settings. Each is a Spark configuration key and can be set with ``--conf key=value``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession


def get_landing_root(spark: SparkSession) -> str:
    """Return the landing zone root, which has one subfolder of JSON Lines files per feed."""
    return (
        spark.conf.get("spark.matinee.landingRoot", None)
        or f"{_get_default_root(spark)}/landing"
    )


def get_landing_compression(spark: SparkSession) -> str:
    """Return the compression codec for writing landing files, or ``none``. Reads are not affected by this setting."""
    return spark.conf.get("spark.matinee.landingCompression", "gzip")


def get_table_root(spark: SparkSession) -> str:
    """Return the root folder of the published tables."""
    return (
        spark.conf.get("spark.matinee.tableRoot", None)
        or f"{_get_default_root(spark)}/tables"
    )


def get_table_compression(spark: SparkSession) -> str:
    """Return the Parquet codec for published tables. All versions are retained, so the default favours small files."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def database(spark: SparkSession) -> str | None:
    """Return the catalog database in which each refresh updates the core tables, if configured."""
    return spark.conf.get("spark.matinee.database", None)


def get_domain(spark: SparkSession) -> str:
    """Return the domain tag stored with every table for discovery and governance."""
    return spark.conf.get("spark.matinee.domain", "cinema_ticketing")


def get_cutoff_date(spark: SparkSession) -> date:
    """Return the first day of the current period. Models train on earlier dates; changes are reported from this date."""
    return date.fromisoformat(spark.conf.get("spark.matinee.cutoffDate", "2025-02-01"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of a feed's landing files per micro-batch. A failure loses at most one batch of work."""
    return int(spark.conf.get("spark.matinee.batchBytes", str(2**40)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is treated as hot and spread across several tasks."""
    return int(spark.conf.get("spark.matinee.hotKeyRows", "10000"))


def _get_default_root(spark: SparkSession) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/matinee"
