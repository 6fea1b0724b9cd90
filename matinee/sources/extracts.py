"""Feed extracts: all delivered records of a feed, stored as the Parquet table ``raw_<feed>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee import settings
from matinee.sources.feeds import FEEDS, Feed

LINE_SCHEMA = "file_name string, line_no bigint, feed string, delivery_date date, line_text string"


def read_extract(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all delivered records of a feed."""
    return spark.read.schema(feed.schema).parquet(f"{data_dir}/raw_{feed.name}.parquet")


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the extract of every feed, keyed by feed name."""
    return {feed.name: read_extract(spark, data_dir, feed) for feed in FEEDS}


def stream_extract(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's extract as a stream, processing any backlog in micro-batches of the configured size."""
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or a folder.
    # A glob can silently match nothing, so call the batch reader first to fail fast on a missing table.
    schema = read_extract(spark, data_dir, feed).schema
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", settings.get_batch_bytes(spark)
    )
    return reader.parquet(f"{data_dir}/{{raw_{feed.name}.parquet}}")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of unparsed landing files, with one row per line."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/landing_lines.parquet")
