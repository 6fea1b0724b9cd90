"""Shared helpers for document tables, which have ``doc_id``, ``text`` and any number of other columns.

Both ``doc_id`` and ``text`` are nullable and may contain duplicates. Other columns may have any name: operators isolate
them from their intermediate columns, and an output column overwrites an input column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

# Word separators, as literal characters and as ranges for use in a regex character class.
ASCII_WHITESPACE = " \t\n\v\f\r"
ASCII_WHITESPACE_RANGES = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key() -> Column:
    """Build a join key that identifies a row even if its ``doc_id`` is null or shared with a different text."""
    return struct(
        "doc_id", when(isnotnull("text"), xxhash64("text")).alias("text_hash")
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its ``row_key`` to avoid column name collisions in joins."""
    return documents.select(struct("*").alias("document"), row_key().alias("row_key"))


def unpack_documents(packed_df: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns nested by ``pack_documents``. ``outputs`` replace same-named columns or are appended."""
    names = packed_df.schema["document"].dataType.names
    document_columns = [
        outputs.pop(name.lower(), col("document")[name]).alias(name) for name in names
    ]
    return packed_df.select(
        *document_columns, *(column.alias(name) for name, column in outputs.items())
    )
