"""Deduplication of record versions and change detection between table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import AtomicType

from matinee.functions.columns import quoted

CHANGE_TYPE = "_change_type"

# Change bitmaps use two bits per row, so this caps the broadcast at 64 MB. Larger inputs use a shuffle join.
BROADCAST_MARKED_ROWS = 2**28

_BLOCK_WORDS = 16
_BLOCK_ROWS = 64 * _BLOCK_WORDS
_BLOCK_KEY_COLUMNS = ["_is_new", "_file_hash", "_file_size", "_block"]


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values. Nulls rank lowest.

    Spark plans this as a window group limit before and after the shuffle. Each input partition emits one row per
    key, so a key with many versions or duplicates does not cause skew.
    """
    partition_sql = ", ".join(f"`{key}`" for key in keys)
    order_sql = ", ".join(f"`{column}` DESC NULLS LAST" for column in order_by)
    row_number_expr = f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql}) AS _place"
    return rows.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def join_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two snapshots of a table on their unique ``keys``, using null-safe equality.

    Returns the struct columns ``old`` and ``new``. One of them is null if the key exists in only one snapshot.
    """
    old_df = old.select(struct(*new.columns).alias("old"))
    new_df = new.select(struct("*").alias("new"))
    return old_df.join(
        new_df,
        F.expr(" AND ".join(f"old.`{key}` <=> new.`{key}`" for key in keys)),
        "full",
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], stored: bool = False
) -> DataFrame:
    """Compute the change feed between two snapshots, with the table's columns and a change type.

    An added key is an ``insert`` and a removed key is a ``delete``. A row that differs in any column appears
    twice, as ``update_preimage`` and ``update_postimage``.

    Set ``stored`` if both snapshots are read directly from Parquet files. If they also share the same flat schema,
    only each row's key, digest and position are shuffled, and the changed rows are then read back from the files.
    """
    if (
        stored
        and old.dtypes == new.dtypes
        and all(isinstance(field.dataType, AtomicType) for field in new.schema)
    ):
        return _diff_stored_snapshots(old, new, keys)
    return _to_change_rows(
        join_snapshots(old, new, keys).filter("old IS DISTINCT FROM new")
    )


def _to_change_rows(changed_df: DataFrame) -> DataFrame:
    """Explode differing ``old``/``new`` pairs into change rows, each with its change type."""
    images_expr = """inline(CASE
        WHEN old IS NULL THEN array(struct(new AS image, 'insert' AS kind))
        WHEN new IS NULL THEN array(struct(old AS image, 'delete' AS kind))
        ELSE array(struct(old AS image, 'update_preimage' AS kind),
                   struct(new AS image, 'update_postimage' AS kind)) END)"""
    return changed_df.selectExpr(images_expr).selectExpr(
        "image.*", f"kind AS {CHANGE_TYPE}"
    )


def _diff_stored_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    old_df = _with_position(old, is_new=False)
    new_df = _with_position(new, is_new=True)
    diff_cols = [
        *map(quoted, keys),
        *_BLOCK_KEY_COLUMNS,
        "_row",
        _digest(new).alias("_digest"),
    ]
    pairs_df = join_snapshots(old_df.select(diff_cols), new_df.select(diff_cols), keys)
    bitmaps = _build_change_bitmaps(
        _to_change_rows(pairs_df.filter("old._digest IS DISTINCT FROM new._digest"))
    )
    is_small = old.unionByName(new).count() <= BROADCAST_MARKED_ROWS
    joined_df = old_df.unionByName(new_df).join(
        bitmaps.hint("broadcast" if is_small else "shuffle_hash"), _BLOCK_KEY_COLUMNS
    )
    change_type_expr = f"""CASE WHEN {_is_bit_set("_updated")} THEN if(_is_new, 'update_postimage', 'update_preimage')
        ELSE if(_is_new, 'insert', 'delete') END AS {CHANGE_TYPE}"""
    return joined_df.filter(_is_bit_set("_changed")).selectExpr(
        *map(quoted, new.columns), change_type_expr
    )


def _with_position(rows: DataFrame, is_new: bool) -> DataFrame:
    """Add each row's physical position: its file, its block in that file and its ``_row`` offset in that block."""
    return rows.selectExpr(
        "*",
        f"{is_new} AS _is_new",
        "xxhash64(_metadata.file_path) AS _file_hash",
        "_metadata.file_size AS _file_size",
        f"_metadata.row_index DIV {_BLOCK_ROWS} AS _block",
        f"int(_metadata.row_index % {_BLOCK_ROWS}) AS _row",
    )


def _digest(rows: DataFrame) -> Column:
    """Return a row's SHA-256, truncated to 128 bits. Strings are length-prefixed to keep the encoding unambiguous."""
    # Hash timestamps as epoch micros because local time is ambiguous when DST ends. Adding zero normalizes -0.0 to 0.0.
    encodings = {
        "timestamp": "unix_micros({0})",
        "double": "{0} + 0",
        "float": "{0} + 0",
    }
    encodings |= dict.fromkeys(
        ("string", "binary"), "concat(octet_length({0}), ':', string({0}))"
    )
    value_exprs = [
        encodings.get(field.dataType.typeName(), "{0}").format(quoted(field.name))
        for field in rows.schema
    ]
    concat_args = ", ".join(f"ifnull(string({expr}), '')" for expr in value_exprs)
    return F.expr(f"unhex(left(sha2(concat_ws(',', {concat_args}), 256), 32))")


def _build_change_bitmaps(positions: DataFrame) -> DataFrame:
    """Build the ``_changed`` and ``_updated`` bitmaps, with one bit per row, for each block that has changes."""

    def build_bitmap(condition: str) -> Column:
        bit_mask = "shiftleft(1L, _row % 64)"
        words = (
            f"bit_or(if(_row DIV 64 = {word} AND {condition}, {bit_mask}, 0))"
            for word in range(_BLOCK_WORDS)
        )
        return F.expr(f"array({', '.join(words)})")

    # Each task holds few rows per block, so shuffling positions is cheaper than shuffling partially aggregated bitmaps.
    blocks = positions.selectExpr(
        *_BLOCK_KEY_COLUMNS, "_row", f"{CHANGE_TYPE} LIKE 'update%' AS _is_update"
    ).repartition(*_BLOCK_KEY_COLUMNS)
    return blocks.groupBy(_BLOCK_KEY_COLUMNS).agg(
        build_bitmap("true").alias("_changed"),
        build_bitmap("_is_update").alias("_updated"),
    )


def _is_bit_set(bitmap_col: str) -> str:
    return f"getbit({bitmap_col}[int(_row DIV 64)], _row % 64) = 1"
