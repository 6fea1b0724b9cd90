"""Bronze storage for landing lines, with lossless schema evolution for new fields and changed types.

Declared fields are stored as typed columns. All other values are stored as strings in one map, and the table exposes
each undeclared field as a column of the narrowest type that fits its values so far. Type widening only changes the cast
applied on read: no files are rewritten, and the values do not depend on how the lines were batched.

Lines that are malformed or fail a rule are quarantined verbatim by the same job, so they remain available after their
source files are deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    expr,
    inline,
    isnull,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from matinee.functions.columns import quoted, sql_string_literal
from matinee.operators.frames import create_small_df, summarize, union_all
from matinee.plans.tables import Table
from matinee.sources import json_lines
from matinee.sources.feeds import Feed
from matinee.sources.landing import parse_valid_records, parse_lines
from matinee.sources.warehouse import (
    LOAD_COLUMN,
    QUARANTINE_COLUMN,
    TableVersion,
    Warehouse,
)

# A feed that uses data as field names would grow the schema without bound. Fields beyond this limit get no column;
# their values are still stored in the map and can be read with ``read_undeclared_values``.
MAX_ADDED_COLUMNS = 256

_LINEAGE_COLUMNS = ("_source_file", "_ingested_at")
_METADATA_SCHEMA = """
    _source_file string, _ingested_at timestamp_ltz, _added map<string, string>,
    _added_types array<struct<field_name string, value_type string>>,
    _line struct<line_text string, _landed_at timestamp_ltz, reason string>"""
# Metadata columns that the catalog, the change feed and its replicas add to a table's own columns.
_RESERVED_COLUMNS = (
    LOAD_COLUMN,
    QUARANTINE_COLUMN,
    "_change_type",
    "_commit_version",
    "_refresh_no",
    "_added_in",
    "_changed_in",
)


class AddedColumn(NamedTuple):
    """An undeclared field, the data type it is cast to on read and the name of the column that exposes it."""

    field_name: str
    kind: str
    column: str


def stored_schema(feed: Feed) -> StructType:
    """Return the physical schema of a bronze table's files."""
    return StructType.fromDDL(f"{feed.schema}, {_METADATA_SCHEMA}")


def reader_column_exprs(feed: Feed, added_columns: Sequence[AddedColumn]) -> list[str]:
    """Return the SQL expressions for the columns that a bronze table exposes to readers."""
    casts = [
        f"CAST(_added[{sql_string_literal(name)}] AS {dtype}) AS {quoted(column)}"
        for name, dtype, column in added_columns
    ]
    return [*feed.column_types, *casts, *_LINEAGE_COLUMNS]


def get_added_columns(version: TableVersion) -> list[AddedColumn]:
    """Return the columns added to a bronze table by schema evolution."""
    return [AddedColumn(*column) for column in version.notes["added_columns"]]


def write_lines(
    warehouse: Warehouse, table: Table, lines: DataFrame
) -> tuple[TableVersion, dict, dict]:
    """Write a batch of landing lines in one pass and return the unpublished version, line counts and rule counts.

    Each task writes the lines it reads. Repartitioning by date would put a second, larger copy of the batch on disk
    as shuffle files, and a typical delivery contains few dates anyway.
    """
    parsed_df = parse_lines(lines, table.feed).select("*", "record.*").drop("record")
    is_malformed = isnull("other_fields")
    is_invalid = is_malformed | ~table.rules.all_pass()
    reason = (
        when(is_malformed, "malformed")
        .otherwise(table.rules.failed_names())
        .alias("reason")
    )
    added_types = F.filter(
        json_lines.infer_value_types(),
        lambda x: ~x["field_name"].isin(*table.feed.column_types),
    )
    bronze_df = parsed_df.select(
        *table.feed.record_types,
        # Quarantined lines are rare, so they share a single partition directory.
        when(~is_invalid, col("delivery_date")).alias("delivery_date"),
        "_source_file",
        current_timestamp().alias("_ingested_at"),
        when(~is_invalid, col("other_fields")).alias("_added"),
        when(~is_invalid & (size("other_fields") > 0), added_types).alias(
            "_added_types"
        ),
        when(is_invalid, struct("line_text", "_landed_at", reason)).alias("_line"),
        is_invalid.alias(QUARANTINE_COLUMN),
    )
    line_counts = Observation()
    rule_counts = Observation()
    observed = bronze_df.observe(
        line_counts,
        expr("count(1) AS lines"),
        expr("count_if(_line.reason = 'malformed') AS malformed_lines"),
        expr("count(_added_types) AS lines_with_added_fields"),
        # Safe to collect: Spark's file stream source already holds the same list of files for each batch.
        expr("collect_set(_source_file) AS files"),
    )
    observed = observed.observe(
        rule_counts,
        *table.rules.counters(among="_line.reason IS DISTINCT FROM 'malformed'"),
    )
    return (
        warehouse.write(table.name, observed, table.partition_by),
        dict(line_counts.get),
        rule_counts.get,
    )


def evolve_added_columns(
    existing: Sequence[AddedColumn], batch_df: DataFrame
) -> list[AddedColumn]:
    """Merge a newly written batch into the added columns, widening types as needed and appending new fields."""
    fields_df = _infer_field_types(batch_df).withColumn(
        "is_known", col("field_name").isin([name for name, _, _ in existing])
    )
    top_fields = fields_df.orderBy(desc("is_known"), desc("values"), "field_name").take(
        MAX_ADDED_COLUMNS
    )
    types = {row.field_name: row.value_type for row in top_fields}
    columns = [
        column._replace(
            kind=_widen_type(column.kind, types.pop(column.field_name, column.kind))
        )
        for column in existing
    ]
    for name in sorted(list(types)[: MAX_ADDED_COLUMNS - len(existing)]):
        used_names = [
            *batch_df.columns,
            *_RESERVED_COLUMNS,
            *(column for _, _, column in columns),
        ]
        columns.append(
            AddedColumn(name, types[name], _unique_column_name(name, used_names))
        )
    return columns


def read_undeclared_types(warehouse: Warehouse, version: TableVersion) -> DataFrame:
    """Return the ``field_name`` and ``value_type`` of every undeclared field, including those without a column."""
    column_types = [(name, dtype) for name, dtype, _ in get_added_columns(version)]
    types_df = create_small_df(
        warehouse.spark,
        column_types,
        StructType.fromDDL("field_name string, value_type string"),
    )
    if len(column_types) < MAX_ADDED_COLUMNS:
        return types_df
    overflow_df = _infer_field_types(warehouse.stored_rows(version)).join(
        types_df, "field_name", "left_anti"
    )
    return union_all([types_df, overflow_df.drop("values")])


def read_undeclared_values(
    warehouse: Warehouse, version: TableVersion, feed: Feed
) -> DataFrame:
    """Return one row per undeclared value: as a number if its field is entirely numeric, otherwise as text."""
    explode_expr = "explode(_added) AS (field_name, text)"
    values_df = warehouse.stored_rows(version).selectExpr(
        f"{feed.key} AS record_key", "_source_file", explode_expr
    )
    is_numeric = "value_type IN ('bigint', 'double')"
    return values_df.join(
        read_undeclared_types(warehouse, version), "field_name"
    ).selectExpr(
        "* EXCEPT (text)",
        f"if({is_numeric}, double(text), NULL) AS number_value",
        f"if({is_numeric}, NULL, text) AS text_value",
    )


def read_quarantined_lines(warehouse: Warehouse, version: TableVersion) -> DataFrame:
    """Return a bronze table's raw quarantined lines. ``reason`` is ``malformed`` or the names of the failed rules."""
    return warehouse.stored_rows(replace(version, folders=version.set_aside)).select(
        "_line.*", *_LINEAGE_COLUMNS
    )


def read_rejected_records(
    warehouse: Warehouse, version: TableVersion, feed: Feed
) -> DataFrame:
    """Return the records that failed a bronze table's rules, parsed with the feed's declared schema."""
    return parse_valid_records(read_quarantined_lines(warehouse, version), feed)


def _infer_field_types(bronze_df: DataFrame) -> DataFrame:
    value_types_df = bronze_df.select(inline("_added_types"))
    return summarize(
        value_types_df,
        ["field_name"],
        value_type=json_lines.infer_common_type(),
        values="count(1)",
    )


def _widen_type(current_type: str, new_type: str) -> str:
    if current_type == new_type:
        return current_type
    return "double" if {current_type, new_type} == {"bigint", "double"} else "string"


def _unique_column_name(name: str, used_names: Iterable[str]) -> str:
    """Append underscores until the name is unique. JSON field names are case-sensitive, but column names are not."""
    column = name.replace("${", "$_{")
    used_names = {"", *map(str.lower, used_names)}
    while column.lower() in used_names:
        column += "_"
    return column
