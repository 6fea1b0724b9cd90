"""Strict JSON Lines parsing: malformed line detection, field discovery and type inference.

Spark's JSON source cannot distinguish a truncated line from a line with one bad value, ignores anything after
the first object on a line, and drops fields that are not in the schema. The functions here detect those cases
from the ``line_text`` column, using only built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    create_map,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    map_filter,
    map_keys,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from matinee.functions.columns import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
# Prefix every quoted string with "s", so that "12" and 12 remain distinguishable once both are parsed as strings.
_TAGGED_LINE_EXPR = r"""regexp_replace(line_text, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')"""


class JsonField(NamedTuple):
    """A top-level JSON field and the SQL type it is parsed as."""

    name: str
    kind: str


def build_json_fields(sql_types: Mapping[str, str]) -> list[JsonField]:
    """Build JSON fields from SQL types. Types with no JSON equivalent, such as date, are read as strings."""
    return [
        JsonField(name, sql_type if sql_type in _SPARK_TYPES else "string")
        for name, sql_type in sql_types.items()
    ]


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines_df.filter(r"line_text RLIKE r'(?U)\S'")


def with_present_fields(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add ``present``, the names of the fields with a non-null value.

    ``present`` is null for a malformed line, i.e. one that is not exactly one complete JSON object.
    """
    return _with_pushdown_barrier(
        drop_blank_lines(lines_df), "present", map_keys(_parse_value_map("line_text"))
    )


def with_parsed_record(lines_df: DataFrame, fields: Sequence[JsonField]) -> DataFrame:
    """Drop blank lines and add ``record``, a struct of ``fields``, and ``other_fields``, any extra values as strings.

    ``other_fields`` is null for a malformed line. Detecting that requires a second parse, which a fast path skips
    for nearly all lines: if a line ends at its only closing brace and its record has more non-null values than the
    line has commas, it cannot contain anything else.
    """
    parsed_df = drop_blank_lines(lines_df).withColumn("record", parse_record(fields))
    non_null_count = " + ".join(
        f"int(record.{quoted(field.name)} IS NOT NULL)" for field in fields
    )
    comma_count = "octet_length(line_text) - octet_length(replace(line_text, ',', ''))"
    is_closed = (
        "octet_length(substring_index(line_text, '}', 1)) = octet_length(line_text) - 1"
    )
    extra_values = map_filter(
        _parse_value_map("line_text"),
        lambda name, _: ~name.isin([field.name for field in fields]),
    )
    other_fields = when(
        expr(f"{non_null_count} > {comma_count} AND {is_closed}"), create_map()
    ).otherwise(extra_values)
    return _with_pushdown_barrier(parsed_df, "other_fields", other_fields)


def parse_record(fields: Sequence[JsonField]) -> Column:
    """Parse a well-formed line into a struct. A value of the wrong type becomes null without affecting other fields."""
    return from_json(
        "line_text",
        StructType(
            [StructField(name, _SPARK_TYPES[sql_type]) for name, sql_type in fields]
        ),
        _STRICT_JSON_OPTIONS,
    )


def infer_value_types() -> Column:
    """Return the ``field_name`` and ``value_type`` of each non-null top-level value, or null for a malformed line."""

    def infer_entry_type(entry: Column) -> Column:
        raw_value = entry["value"]
        value_type = (
            when(
                raw_value.rlike(r"^-?\d+$") & raw_value.try_cast("bigint").isNotNull(),
                "bigint",
            )
            .when(raw_value.rlike(r"^-?\d"), "double")
            .when(raw_value.isin("true", "false"), "boolean")
            .otherwise("string")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            value_type.alias("value_type"),
        )

    return array_distinct(
        transform(map_entries(_parse_value_map(_TAGGED_LINE_EXPR)), infer_entry_type)
    )


def explode_field_values(lines_df: DataFrame) -> DataFrame:
    """Explode well-formed lines into one row per non-null top-level value, with ``field_name`` and ``value_type``."""
    return (
        drop_blank_lines(lines_df)
        .select("*", inline(infer_value_types()))
        .drop("line_text")
    )


def infer_common_type() -> Column:
    """Aggregate ``value_type`` to the narrowest type that fits all values of a field."""
    return expr("""CASE
            WHEN every(value_type = 'bigint') THEN 'bigint'
            WHEN every(value_type IN ('bigint', 'double')) THEN 'double'
            WHEN every(value_type = 'boolean') THEN 'boolean'
            ELSE 'string' END""")


def _with_pushdown_barrier(lines_df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator, so that predicate pushdown does not duplicate its parsing in downstream filters."""
    return lines_df.withColumn(name, explode(array(value)))


def _parse_value_map(line_expr: str) -> Column:
    """Parse a line into a string map of its non-null values, or null if the line is not exactly one JSON object.

    The line is wrapped in a JSON array and followed by a sentinel, which is parsed as the second element only if
    the line is exactly one value. The sentinel is the line's own hash, so the input cannot spoof it.
    """
    options = ", ".join(
        f"'{option}', '{value}'" for option, value in _STRICT_JSON_OPTIONS.items()
    )
    sentinel = "string(xxhash64(line_text))"
    wrapped_line = f"""concat('[', {line_expr}, ',{{"', {sentinel}, '":0}}]')"""
    parsed = f"from_json({wrapped_line}, 'array<map<string,string>>', map({options}))"
    is_well_formed = (
        f"size(parsed) = 2 AND map_contains_key(get(parsed, 1), {sentinel})"
    )
    non_null_values = "map_filter(parsed[0], (name, value) -> value IS NOT NULL)"
    return expr(
        f"transform(array({parsed}), parsed -> if({is_well_formed}, {non_null_values}, NULL))[0]"
    )
