"""Helpers for comparing Spark results with SQL definitions and with each other, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.sources.feeds import FEEDS
from tests.sql_definitions import build_standalone_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the extracts and documents in ``data_dir``."""
    with duckdb.connect() as connection:
        for view_name in (
            *(f"raw_{feed.name}" for feed in FEEDS),
            "landing_lines",
            "documents",
        ):
            path = Path(data_dir, f"{view_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(view_name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against the extracts in ``data_dir``."""
    return run_sql(build_standalone_sql(name), data_dir)


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, column_types, strict=True)))


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return to_arrow_table(data).to_pylist()


def collect_row_set(data: DataFrame | pa.Table) -> set[tuple]:
    """Collect the rows as a set of tuples, asserting that there are no duplicates."""
    rows = [tuple(row.values()) for row in collect_dicts(data)]
    assert len(set(rows)) == len(rows), "a row repeats"
    return set(rows)


def collect_by_key(data: DataFrame | pa.Table, key: str, *columns: str) -> dict:
    """Map each key to the value of one column, or a tuple of several, asserting that the key is unique."""
    rows = collect_dicts(data)
    values_by_key = {
        row[key]: row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the schemas and rows match, comparing doubles with a small relative tolerance."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row}\nis not\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _sort_rows(table: pa.Table) -> zip:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
