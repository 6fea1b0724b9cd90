"""Helpers for aggregating, combining and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column | str
) -> DataFrame:
    """Group by ``keys`` and compute named measures, each a Column or SQL expression. With no keys, return one row."""
    agg_exprs = [
        (
            expr(f"{measure} AS `{name}`")
            if isinstance(measure, str)
            else measure.alias(name)
        )
        for name, measure in measures.items()
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def sum_measures(*columns: str) -> dict[str, str]:
    """Build measures for ``summarize`` that sum each column and keep its name."""
    return {name: f"sum({name})" for name in columns}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as counts. Needs no Python on executors."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
