"""Approximate top-k frequent values, computed with a bounded-size sketch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

_SKETCH_ITEMS = 8_192
_SKETCH_MERGE_TASKS = 64


def frequent_values(
    df: DataFrame, expressions: Mapping[str, str], top: int
) -> DataFrame:
    """Estimate the most frequent values of several SQL expressions in a single pass with bounded memory.

    Unless ``df`` is empty, returns one row with ``total_rows`` and, for each name in ``expressions``, an array of
    the ``top`` values as (item, count). Counts are overestimated by less than 0.05% of the total row count. The
    per-partition sketches are merged in two stages, so no single task has to read all of them.
    """
    sketch_exprs = [
        f"approx_top_k_accumulate({sql}, {_SKETCH_ITEMS}) AS {name}"
        for name, sql in expressions.items()
    ]
    estimate_exprs = [
        f"approx_top_k_estimate(approx_top_k_combine({name}, {_SKETCH_ITEMS}), {top}) AS {name}"
        for name in expressions
    ]
    return (
        df.withColumn("_merge_task", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("_merge_task")
        .agg(count("*").alias("total_rows"), *map(expr, sketch_exprs))
        # Without a grouping key, an empty partition yields an untyped sketch, which Spark fails to serialize.
        .groupBy(lit(True).alias("_all"))
        .agg(F.sum("total_rows").alias("total_rows"), *map(expr, estimate_exprs))
        .drop("_all")
    )
