"""Interval overlap detection that avoids a quadratic self-join within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matinee.operators.frames import summarize
from matinee.operators.ordered import OrderedGroups, running_sum
from matinee.operators.skew import HotKeys
from matinee.sources.scratch import materialize

_BLOCK_SIZE = 32


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Return each pair of overlapping intervals in a group once. Intervals that only share an endpoint do not overlap.

    A sweep line numbers each group's intervals by start. The later intervals that overlap a given one then form a
    contiguous range of numbers, up to the count of starts before its end. That range is matched in blocks by an
    equi-join, so the cost scales with the number of overlaps, and a skewed group is spread across many tasks.

    Args:
        intervals: Rows with non-null ``keys``, a unique ``id``, and ``start`` before ``end``.
        keys: The grouping columns.
        hot_keys: The keys of groups that are too large to sort in a single task.

    Returns:
        The keys, ``earlier_id`` and ``later_id`` in start order, and the ``start`` and ``end`` of the overlap.
    """
    events = intervals.selectExpr(
        "*", "stack(2, start, 1, end, 0) AS (instant, is_start)"
    )
    ordered_events = OrderedGroups.of(
        events, keys, ["instant", "is_start", "id"], hot_keys
    )
    start_counts = ordered_events.with_columns(starts=running_sum("is_start")).rows
    numbered = summarize(
        start_counts,
        [*keys, "id", "start", "end"],
        number="min(starts)",
        last_partner="max(starts)",
    )
    numbered = materialize(numbered, "intervals")

    earlier = numbered.filter("last_partner > number").selectExpr(
        *keys,
        f"explode(sequence((number + 1) DIV {_BLOCK_SIZE}, last_partner DIV {_BLOCK_SIZE})) AS block",
        "struct(id, end, number, last_partner) AS earlier",
    )
    later = numbered.withColumn("block", expr(f"number DIV {_BLOCK_SIZE}"))
    return (
        earlier.join(later, [*keys, "block"])
        .filter("number > earlier.number AND number <= earlier.last_partner")
        .selectExpr(
            *keys,
            "earlier.id AS earlier_id",
            "id AS later_id",
            "start",
            "least(end, earlier.end) AS end",
        )
    )
