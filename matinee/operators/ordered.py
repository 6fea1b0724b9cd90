"""Skew-aware window functions for groups that may be too large for one task.

A standard window sends each group to a single task. Here the rows of hot keys are first range-partitioned into
contiguous slices. Each window function is computed within each slice, then combined with a per-slice value
aggregated from the group's other slices. All other groups use a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from matinee.functions.columns import as_column
from matinee.operators.frames import join_null_safe, union_all
from matinee.operators.skew import NUM_SALTS, HotKeys
from matinee.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into a within-slice step and a cross-slice step.

    Attributes:
        within: Computes the function over the ordered rows of one slice.
        summary: Builds the per-slice aggregate, given a struct of the ordering columns.
        across: Computes the other slices' contribution, given the per-slice aggregates and their ordered window.
        combine: Merges the ``within`` and ``across`` values into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowFunction:
    """Cumulative sum of a non-null value from the group's first row through the current row."""
    return WindowFunction(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda _: F.sum(value),
        _sum_preceding,
        _add_carry,
    )


def group_sum(value: Column | str) -> WindowFunction:
    """Sum of a value over the whole group."""
    return WindowFunction(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda _, across: across,
    )


def rank() -> WindowFunction:
    """Rank of the current row within its group, starting at 1. Ties share a rank and leave gaps."""
    return WindowFunction(
        lambda window: F.rank().over(window),
        lambda _: count("*"),
        _sum_preceding,
        _add_carry,
    )


def lag_row(*columns: str) -> WindowFunction:
    """Struct of the previous row's columns, or null for the group's first row."""
    row = struct(*columns)
    return WindowFunction(
        lambda window: lag(row).over(window),
        lambda sort_key: max_by(row, sort_key),
        lambda summary, window: lag(summary).over(window),
        coalesce,
    )


def lead_row(*columns: str) -> WindowFunction:
    """Struct of the next row's columns, or null for the group's last row."""
    row = struct(*columns)
    return WindowFunction(
        lambda window: lead(row).over(window),
        lambda sort_key: min_by(row, sort_key),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


def forward_fill(value: Column | str) -> WindowFunction:
    """Last non-null value from the group's first row through the current row."""
    return WindowFunction(
        lambda window: last(value, ignorenulls=True).over(_cumulative_frame(window)),
        lambda sort_key: max_by(value, when(as_column(value).isNotNull(), sort_key)),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot: HotKeys,
        within: Sequence[str] = (),
    ) -> OrderedGroups:
        """Group rows by ``keys`` and then by ``within``. ``hot`` holds the skewed values of ``keys``.

        If there are hot keys, this eagerly runs the jobs that range-partition their groups into slices.
        """
        group_keys = [*keys, *within]
        if not hot:
            return cls(group_keys, order_by, df)
        df = materialize(hot.with_pieces(df, keys), "groups")
        is_hot = col(NUM_SALTS) > 1
        num_slices = math.ceil(hot.total_rows / hot.rows_per_piece)
        hot_df = (
            df.filter(is_hot)
            .drop(NUM_SALTS)
            .repartitionByRange(num_slices, *group_keys, *order_by)
        )
        # Range boundaries can change between evaluations, so materialize the slice IDs.
        sliced_df = materialize(
            hot_df.withColumn(_SLICE, spark_partition_id()), "slices"
        )
        return cls(group_keys, order_by, df.filter(~is_hot).drop(NUM_SALTS), sliced_df)

    def with_columns(self, **functions: WindowFunction) -> OrderedGroups:
        """Add a column for each window function. Later calls may reference columns added by earlier ones."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unskewed_df = self.ordinary.withColumns(
            {name: fn.within(window) for name, fn in functions.items()}
        )
        return replace(
            self,
            ordinary=unskewed_df,
            sliced=None if self.sliced is None else self._stitch(functions),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def _stitch(self, functions: dict[str, WindowFunction]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        row_spec = Window.partitionBy(*slice_keys).orderBy(*self.order)
        slice_spec = Window.partitionBy(*self.keys).orderBy(_SLICE)
        summary_df = self.sliced.groupBy(*slice_keys).agg(
            *(
                fn.summary(struct(*self.order)).alias(name)
                for name, fn in functions.items()
            )
        )
        carry_df = summary_df.select(
            *slice_keys,
            *(
                fn.across(col(name), slice_spec).alias(f"_across_{name}")
                for name, fn in functions.items()
            ),
        )
        results = {
            name: fn.combine(fn.within(row_spec), col(f"_across_{name}"))
            for name, fn in functions.items()
        }
        # Safe to broadcast: one row per slice, plus one per hot key that shares a slice, so at most 2 * MAX_PIECES.
        joined_df = join_null_safe(self.sliced, broadcast(carry_df), slice_keys)
        return joined_df.withColumns(results).drop(
            *(f"_across_{name}" for name in functions)
        )


def join_as_of(
    events: DataFrame,
    event_time_col: str,
    states: DataFrame,
    key: str,
    hot: HotKeys,
    tiebreaker_col: str,
) -> DataFrame:
    """As-of join: add ``state``, the key's latest row in ``states`` with ``updated_at`` at or before the event time.

    Events and states are unioned and sorted into one timeline, and each state is forward-filled. The cost per key
    is therefore the sum of its event and state counts, whereas a range join would cost their product.
    ``tiebreaker_col`` orders events with the same timestamp, so that they too can be split across slices.
    """
    state_expr = f"struct(* EXCEPT ({key}))"
    timeline_df = union_all(
        [
            events.selectExpr(
                "*", f"{event_time_col} AS _instant", "true AS _is_event"
            ),
            states.selectExpr(
                key,
                "updated_at AS _instant",
                "false AS _is_event",
                f"{state_expr} AS _state",
            ),
        ]
    )
    groups = OrderedGroups.of(
        timeline_df, [key], ["_instant", "_is_event", tiebreaker_col], hot
    )
    return (
        groups.with_columns(state=forward_fill("_state"))
        .rows.filter("_is_event")
        .select(*events.columns, "state")
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(summary: Column, window: WindowSpec) -> Column:
    return F.sum(summary).over(_preceding_frame(window))


def _add_carry(within: Column, across: Column) -> Column:
    return within + coalesce(across, lit(0))
