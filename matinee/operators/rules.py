"""Named data quality rules that either drop failing rows or only count them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Expectations:
    """The data quality rules for one table.

    Attributes:
        conditions: Maps each rule name to a SQL condition. A row passes only if the condition is true; null fails.
        drop: Whether to drop rows that fail any rule. If false, they are counted and kept.
    """

    conditions: Mapping[str, str]
    drop: bool = True

    def all_pass(self) -> Column:
        """Return a non-null boolean column that is true if the row passes every rule."""
        return expr(f"({self._conjunction}) IS TRUE")

    def failed_names(self) -> Column:
        """Return the names of the rules a row fails as a sorted, comma-separated string."""
        name_exprs = (
            f"if({condition}, NULL, '{name}')"
            for name, condition in sorted(self.conditions.items())
        )
        return expr(f"concat_ws(',', {', '.join(name_exprs)})")

    def enforce(self, df: DataFrame) -> DataFrame:
        """Drop failing rows if ``drop`` is set. This is a plain filter, so it is eligible for predicate pushdown."""
        return df.filter(self._conjunction) if self.drop else df

    def enforce_and_count(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Enforce the rules and return the result with an observation that is populated when it is written.

        Collecting the metrics needs no second pass. Write the result without another shuffle: Spark counts a
        retried task exactly once only in a job's final stage. The observation has the same columns as ``count``.
        """
        observation = Observation()
        return self.enforce(df.observe(observation, *self.counters())), observation

    def count(self, df: DataFrame) -> DataFrame:
        """Return one row with ``checked_rows``, ``dropped_rows`` and a failure count named after each rule."""
        return df.agg(*self.counters())

    def counters(self, among: str = "true") -> list[Column]:
        """Build the aggregate expressions for ``count``, restricted to rows matching the SQL condition ``among``."""
        base_conditions = {
            "checked_rows": "false",
            "dropped_rows": self._conjunction if self.drop else "true",
        }
        return [
            expr(f"count_if({among} AND ({condition}) IS NOT TRUE) AS {name}")
            for name, condition in {**base_conditions, **self.conditions}.items()
        ]

    @property
    def _conjunction(self) -> str:
        return " AND ".join(f"({condition})" for condition in self.conditions.values())
