"""Hot key detection and salted joins that distribute skewed keys across many tasks.

Hot keys only affect partitioning. A join returns the same rows regardless of which keys are marked hot, so they
can be detected on any table that is cheap to scan and has a similar distribution. Key counts are exact at any
table size and are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from matinee import settings
from matinee.functions.columns import quoted
from matinee.operators.frames import summarize, sum_measures, union_all
from matinee.sources.scratch import materialize

# The salt bucket size grows once the bucket count would exceed this. Only keys larger than one bucket are salted, so
# this also caps the number of salted keys, which bounds the broadcast size without leaving any large key unsalted.
MAX_PIECES = 2**18
NUM_SALTS = "_pieces"

_SALT = "_salt"
_HASH = "_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that have too many rows for one task.

    Attributes:
        counts: One row per hot key, with its ``xxhash64`` as ``key_hash`` and its row count as ``key_rows``.
        total_rows: Total row count across all hot keys.
    """

    counts: DataFrame | None = None
    total_rows: int = 0

    @classmethod
    def labelled(
        cls, label: str, counts_df: DataFrame, totals: Mapping[str, int]
    ) -> HotKeys:
        """Select the hot keys for one label from the materialized output of ``count_hot_keys``."""
        return cls(counts_df.filter(col("label") == label).drop("label"), totals[label])

    def __bool__(self) -> bool:
        return self.total_rows > 0

    def __or__(self, other: HotKeys) -> HotKeys:
        if not (self and other):
            return self or other
        counts_df = summarize(
            union_all([self.counts, other.counts]),
            ["key_hash"],
            **sum_measures("key_rows"),
        )
        return HotKeys(counts_df, self.total_rows + other.total_rows)

    @property
    def rows_per_piece(self) -> int:
        """The salt bucket size: the maximum number of rows of one key per task."""
        return max(
            settings.get_hot_key_threshold(self.counts.sparkSession),
            math.ceil(self.total_rows / MAX_PIECES),
        )

    def with_pieces(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the ``NUM_SALTS`` column: the number of salt buckets for the row's key, or 1 if it is not hot."""
        bucket_size = self.rows_per_piece
        hot_df = self.counts.filter(f"key_rows > {bucket_size}").withColumnRenamed(
            "key_hash", _HASH
        )
        # Grouping tells the optimizer that the join adds no rows, so it can eliminate the join if the result is unused.
        salts_df = summarize(
            hot_df.coalesce(1),
            [_HASH],
            **{NUM_SALTS: f"int(ceil(max(key_rows) / {bucket_size}))"},
        )
        joined_df = rows.join(
            broadcast(salts_df), _key_hash(keys) == col(_HASH), "left"
        )
        return joined_df.drop(_HASH).withColumn(NUM_SALTS, coalesce(NUM_SALTS, lit(1)))


def count_hot_keys(keys: Mapping[str, DataFrame]) -> tuple[DataFrame, Observation]:
    """Count rows per value for several keys in one job. ``keys`` maps each label to a DataFrame of key columns.

    Returns:
        The hot values as ``label``, ``key_hash`` and ``key_rows``, and an observation of their total row count per
        label, which is populated when they are written.
    """
    hashed_dfs = [
        df.select(lit(label).alias("label"), _key_hash(df.columns).alias("key_hash"))
        for label, df in keys.items()
    ]
    return _filter_hot_keys(
        summarize(union_all(hashed_dfs), ["label", "key_hash"], key_rows="count(1)"),
        list(keys),
    )


def find_hot_keys(rows: DataFrame, *keys: str | Sequence[str]) -> list[HotKeys]:
    """Find the hot values of each key, given as a column or a list of columns. Only those columns are read."""
    counts_df, totals = count_hot_keys(
        {f"key_{i}": rows.select(key) for i, key in enumerate(map(_as_list, keys))}
    )
    materialized_df = materialize(counts_df, "hot-keys")
    return [
        HotKeys.labelled(f"key_{i}", materialized_df, totals.get)
        for i in range(len(keys))
    ]


def hot_keys_from_counts(counted: DataFrame, key: str, count: str) -> HotKeys:
    """Find hot keys from precomputed counts. ``counted`` has one row per key value, with its ``count`` column."""
    hashed_df = counted.select(
        lit("key").alias("label"), _key_hash([key]).alias("key_hash"), col(count)
    )
    counts_df, totals = _filter_hot_keys(
        hashed_df.withColumnRenamed(count, "key_rows"), ["key"]
    )
    return HotKeys.labelled("key", materialize(counts_df, "hot-keys"), totals.get)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, hot: HotKeys, salt_by: str
) -> DataFrame:
    """Join facts many-to-one to a lookup table with one row per key, using an inner or left join.

    The facts of a hot key are salted by ``salt_by``, and its lookup row is replicated for each salt value.
    Spark decides whether to broadcast the lookup table based on its size.
    """
    join_keys = [key]
    if hot:
        facts = _with_salt(facts, key, hot, salt_by)
        salt_values = explode(sequence(lit(0), col(NUM_SALTS) - 1))
        lookup = (
            hot.with_pieces(lookup, [key])
            .withColumn(_SALT, salt_values)
            .drop(NUM_SALTS)
        )
        join_keys.append(_SALT)
    if how == "left":
        # With keys known to be unique, the optimizer eliminates the join if no lookup column is used.
        lookup = lookup.dropDuplicates(join_keys)
        # AQE splits moderately skewed partitions only if both sides come directly from a shuffle. An extra join key
        # forces that shuffle on the lookup side. A single bit is enough and, unlike a full hash, compresses well.
        hash_bit = {_HASH: F.hash(key).bitwiseAND(1)}
        facts = facts.withColumns(hash_bit)
        lookup = lookup.withColumns(hash_bit)
        join_keys = [_HASH, *join_keys]
    return facts.join(lookup, join_keys, how).drop(_SALT, _HASH, NUM_SALTS)


def join_lookup_by_id(
    facts: DataFrame, lookup: DataFrame, key: str, hot: HotKeys, id_col: str
) -> DataFrame:
    """Run a left ``join_lookup`` for wide facts partitioned by ``id_col``, which must be unique and non-null.

    Only IDs and join keys are shuffled for the lookup, and the matched values are joined back by ID. The wide fact
    rows are not reshuffled.
    """
    # The join infers this filter only for the ID side. Applying it to both lets them reuse the facts' upstream shuffle.
    facts = facts.filter(col(id_col).isNotNull())
    matched_df = join_lookup(
        facts.select(id_col, key), lookup, key, "inner", hot, id_col
    )
    return facts.join(matched_df.drop(key), id_col, "left")


def join_details(
    parents: DataFrame,
    details: DataFrame,
    key: str,
    hot: HotKeys,
    order_by: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Left join parents, one per key, to their detail rows, salting keys that have very many details.

    The new column ``flag_col`` is true in exactly one row per parent: its first detail by ``order_by``, or its only
    row if it has no details. ``order_by`` holds SQL expressions that uniquely identify a detail.

    AQE cannot split skewed partitions on the right side of a left join. Here a hot parent is replicated only for
    the salt buckets that contain details, so it gets a null-padded row only if it has no details at all.
    """
    keys, order_sql = [key], ", ".join(order_by)
    in_first_bucket = lit(True)
    if hot:
        details = _with_salt(details, key, hot, order_sql)
        buckets = summarize(
            details.filter(f"{NUM_SALTS} > 1"),
            [key, _SALT],
            _lowest=f"min(struct({order_sql}))",
        )
        # Safe to broadcast: one row per salt bucket, so at most 2 * MAX_PIECES.
        buckets = broadcast(
            buckets.select(
                key, _SALT, _is_first_row([key], "_lowest").alias("_first_piece")
            )
        )
        parents = parents.join(buckets, key, "left").fillna({_SALT: 0})
        keys = [key, _SALT]
        in_first_bucket = expr("_first_piece IS NOT FALSE")
    # The window already partitions and sorts the details as a sort-merge join requires.
    joined_df = parents.join(
        details.withColumn(flag_col, _is_first_row(keys, order_sql)).hint("merge"),
        keys,
        "left",
    )
    flagged_df = joined_df.withColumn(
        flag_col, expr(f"{flag_col} IS NOT FALSE") & in_first_bucket
    )
    return flagged_df.drop(_SALT, NUM_SALTS, "_first_piece")


def _is_first_row(keys: Sequence[str], order_sql: str) -> Column:
    return expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql}) = 1"
    )


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _filter_hot_keys(
    counts_df: DataFrame, labels: Sequence[str]
) -> tuple[DataFrame, Observation]:
    totals = Observation()
    metrics = [
        expr(f"ifnull(sum(if(label = '{label}', key_rows, 0)), 0)").alias(label)
        for label in labels
    ]
    hot_df = counts_df.filter(
        col("key_rows") > settings.get_hot_key_threshold(counts_df.sparkSession)
    )
    return hot_df.observe(totals, *metrics), totals


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, keys))


def _with_salt(rows: DataFrame, key: str, hot: HotKeys, salt_by: str) -> DataFrame:
    """Add a deterministic salt derived from the row, so that a retried task assigns rows to the same buckets."""
    return hot.with_pieces(rows, [key]).withColumn(
        _SALT, expr(f"int(pmod(xxhash64({salt_by}), {NUM_SALTS}))")
    )
