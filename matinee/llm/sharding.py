"""Balanced sharding that co-locates linked documents, using only built-in DataFrame operations.

Implements balanced label propagation (Ugander and Backstrom, WSDM 2013). Linked documents are first hash-partitioned
across the shards. In each pass, every linked document proposes a move to the shard with most of its neighbours, and the
highest-gain moves are accepted up to the quota for each pair of shards. Unlinked documents do not affect the edge cut,
so they are assigned last to balance the shard sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from matinee.llm.documents import unpack_documents
from matinee.operators.frames import summarize, sum_measures
from matinee.operators.skew import (
    HotKeys,
    find_hot_keys,
    hot_keys_from_counts,
    join_lookup,
)
from matinee.sources.scratch import materialize

# Number of sections per group and rank, and of buckets per section, in the hierarchical prefix sum.
_FAN_OUT = 64


def build_group_edges(documents: DataFrame, group_col: str) -> DataFrame:
    """Build edges from each document (``a``) to the lowest id (``b``) in its ``group_col`` group, ignoring nulls."""
    members = documents.select(
        col("doc_id").alias("a"), col(group_col).alias("group_key")
    ).dropna()
    groups = summarize(members, ["group_key"], b="min(a)", members="count(1)")
    groups = materialize(groups.filter("members > 1"), "groups")
    edges = join_lookup(
        members,
        groups,
        "group_key",
        "inner",
        hot_keys_from_counts(groups, "group_key", "members"),
        "a",
    )
    return edges.filter("a != b").select("a", "b")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int = 8,
    max_passes: int = 8,
    slack: float = 0.02,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the contiguous position within that shard, to every row.

    Shards are balanced by total ``size`` to within about one small document, unless individual documents are too large
    to allow it. Balance takes priority over locality: a linked group larger than a shard is split. Ties are broken by
    id hash, so the result is independent of input order and partitioning.

    Sizes that are null or below 1 count as 1. Rows with the same ``doc_id`` share their links but get separate slots;
    rows with a null id have no links. Null, duplicate and reversed duplicate links, links to unknown ids and self-loops
    are ignored. Empty input gives empty output. Existing ``shard`` and ``slot`` columns are overwritten. All other
    columns pass through unchanged, including nulls. They are shuffled too, so join large text columns afterwards.

    Args:
        documents: Rows with ``doc_id`` and ``size``.
        links: Pairs of ids ``a`` and ``b`` that should share a shard.
        num_shards: The number of shards.
        max_passes: The maximum number of propagation passes. Stops early once no document moves.
        slack: The fraction by which a shard may exceed its target size between passes.
    """
    columns = [
        struct("*").alias("document"),
        "doc_id",
        greatest(col("size").cast("long"), lit(1)).alias("size"),
    ]
    df = documents.select(*columns)
    target_size = (df.agg(F.sum("size")).first()[0] or 0) / num_shards

    symmetric_edges_expr = "inline(array(struct(a AS doc_id, b AS neighbour), struct(b AS doc_id, a AS neighbour)))"
    edges = materialize(
        links.filter("a != b").selectExpr(symmetric_edges_expr).distinct(), "edges"
    )
    [hot_keys] = find_hot_keys(edges, "neighbour")
    nodes = summarize(
        df.join(edges.select("doc_id").distinct(), "doc_id"),
        ["doc_id"],
        **sum_measures("size"),
    )
    labels = materialize(
        nodes.withColumn(
            "shard", expr(f"int(pmod(xxhash64(doc_id, 0), {num_shards}))")
        ),
        "labels",
    )
    for pass_number in range(max_passes):
        proposals = materialize(
            _propose_moves(labels, edges, hot_keys, pass_number), "wishes"
        )
        if proposals.isEmpty():
            break
        headroom = [
            max((1 + slack) * target_size - load, 0.0)
            for load in _get_shard_sizes(labels, num_shards)
        ]
        moves = materialize(
            _apply_move_quotas(
                _resolve_move_conflicts(proposals, edges, hot_keys), headroom
            ),
            "moves",
        )
        if moves.isEmpty():
            break
        joined = labels.join(moves, "doc_id", "left")
        labels = materialize(
            joined.selectExpr("doc_id", "size", "ifnull(target, shard) AS shard"),
            "labels",
        )

    balanced = _rebalance_shards(
        df.join(labels.drop("size"), "doc_id", "left"), num_shards, target_size
    )
    return unpack_documents(
        _with_prefix_sum(balanced, ["shard"], lit(1)),
        shard=col("shard"),
        slot=col("preceding"),
    )


def _propose_moves(
    labels: DataFrame, edges: DataFrame, hot_keys: HotKeys, pass_number: int
) -> DataFrame:
    """Return documents with more neighbours in a ``target`` shard than in their own; ``gain`` is the difference."""
    lookup = labels.selectExpr("doc_id AS neighbour", "shard AS target")
    votes = (
        join_lookup(edges, lookup, "neighbour", "inner", hot_keys, "doc_id")
        .groupBy("doc_id", "target")
        .count()
    )
    best_targets = summarize(
        votes.join(labels, "doc_id"),
        ["doc_id", "size", "shard"],
        target=f"max_by(target, shiftleft(count, 20) + pmod(xxhash64(doc_id, {pass_number}) ^ target, 1 << 20))",
        gain="max(count) - sum(if(target = shard, count, 0))",
    )
    priority = f"shiftleft(least(gain, 1L << 20), 42) + shiftrightunsigned(xxhash64({pass_number}, doc_id), 22)"
    return best_targets.filter("gain > 0").withColumn("priority", expr(priority))


def _resolve_move_conflicts(
    proposals: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Keep proposals with a higher priority than all their neighbours', so that neighbours do not just swap shards."""
    lookup = proposals.selectExpr("doc_id AS neighbour", "priority AS rival")
    neighbour_max = summarize(
        join_lookup(edges, lookup, "neighbour", "inner", hot_keys, "doc_id"),
        ["doc_id"],
        rival="max(rival)",
    )
    return materialize(
        proposals.join(neighbour_max, "doc_id", "left").filter(
            "rival IS NULL OR priority > rival"
        ),
        "movers",
    )


def _apply_move_quotas(proposals: DataFrame, headroom: Sequence[float]) -> DataFrame:
    """Return the moves within quota. Shards may swap equal amounts; excess demand shares the target's ``headroom``."""
    flows = summarize(proposals, ["shard", "target"], demand="sum(size)")
    pair_window = "PARTITION BY least(shard, target), greatest(shard, target)"
    flows = flows.withColumn(
        "exchanged", expr(f"least(demand, sum(demand) OVER ({pair_window}) - demand)")
    )
    share = expr(
        "(demand - exchanged) / greatest(sum(demand - exchanged) OVER (PARTITION BY target), 1)"
    )
    quota = col("exchanged") + share * lit(list(headroom))[col("target")]
    quotas = flows.select("shard", "target", quota.alias("quota"))
    ranked = _with_prefix_sum(
        proposals, ["shard", "target"], col("size"), rank=-floor(log2("gain"))
    )
    return (
        ranked.join(quotas, ["shard", "target"])
        .filter("preceding + size <= quota")
        .select("doc_id", "target")
    )


def _rebalance_shards(df: DataFrame, num_shards: int, target_size: float) -> DataFrame:
    """Cap each shard at ``target_size``, then assign overflow and unassigned rows to the least loaded shards.

    Rows are assigned in three size tiers, largest first, so that small rows correct the imbalance left by large ones.
    """
    mean_size = df.agg(avg("size")).first()[0] or 0.0
    assigned = _with_prefix_sum(df.filter("shard IS NOT NULL"), ["shard"], col("size"))
    capped = assigned.withColumn(
        "shard", when(expr("preceding + size") <= target_size, col("shard"))
    )
    df = capped.select(*df.columns).unionByName(df.filter("shard IS NULL"))
    size_tier = (
        when(col("size") > target_size / 4, 0)
        .when(col("size") > mean_size, 1)
        .otherwise(2)
    )
    df = materialize(
        df.withColumn("grade", when(isnull("shard"), size_tier).otherwise(-1)), "graded"
    )
    df = materialize(_with_prefix_sum(df, ["grade"], col("size")), "queued")

    tier_totals = dict(summarize(df, ["grade"], **sum_measures("size")).collect())
    for tier in sorted(tier_totals.keys() - {-1}):
        bounds = list(
            accumulate(_water_fill(_get_shard_sizes(df, num_shards), tier_totals[tier]))
        )[:-1]
        lower_bounds = F.filter(
            lit(bounds).cast("array<double>"),
            lambda x: x <= col("preceding") + col("size") / 2,
        )
        df = df.withColumn(
            "shard",
            when(col("grade") == tier, size(lower_bounds)).otherwise(col("shard")),
        )
    return df.drop("grade", "preceding")


def _get_shard_sizes(df: DataFrame, num_shards: int) -> list[int]:
    """Return the total ``size`` of each shard."""
    sizes = dict(summarize(df, ["shard"], **sum_measures("size")).collect())
    return [sizes.get(shard, 0) for shard in range(num_shards)]


def _water_fill(loads: Sequence[int], amount: int) -> list[float]:
    """Split ``amount`` into per-shard allocations that raise the lowest loads to a common level."""
    level = min(
        (cumulative_load + amount) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(level - load, 0.0) for load in loads]


def _with_prefix_sum(
    df: DataFrame, keys: Sequence[str], value: Column, rank: Column | int = 0
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``value`` in each group, ordered by ``rank`` and then by hash.

    The group-level window only processes one subtotal per section, so this scales to groups of any size.
    """
    row_hash = xxhash64("doc_id", "size")
    bucket_keys = [*keys, "section", "bucket"]
    section = rank * _FAN_OUT + pmod(shiftright(row_hash, 32), _FAN_OUT)
    df = df.withColumns(
        {"section": section, "bucket": pmod(row_hash, _FAN_OUT), "own": value}
    )
    buckets = summarize(df, bucket_keys, **sum_measures("own"))
    sections = _propagate_prefix_sum(
        summarize(buckets, bucket_keys[:-1], **sum_measures("own")), keys, ["section"]
    )
    buckets = _propagate_prefix_sum(buckets, bucket_keys[:-1], ["bucket"], sections)
    return _propagate_prefix_sum(df, bucket_keys, ["doc_id", "size"], buckets).drop(
        "section", "bucket", "own"
    )


def _propagate_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: list[str],
    parents: DataFrame | None = None,
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``own`` in each group plus the group's offset in ``parents``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.sum("own").over(window) - col("own")
    if parents is None:
        return df.withColumn("preceding", prefix_sum)
    joined = df.join(parents.select(*keys, "preceding"), list(keys))
    return joined.withColumn("preceding", col("preceding") + prefix_sum)
