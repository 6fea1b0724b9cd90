"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration, every
node merges into the nearby node with the lowest random priority. Each iteration removes a constant fraction of the
nodes regardless of topology, so even a long chain converges in a logarithmic number of iterations, and fully contracted
components drop out. Here "nearby" means connected within one chunk of edges, so small graphs finish in one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from matinee.operators.frames import summarize
from matinee.operators.skew import find_hot_keys, join_lookup
from matinee.sources.scratch import materialize

_MERGE_PROPOSAL_SCHEMA = "node string, target string, priority long"


def connected_components(edges: DataFrame, batches_per_chunk: int = 50) -> DataFrame:
    """Label every node that has an edge with the smallest node ID in its component.

    Args:
        edges: Edge list with non-null string columns ``a`` and ``b``. Direction and duplicates are ignored.
        batches_per_chunk: Number of Arrow batches of edges that a task holds in memory at a time.

    Returns:
        A DataFrame with ``node``, ``component`` and ``component_size``.
    """
    edges = materialize(edges.hint("rebalance"), "edges")
    merge_maps = []
    for iteration in count():
        proposals = edges.mapInPandas(
            _make_merge_proposer(iteration, batches_per_chunk), _MERGE_PROPOSAL_SCHEMA
        )
        merge_maps.append(
            materialize(
                summarize(proposals, ["node"], target="min_by(target, priority)"),
                "merges",
            )
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]), "edges")
        if edges.isEmpty():
            break

    # Later merge maps are smaller, so compose them in reverse order.
    root_map = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        joined = _look_up(merge_map, root_map.toDF("target", "next_target"), "left")
        root_map = materialize(
            joined.selectExpr("node", "ifnull(next_target, target) AS target"), "merges"
        )
    components = summarize(
        root_map, ["target"], component="min(node)", component_size="count(1)"
    )
    return _look_up(root_map, components, "inner").drop("target")


def _look_up(merge_map: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    [hot_keys] = find_hot_keys(merge_map, "target")
    return join_lookup(merge_map, lookup_df, "target", how, hot_keys, "node")


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace both endpoints with their merge targets, then drop self-loops and duplicate edges."""
    hot_a, hot_b = find_hot_keys(edges, "a", "b")
    edges = join_lookup(edges, merge_map.toDF("a", "new_a"), "a", "inner", hot_a, "b")
    edges = join_lookup(edges, merge_map.toDF("b", "new_b"), "b", "inner", hot_b, "a")
    remaining_edges = edges.where("new_a != new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _make_merge_proposer(iteration: int, batches_per_chunk: int) -> Callable:
    """Build a ``mapInPandas`` function that maps each node to the lowest-priority node connected to it in its chunk.

    The function is a closure, which Spark serializes by value, so executors do not need to import this package.
    """

    def propose_merges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
            priority = pd.util.hash_array(nodes, hash_key=f"{iteration:016d}").view(
                "int64"
            )
            priority_order = np.argsort(priority)
            a, b = np.argsort(priority_order)[endpoints].reshape(-1, 2).T
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            target = priority_order[root]
            yield pd.DataFrame(
                {
                    "node": nodes[priority_order],
                    "target": nodes[target],
                    "priority": priority[target],
                }
            )

    return propose_merges
