"""Metric-space similarity join of shingle sets, based on Jacox and Samet, "Metric space similarity joins" (2008).

The Jaccard distance d = 1 - similarity satisfies the triangle inequality. Each region samples a few pivots, and each
member is assigned to the Voronoi cell of the nearest one, its *home* cell. If x and y are within the radius r and x is
assigned to pivot p, then d(y, p) exceeds the distance from y to its own pivot by at most 2r. So y is also replicated to
every earlier cell whose window of that width contains it, which puts every matching pair, or *link*, within one cell.
The cells are then partitioned recursively until they are small or too dense to split.

Members that share a *mark*, such as two replicas in the same cell, are compared in another region and skipped in this
one. Every link is therefore found exactly once.

A dense region is a cluster of near-duplicates, whose link count is quadratic in its size. Unless link counts are
requested, the members within the radius of its central pivot are attached to that pivot without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when, xxhash64

from matinee.llm.batches import unpack_list_array
from matinee.operators.frames import summarize, union_all
from matinee.operators.skew import HotKeys, find_hot_keys, join_lookup
from matinee.sources.scratch import materialize

_NUM_PIVOTS = 8
# Up to this many members, all-pairs comparison costs no more than computing the distances to the pivots.
_SMALL_REGION_SIZE = 32
# A split must leave at most this fraction of a region's comparisons, which keeps the recursion shallow.
_MAX_REMAINING_WORK = 0.6
# Floating-point error must neither narrow a window nor widen the radius.
_DISTANCE_TOLERANCE = 1e-9
_MAX_MATRIX_CELLS = 2**22
_MEMBER_COLUMNS = ("region", "digest", "n_shingles", "reach", "marks")


def join_regions(
    members: DataFrame,
    sets: DataFrame,
    min_percent: int,
    count_links: bool,
    task_sets: int,
    task_shingles: int,
) -> DataFrame:
    """Find the connected sets within each region, without materializing their links as pairs.

    Args:
        members: ``region``, ``digest``, ``n_shingles``, ``reach`` and ``marks``, from ``assign_candidate_regions``.
        sets: ``digest``, ``shingles`` and ``copies``, the number of documents that have the set.
        min_percent: The minimum Jaccard similarity, in percent, for two sets to be linked.
        count_links: Whether to find every link, even between sets that are already known to be connected.
        task_sets: The approximate maximum number of sets compared at once.
        task_shingles: The approximate maximum number of shingles compared at once.

    Returns:
        For each set and leaf region in which it has links: its ``digest``, the digest of its connected component's
        representative in that region (``root``), and the number of linked documents found there (``n_links``).
    """
    leaf_regions = []
    while True:
        members = materialize(members, "members")
        [hot_keys] = find_hot_keys(members, "region")
        sizes = summarize(
            members, ["region"], n_members="count(1)", region_shingles="sum(n_shingles)"
        )
        members = materialize(_with_region(members, sizes, hot_keys), "regions")
        small_regions = members.filter(f"n_members <= {_SMALL_REGION_SIZE}")
        leaf_regions.append(
            small_regions.selectExpr(
                "*", "0 home", "string(NULL) root", "0L n_joined", "0L joined_shingles"
            )
        )
        large_regions = members.filter(f"n_members > {_SMALL_REGION_SIZE}")
        if large_regions.isEmpty():
            break
        assigned = _assign_voronoi_cells(
            large_regions, sets, 1 - min_percent / 100, hot_keys
        )
        assigned = materialize(
            assigned.withColumn("root", when(lit(not count_links), col("root"))),
            "cells",
        )
        with_stats = _with_region(assigned, _compute_split_stats(assigned), hot_keys)
        unsplit_work = "(pow(n_members, 2) - pow(n_joined, 2))"
        should_split = expr(
            f"work < {_MAX_REMAINING_WORK} * {unsplit_work} AND largest_cell < n_members"
        )
        leaf_regions.append(with_stats.filter(~should_split))
        members = _cells_to_regions(with_stats.filter(should_split))

    members = materialize(
        union_all(leaf_regions).filter("n_members > 1"), "final-regions"
    )
    with_shingles = members.filter("n_joined < n_members").join(
        sets.select("digest", "shingles", "copies"), "digest"
    )
    tiles = (
        _tile_regions(with_shingles, task_sets, task_shingles)
        .repartition("region")
        .sortWithinPartitions("region", "digest")
    )
    matches = tiles.mapInArrow(
        _make_region_joiner(min_percent), "digest string, root string, n_links long"
    )
    return union_all([matches, members.select("digest", "root").dropna()])


def _with_region(
    members: DataFrame, regions: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return join_lookup(members, regions, "region", "inner", hot_keys, "digest")


def _jaccard_distance_sql(a: str, b: str) -> str:
    return f"2 - (size({a}) + size({b})) / size(array_union({a}, {b}))"


def _assign_voronoi_cells(
    members: DataFrame, sets: DataFrame, radius: float, hot_keys: HotKeys
) -> DataFrame:
    """Assign members to Voronoi cells by their distances to the region's pivots.

    Adds ``home``, the index of the nearest pivot; ``cells``, the home cell plus the earlier cells whose window contains
    the member; and ``root``, the digest of the nearest pivot if it is within the radius.
    """
    with_shingles = materialize(
        members.join(sets.select("digest", "shingles"), "digest"), "crowded"
    )
    window = 2 * radius + _DISTANCE_TOLERANCE
    distances = expr(
        f"transform(pivots, pivot -> {_jaccard_distance_sql('shingles', 'pivot.shingles')})"
    ).alias("distances")
    with_distances = _with_region(
        with_shingles, _select_pivots(with_shingles, window), hot_keys
    ).select(*members.columns, "pivots", distances)
    with_home_cell = with_distances.withColumn(
        "home", expr("int(array_position(distances, array_min(distances))) - 1")
    )
    return with_home_cell.selectExpr(
        "* EXCEPT (pivots, distances)",
        f"filter(sequence(0, home), cell -> distances[cell] - distances[home] <= {window}) AS cells",
        f"if(distances[home] <= {radius - _DISTANCE_TOLERANCE}, pivots[home].digest, NULL) AS root",
    )


def _select_pivots(members: DataFrame, window: float) -> DataFrame:
    """Select each region's ``pivots``: its most central member first, then one sample from each of several hash buckets."""
    mean_size = "(region_shingles / n_members)"
    overlap = f"least(reach, {mean_size})"
    central_candidate = f"struct(-1L AS lot, {overlap} / (n_shingles + {mean_size} - {overlap}) AS merit)"
    random_candidate = (
        f"struct(pmod(xxhash64(region, digest), {_NUM_PIVOTS}) AS lot, 0D AS merit)"
    )
    candidates = members.selectExpr(
        "*", f"inline(array({central_candidate}, {random_candidate}))"
    )
    best_candidate = (
        "max_by(struct(lot, digest, shingles), struct(merit, xxhash64(digest, region)))"
    )
    bucket_pivots = summarize(candidates, ["region", "lot"], pivot=best_candidate)
    region_pivots = summarize(
        bucket_pivots, ["region"], drawn="sort_array(collect_list(pivot))"
    )
    # Drop pivots this close to an earlier one: their whole cell would lie within the earlier pivot's window.
    is_close = (
        f"{_jaccard_distance_sql('pivot.shingles', 'earlier.shingles')} <= {window}"
    )
    is_needed = f"NOT exists(slice(drawn, 1, i), earlier -> {is_close})"
    return region_pivots.selectExpr(
        "region", f"filter(drawn, (pivot, i) -> {is_needed}) AS pivots"
    )


def _compute_split_stats(assigned: DataFrame) -> DataFrame:
    """Compute each region's comparison cost after a split (``work``) and the size of its largest cell.

    Also counts the members and shingles that are attached to the region's first pivot.
    """
    is_joined = "cell = home AND root IS NOT NULL"
    cell_stats = summarize(
        assigned.withColumn("cell", explode("cells")),
        ["region", "cell"],
        members="count(1)",
        joined=f"count_if({is_joined})",
        shingles=f"sum(if({is_joined}, n_shingles, 0))",
    )
    return summarize(
        cell_stats,
        ["region"],
        work="sum(pow(members, 2) - pow(joined, 2))",
        n_joined="sum(if(cell = 0, joined, 0))",
        joined_shingles="sum(if(cell = 0, shingles, 0))",
        largest_cell="max(members)",
    )


def _cells_to_regions(assigned: DataFrame) -> DataFrame:
    """Turn each cell into a new region, and append its id to the ``marks`` of the members replicated into it."""
    cells = assigned.withColumn("cell", explode("cells")).withColumn(
        "region", xxhash64("region", "cell")
    )
    return cells.withColumn(
        "marks", expr("if(cell = home, marks, array_append(marks, region))")
    ).select(*_MEMBER_COLUMNS)


def _tile_regions(members: DataFrame, task_sets: int, task_shingles: int) -> DataFrame:
    """Split each leaf region into blocks of half the task size, and emit one region per pair of blocks to compare.

    Members attached to the first pivot go into separate blocks, which are paired only with the ``open`` blocks of
    unattached members.
    """

    def block_count_sql(n_sets: str, n_shingles: str) -> str:
        return f"ceil(least(2 * greatest(({n_sets}) / {task_sets}, ({n_shingles}) / {task_shingles}), {n_sets}))"

    with_block_counts = members.selectExpr(
        "*",
        "root IS NOT NULL AND home = 0 AS is_joined",
        f"{block_count_sql('n_members - n_joined', 'region_shingles - joined_shingles')} AS open",
        f"{block_count_sql('n_joined', 'joined_shingles')} AS joined",
    )
    block_pairs = with_block_counts.selectExpr(
        "*",
        "if(is_joined, open + pmod(xxhash64(digest), joined), pmod(xxhash64(digest), open)) AS own",
        "explode(sequence(0, if(is_joined, open, open + joined) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "xxhash64(region, least(own, other), greatest(own, other)) AS region",
        "digest",
        "if(own = other, marks, array_append(marks, xxhash64(own, region))) AS marks",
        "shingles",
        "copies",
    )


def _make_region_joiner(min_percent: int) -> Callable:
    """Return a ``mapInArrow`` function that compares all pairs of members, one region at a time."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_split_batches_by_region(batches), itemgetter(0)):
            members = pa.concat_batches([part for _, part in parts])
            sizes = members["shingles"].value_lengths().to_numpy().astype(np.int64)
            overlaps = _intersection_sizes(members["shingles"])
            is_similar = 100 * overlaps >= min_percent * (
                sizes[:, None] + sizes - overlaps
            )
            adjacency = (
                is_similar
                & (_intersection_sizes(members["marks"]) == 0)
                & ~np.eye(len(members), dtype=bool)
            )
            n_links = adjacency @ members["copies"].to_numpy()
            roots = members["digest"].take(_find_component_roots(adjacency))
            yield pa.record_batch(
                {"digest": members["digest"], "root": roots, "n_links": n_links}
            ).filter(n_links > 0)

    return join_partition


def _split_batches_by_region(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        regions, starts = np.unique(batch["region"].to_numpy(), return_index=True)
        for region, (start, end) in zip(
            regions, pairwise([*starts, len(batch)]), strict=True
        ):
            yield region, batch.slice(start, end - start)


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of bounded size.

    Only the off-diagonal entries are meaningful.
    """
    values, offsets = unpack_list_array(sets)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = np.repeat(np.arange(len(sets)), np.diff(offsets))[is_shared]
    columns = np.cumsum(counts > 1)[codes[is_shared]] - 1
    n_shared = np.count_nonzero(counts > 1)
    width = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, n_shared, width):
        in_block = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sets), min(width, n_shared - start)), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each member's connected component."""
    roots = np.arange(len(adjacency))
    while (
        min_labels := np.where(adjacency, roots, roots[:, None])
        .min(axis=1)
        .clip(max=roots)
    ).sum() < roots.sum():
        roots = min_labels[min_labels]
    return roots
