"""Exact item co-occurrence counts, computed as a sparse matrix product."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matinee.operators.frames import summarize


def count_cooccurrences(
    memberships: DataFrame, member_col: str, item_col: str, batches_per_chunk: int = 10
) -> DataFrame:
    """Return ``item``, ``other_item`` and the ``shared`` member count for each item pair with a member in common.

    Each pair appears in both directions, and an item paired with itself gives its own member count.

    Items must be non-null strings from a bounded catalog, such as movies; the number of members is unbounded. Each
    member is aggregated to a set of items, which cannot exceed the catalog size however active the member is. Each
    task then multiplies its part of the member-item matrix by its transpose, one item at a time, and emits only
    the non-zero partial counts. Item pairs are never exploded into rows per member.
    """
    item_sets = summarize(
        memberships, [member_col], items=f"collect_set({item_col})"
    ).select("items")
    partial_counts = item_sets.mapInArrow(
        _make_cooccurrence_counter(batches_per_chunk),
        "item string, other_item string, shared long",
    )
    return summarize(partial_counts, ["item", "other_item"], shared="sum(shared)")


def _make_cooccurrence_counter(batches_per_chunk: int) -> Callable:
    """Build the ``mapInArrow`` closure. Spark serializes it by value, so executors need not import this package."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            item_sets = pa.concat_arrays([batch.column(0) for batch in chunk])
            encoded = item_sets.flatten().dictionary_encode()
            items = encoded.dictionary
            codes = encoded.indices.to_numpy()
            encoded_sets = pa.ListArray.from_arrays(item_sets.offsets, encoded.indices)
            members_by_item = pc.list_parent_indices(encoded_sets).to_numpy()[
                np.argsort(codes, kind="stable")
            ]
            for item, member_indices in zip(
                items, np.split(members_by_item, np.cumsum(np.bincount(codes)))
            ):
                counts = np.bincount(
                    encoded_sets.take(member_indices).flatten().to_numpy()
                )
                other_codes = np.flatnonzero(counts)
                columns = [
                    pa.repeat(item, len(other_codes)),
                    items.take(other_codes),
                    counts[other_codes],
                ]
                yield pa.record_batch(columns, ["item", "other_item", "shared"])

    return count_pairs
