"""Running NumPy and Arrow code inside tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Tool = TypeVar("Tool")

# Working arrays are some tens of times larger than their input. At this size they stay in the processor's cache.
SLICE_BYTES = 2**18


def slice_batches(
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """The rows of Arrow batches in order, in slices of at most ``max_bytes``. A larger row is a slice of its own."""
    for batch in batches:
        yield from _split_to_max_bytes(batch, max_bytes)
    # A worker may now lie idle for long, and Arrow would keep all the memory that the task ever needed.
    pa.default_memory_pool().release_unused()


def _split_to_max_bytes(rows: Rows, max_bytes: int) -> Iterator[Rows]:
    if len(rows) > 1 and rows.nbytes > max_bytes:
        half = len(rows) // 2
        yield from _split_to_max_bytes(rows.slice(0, half), max_bytes)
        yield from _split_to_max_bytes(rows.slice(half), max_bytes)
    elif len(rows):
        yield rows


def apply_sliced(
    function: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """The column that ``function`` computes, slice by slice, from ``column``. Other columns stay in the JVM."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, slice_batches(batches, max_bytes))

    run.__name__ = function.__name__
    return arrow_udf(run, return_type)(column)


class PerWorker(Generic[Tool]):
    """A tool that each Python worker builds once, from broadcast data of a fixed size, and keeps between tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[Any], Tool], data: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Tool:
        """This worker's tool."""
        shared = self._shared.value
        if "tool" not in shared:
            shared["tool"] = self._build(shared["data"])
        return shared["tool"]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in one array, and the lists' bounds in it. A null list has no values."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The reverse of ``list_parts``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binary values in one array, and the values' bounds in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The reverse of ``binary_parts``."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )
