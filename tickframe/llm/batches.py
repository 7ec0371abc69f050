"""Helpers for work on Arrow batches inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Work on a text takes some tens of times its size, so batches are handled in slices of about this size.
_SLICE_BYTES = 1 << 20

_CELLS_PER_SEGMENT = 1 << 14


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold a bounded amount of text; a longer text is never cut."""
    for batch in batches:
        for start, end in compute_slice_bounds(pc.binary_length(batch[column])):
            yield batch.slice(start, end - start)


def compute_slice_bounds(sizes: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges whose ``sizes`` add up to about one slice."""
    numbers = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    return itertools.pairwise(
        [*np.unique(numbers, return_index=True)[1].tolist(), len(sizes)]
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and each one's bounds in them. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, which copies no data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sum_over_partitions(
    rows: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    cells: int,
) -> np.ndarray:
    """Add up the arrays of ``cells`` numbers that ``partial_sum`` makes of each partition.

    The arrays are summed segment by segment on the executors, so the caller receives one array however many
    partitions there are.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partial_sum(batches).ravel()
        for start in range(0, cells, _CELLS_PER_SEGMENT):
            if (segment := values[start : start + _CELLS_PER_SEGMENT]).any():
                yield _segment_to_batch(start, segment)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            totals[row["start"]] = totals.get(row["start"], 0) + np.frombuffer(
                row["cells"], row["kind"]
            ).astype(float)
        yield from itertools.starmap(_segment_to_batch, totals.items())

    schema = "start BIGINT, kind STRING, cells BINARY"
    summed = (
        rows.mapInArrow(segments, schema)
        .repartition("start")
        .mapInArrow(merged, schema)
    )
    total = np.zeros(cells)
    for start, kind, data in summed.collect():
        total[start : start + _CELLS_PER_SEGMENT] = np.frombuffer(data, kind)
    return total


def _segment_to_batch(start: int, segment: np.ndarray) -> pa.RecordBatch:
    """A segment as one row; counts travel in the narrowest type that holds them."""
    if (
        segment.min() >= 0
        and segment.max() < 2**32
        and np.array_equal(segment, np.floor(segment))
    ):
        segment = segment.astype(np.min_scalar_type(int(segment.max())))
    return pa.record_batch(
        {"start": [start], "kind": [segment.dtype.str], "cells": [segment.tobytes()]}
    )
