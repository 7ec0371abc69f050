"""Embeddings as rows and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickframe.frames import aggregate
from tickframe.session import materialize

# NaN sorts above infinity, so it fails the comparison too.
IS_VALID_VECTOR = """coalesce(vec_id IS NOT NULL
    AND size(array_compact(embedding)) = size(embedding)
    AND array_max(embedding) < double('Infinity') AND array_min(embedding) > double('-Infinity')
    AND (array_max(embedding) != 0 OR array_min(embedding) != 0), false)"""


def count_blocks_by_dimension(
    vectors: DataFrame, rows_per_block: int, name: str
) -> DataFrame:
    """For each ``dimension`` how many blocks its vectors fill, as the column ``name`` of a stored table."""
    return materialize(
        aggregate(
            vectors, ["dimension"], **{name: f"ceil(count(*) / {rows_per_block})"}
        )
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix of doubles."""
    return (
        pc.list_flatten(lists)
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(lists), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Non-zero rows scaled to length 1, also where their squares would overflow or vanish."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
