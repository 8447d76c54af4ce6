"""Arrow list columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def complete_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and components, as doubles, of the rows with exactly ``size`` components, all of them finite numbers."""
    starts = column.offsets.to_numpy()[:-1]
    full = column.is_valid().to_numpy(zero_copy_only=False) & (np.diff(column.offsets.to_numpy()) == size)
    rows = np.flatnonzero(full)
    values = column.values.to_numpy(zero_copy_only=False)  # null components become NaN
    matrix = values[starts[rows][:, None] + np.arange(size)].astype(np.float64).reshape(len(rows), size)
    finite = np.isfinite(matrix).all(axis=1)
    return rows[finite], matrix[finite]


def binary_matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of binary values of equal length as a matrix with a row for each."""
    if not len(column):
        return np.zeros((0, 0), kind)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], pa.binary())
