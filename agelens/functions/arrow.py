"""Executor-side conversions between Arrow columns of equal-length lists and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array) -> np.ndarray:
    """Return a 2D NumPy view with one row per list in `column`, which must not be empty."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert `values` to an Arrow array with one element per row and one list level per additional axis."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column
