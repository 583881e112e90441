"""Utilities for ragged arrays, stored as a flat NumPy array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_ids(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. An empty row sums to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``budget``. Larger items get their own."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = int(np.searchsorted(offsets, offsets[start] + budget, side="right")) - 1
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def to_lists(values, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binaries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
