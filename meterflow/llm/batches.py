"""Conversions between Arrow list arrays and NumPy, for code that runs on executors."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Task = Callable[[Iterator], Iterator]


def releasing(task: Task) -> Task:
    """Wrap a task to release freed memory to the OS when done. A reused worker would otherwise hold it across stages.

    Arrow has its own memory pool, while NumPy arrays and long strings are allocated on the C heap.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list. The lists must be non-null."""
    return pc.list_value_length(lists).to_numpy()


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_rows(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to zero-padded matrix rows, truncated to `width` if given."""
    lengths = list_lengths(lists)
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices totalling about `target_size`. A slice's last item may push it over."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))
