"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def iter_bytes(column: pa.Array) -> Iterator[bytes]:
    """Iterate over a string or binary column as bytes, treating nulls as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def iter_strings(column: pa.Array) -> Iterator[str]:
    """Iterate over a string column, treating nulls as empty strings."""
    return (data.decode(errors="replace") for data in iter_bytes(column))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def split_into_batches(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into balanced slices that exceed ``limit`` by less than their last item."""
    offsets = lengths_to_offsets(sizes)
    total = int(offsets[-1]) + 1
    starts = find_run_starts(offsets[:-1] * -(-total // limit) // total)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array whose rows are consecutive runs of ``values``."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )
