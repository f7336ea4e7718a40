"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20x the size of the input text; at this slice size they still fit in the CPU cache.
SLICE_BYTES = 2**20


def iter_byte_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def concat_bytes(values: pa.Array, suffix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Append ``suffix`` to each value and return the concatenated bytes and offsets. Nulls are treated as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    if suffix:
        binary = pc.binary_join_element_wise(
            binary, pa.scalar(b"", binary.type), pa.scalar(suffix, binary.type)
        )
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ascending offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Sorting is several times faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[find_run_starts(sorted_values)]
