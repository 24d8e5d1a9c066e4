"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def batch_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value, which Spark transfers far more cheaply than rows or array elements."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column created by ``pack`` into flat values and offsets."""
    packed = column.cast(pa.large_binary())
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    return (
        np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype),
        (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize,
    )
