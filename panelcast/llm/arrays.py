"""Conversions between Arrow columns and flat NumPy arrays.

A ragged column is stored as a flat ``values`` array plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Bytes of text processed per slice. NumPy's temporary arrays are tens of times larger.
SLICE_BYTES = 2 * 1024**2


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    run_starts = find_run_offsets(values, offsets_to_row_indices(offsets))[:-1]
    return values[run_starts], np.searchsorted(run_starts, offsets)


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open ranges. ``touching`` also merges adjacent ranges."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] >= max_ends[:-1] + touching)
    return starts[np.append(0, gaps + 1)], max_ends[np.append(gaps, -1)]


def flat_values(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column to ``dtype`` values and offsets; nulls become empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from values and offsets; the inverse of :func:`flat_values`."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_offsets(offsets: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return row offsets that group whole rows into chunks of about ``chunk_size`` values."""
    return find_run_offsets(offsets[:-1] // chunk_size)


def iter_slices(
    column: pa.Array | pa.ChunkedArray, chunk_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_size`` bytes or list items, never splitting a row."""
    is_list = pa.types.is_list(column.type)
    offsets = column.offsets.to_numpy() if is_list else flat_values(column)[1]
    for start, end in pairwise(chunk_offsets(offsets, chunk_size).tolist()):
        yield slice(start, end)


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
