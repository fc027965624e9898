"""Ragged array utilities for processing a batch of sequences with a few vectorised NumPy calls.

Sequences are stored in one flat array, where sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds (offsets into the flat array)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_sequences(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning 0 for empty ones. For boolean input, count the true values."""
    is_nonempty = np.diff(bounds) > 0
    totals = np.zeros(
        len(is_nonempty), np.int64 if values.dtype == bool else values.dtype
    )
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's distinct values in ascending order, along with the new bounds."""
    values = values.copy()
    for start, stop in itertools.pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[bounds[bounds < len(values)]] = True
    return values[is_first], lengths_to_bounds(sum_sequences(is_first, bounds))


def iter_chunks(bounds: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of whole sequences totalling at most ``chunk_size`` values.

    A sequence longer than ``chunk_size`` gets its own chunk.
    """
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def from_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of a string or binary column, which must not contain nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offset_dtype = (
        np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_dtype, column.offset + len(column) + 1)[
        column.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric list column, which must not contain nulls."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert the sequences to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack the sequences into a binary column, which Spark transfers without per-element overhead."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
