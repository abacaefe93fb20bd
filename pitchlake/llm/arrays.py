"""Flat NumPy representations of string and list columns for vectorized processing in tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2**64 / golden ratio). Use the product's high bits as the hash.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray:
    """Array of variable-length rows: row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a ragged byte array from a string or binary column. Nulls become empty rows."""
        array = _combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray, fill_value: int = -1) -> Self:
        """Create a ragged array from a numeric list column. Null lists become empty rows."""
        array = _combine_chunks(column)
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().fill_null(fill_value).to_numpy(),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def as_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def as_lists(self) -> pa.Array:
        """Convert numeric rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def codes(self) -> np.ndarray:
        """Dictionary-encode rows of bytes. Equal rows share a code in ``[0, len(self))``."""
        return self.as_binary().dictionary_encode().indices.to_numpy().astype(np.int64)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, plus the end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_batch_slices(row_sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Slice consecutive rows into batches that exceed ``target_size`` by at most their last row."""
    offsets = find_run_offsets(lengths_to_offsets(row_sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset, including one past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
