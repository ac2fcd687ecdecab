"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized batch processing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Create a view of the bytes of a string or binary column."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Create a ragged array from a numeric list column. Null lists become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def expand(self, codes: "Ragged") -> "Ragged":
        """Return ``codes`` with each code replaced by the row it indexes in this array."""
        gathered = self.take(codes.values)
        return Ragged(gathered.values, gathered.offsets[codes.offsets])

    def extended(self, other: "Ragged") -> "Ragged":
        """Return a copy with the rows of ``other`` appended."""
        offsets = np.append(self.offsets[:-1], other.offsets + len(self.values))
        return Ragged(np.append(self.values, other.values), offsets)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def followed_by(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to every row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return to_list_array(pa.array(self.values), self.offsets)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield row slices, ending each once it reaches ``target_size``. The last may be smaller."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(
            len(sizes), int(np.searchsorted(offsets, offsets[start] + target_size))
        )
        yield slice(start, stop)
        start = stop
