"""Ragged arrays: variable-length rows stored in one flat array, for vectorized NumPy operations over many texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build rows from a numeric Arrow list array. Nulls become empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def of_ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build one row of consecutive integers for each start and length."""
        rows = cls.of_lengths(starts, lengths)
        return rows.holding(
            np.repeat(starts - rows.starts, lengths) + np.arange(rows.offsets[-1])
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.starts)), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return self._replace(values=values)

    def ended_with(self, value: int) -> Self:
        """Return a copy with ``value`` appended to each row."""
        return self.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def positions(self, mask: np.ndarray) -> Self:
        """Return the flat indices of the values where ``mask`` is true, grouped by row."""
        indices = np.flatnonzero(mask)
        return self._make([indices, np.searchsorted(indices, self.offsets)])

    def where(self, mask: np.ndarray) -> Self:
        """Filter each row to the values where ``mask`` is true."""
        indices = self.positions(mask)
        return indices.holding(self.values[indices.values])

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        indices = self.of_ranges(
            self.offsets[row_indices],
            self.offsets[row_indices + 1] - self.offsets[row_indices],
        )
        return indices.holding(self.values[indices.values])

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Sum each row independently, so that adjacent rows cannot affect the result."""
        totals = np.zeros(len(self.starts), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.starts), [None, offsets, data]
        )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))
