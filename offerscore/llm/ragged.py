"""A batch of variable-length rows stored as two flat NumPy arrays, matching Arrow's list and string layout."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        return cls.from_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build one row of bytes per Arrow string or binary value. Nulls become empty rows."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build rows of consecutive integers with the given starts and sizes."""
        indices = cls.from_sizes(np.arange(sizes.sum()), sizes)
        return cls(
            indices.values + np.repeat(starts - indices.offsets[:-1], sizes),
            indices.offsets,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given indices into ``values``."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        result = RaggedArray(self.values.copy(), self.offsets)
        for index in np.flatnonzero(self.sizes > 1):
            result.row(index).sort()
        return result

    def differs_from_previous(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        mask = np.ones(len(self.values) + 1, bool)
        mask[1:-1] = self.values[1:] != self.values[:-1]
        mask[self.offsets] = True
        return mask[:-1]

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return np.diff(
            np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])[self.offsets]
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert the bytes of each row to one Arrow binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())
