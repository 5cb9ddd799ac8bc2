"""Distinct values and their row counts, serialized into a single binary field for shuffling.

Shuffling one binary field per chunk is far cheaper than shuffling one row per value, and a frequently
repeated value takes a single entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Each serialized entry is two doubles: the value and its count.
_PACKED_VALUE_BYTES = 16


class ValueCounts(NamedTuple):
    """Distinct ``values`` in ascending order, with the row count of each."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> ValueCounts:
        """Count the occurrences of each distinct finite value."""
        return cls(*np.unique(values[np.isfinite(values)], return_counts=True))

    @classmethod
    def merge(cls, serialized_counts: Iterable[bytes]) -> ValueCounts:
        """Deserialize and merge value counts, which may arrive in any order."""
        values, counts = np.frombuffer(b"".join(serialized_counts)).reshape(-1, 2).T
        distinct_values, inverse_indices = np.unique(values, return_inverse=True)
        return cls(
            distinct_values, np.bincount(inverse_indices, counts, len(distinct_values))
        )

    @property
    def rows(self) -> int:
        """The total row count."""
        return int(self.counts.sum())

    def pack(self) -> bytes:
        """Serialize to the binary format that ``merge`` reads."""
        return np.column_stack(self).astype(float).tobytes()

    def pack_parts(self, start_indices: np.ndarray) -> pa.Array:
        """Split the value counts at the ascending ``start_indices`` and serialize each slice."""
        offsets = (
            np.append(start_indices, len(self.values)).astype(np.int32)
            * _PACKED_VALUE_BYTES
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(start_indices),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.pack())],
        )

    def at_ranks(self, ranks: Sequence[float] | np.ndarray) -> np.ndarray:
        """Return the values at the given one-based row ranks, ranking rows in ascending order."""
        return self.values[np.searchsorted(self.counts.cumsum(), ranks)]

    def rows_below(self, thresholds: np.ndarray) -> np.ndarray:
        """Return the number of rows below each threshold, counting ties as half."""
        cumulative_counts = np.concatenate([[0], self.counts.cumsum()])
        return (
            sum(
                cumulative_counts[np.searchsorted(self.values, thresholds, side)]
                for side in ("left", "right")
            )
            / 2
        )

    def estimated_ranks(self, values: np.ndarray) -> np.ndarray:
        """Estimate the number of rows at or below each value by interpolation; monotonically non-decreasing."""
        return np.interp(values, self.values, self.counts.cumsum()).astype(np.int64)

    def thinned(self, max_size: int) -> ValueCounts:
        """Downsample to at most ``max_size`` values, evenly spaced by rank.

        Each dropped value's count is added to the next retained value, so the cumulative count at any
        value decreases by less than ``rows / max_size`` and never increases.
        """
        if len(self.values) <= max_size:
            return self
        cumulative_counts = self.counts.cumsum()
        sample_indices = np.unique(
            np.searchsorted(
                cumulative_counts,
                np.linspace(0, cumulative_counts[-1], max_size + 1)[1:],
            )
        )
        return ValueCounts(
            self.values[sample_indices],
            np.diff(cumulative_counts[sample_indices], prepend=0),
        )
