"""Winnowing (Schleimer et al., 2003): selects sparse fingerprints that copies of a passage are guaranteed to share.

Each sliding window of units selects its minimum-hash n-gram as its anchor (fingerprint). A seed is an anchor at a
specific position in a document. Selection depends only on the window's content, so identical windows have the
same anchor at the same relative position. Adjacent windows usually select the same seed.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offerscore.llm.hashing import ngram_start_mask, mix64, ngram_hashes
from offerscore.llm.ragged import RaggedArray

ANCHORS_TYPE = "array<struct<anchor: bigint, uses: int>>"
CONTEXTS_TYPE = "array<struct<anchor: bigint, lead: int, context: array<bigint>, starts: array<int>>>"

_POSITION_MASK = 2**32 - 1


class Seeds(NamedTuple):
    """Each document's anchors in order, with their positions and the spans covered by their windows."""

    anchors: RaggedArray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Winnowing:
    """Selects an anchor of ``anchor`` units from every sliding window of ``window`` units."""

    window: int
    anchor: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "An anchor needs at least one unit, and at most as many as the shortest repeat"
            )

    def seeds(self, units: RaggedArray) -> Seeds:
        """Select the seeds of a batch. Positions index into ``units.values``; ties go to the leftmost minimum."""
        hashes = ngram_hashes(units.values, self.anchor)
        minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes))
        width = 1
        ngrams_per_window = self.window - self.anchor + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        window_starts = np.flatnonzero(ngram_start_mask(units, self.window))
        selected = minima[window_starts] & _POSITION_MASK
        first = np.flatnonzero(np.diff(selected, prepend=-1))
        last = np.flatnonzero(np.diff(selected, append=-1))
        positions = selected[first]
        anchors = RaggedArray(
            hashes[positions], np.searchsorted(positions, units.offsets)
        )
        return Seeds(
            anchors, positions, window_starts[first], window_starts[last] + self.window
        )

    def anchors(self, units: RaggedArray) -> pa.Array:
        """Return each document's distinct anchors and their seed counts as ``ANCHORS_TYPE``."""
        sorted_anchors = self.seeds(units).anchors.sorted()
        is_first = sorted_anchors.differs_from_previous()
        distinct = sorted_anchors.where(is_first)
        counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
        return _build_struct_list_array(
            distinct.offsets, anchor=distinct.values, uses=counts.astype(np.int32)
        )

    def contexts(self, units: RaggedArray, target_anchors: np.ndarray) -> pa.Array:
        """Return the units around each seed whose anchor is in ``target_anchors``, as ``CONTEXTS_TYPE``.

        ``lead`` is the number of units before the anchor. Duplicate contexts within a document are merged into one
        entry with all their start positions, so a text of one repeated word produces a single entry.
        """
        seeds = self.seeds(units)
        selected = np.flatnonzero(np.isin(seeds.anchors.values, target_anchors))
        rows = seeds.anchors.rows_of(selected)
        starts = seeds.starts[selected]
        sizes = seeds.ends[selected] - starts
        indices = RaggedArray.ranges(starts, sizes)
        contexts = RaggedArray(units.values[indices.values], indices.offsets)
        digests = RaggedArray(
            mix64(contexts.values, indices.values - np.repeat(starts, sizes)),
            indices.offsets,
        ).sums()

        order = np.lexsort((digests, rows))
        grouped = RaggedArray(
            digests[order], np.searchsorted(selected, seeds.anchors.offsets)
        )
        group_starts = np.flatnonzero(grouped.differs_from_previous())
        first = order[group_starts]
        relative_starts = (starts - units.offsets[rows]).astype(np.int32)
        return _build_struct_list_array(
            np.searchsorted(group_starts, grouped.offsets),
            anchor=seeds.anchors.values[selected[first]],
            lead=(seeds.positions[selected[first]] - starts[first]).astype(np.int32),
            context=contexts.to_lists().take(first),
            starts=RaggedArray(
                relative_starts[order], np.append(group_starts, len(order))
            ).to_lists(),
        )


def _build_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
