"""Text segmentation and caching, so a byte-level tokenizer processes each distinct word only once per task."""

import os
from collections.abc import Iterable, Sequence
from itertools import filterfalse

import numpy as np
import pyarrow as pa

from offerscore.llm.ragged import RaggedArray

MAX_CACHE_BYTES = 160 * 2**20
# Approximate memory cost: fixed overhead per entry, and bytes per character including its tokens.
_ENTRY_BYTES, _CHAR_BYTES = 130, 5


class BoundedCache(dict):
    """A per-task cache of results keyed by string. All entries are evicted when it is full."""

    used_bytes = 0

    def make_room(self) -> None:
        """Clear the cache if it exceeds ``MAX_CACHE_BYTES``. Call this between batches."""
        if self.used_bytes > MAX_CACHE_BYTES:
            self.clear()
            self.used_bytes = 0

    def missing(self, keys: Iterable[str]) -> list[str]:
        """Return the distinct keys that are not cached."""
        return list(dict.fromkeys(filterfalse(self.__contains__, keys)))

    def learn(self, keys: Sequence[str], values: Iterable) -> None:
        """Cache a value for each key and update the estimated memory usage."""
        self.update(zip(keys, values, strict=True))
        self.used_bytes += _ENTRY_BYTES * len(keys) + _CHAR_BYTES * sum(map(len, keys))


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return os.path.join(folder, filename)


def distinct_segments(texts: pa.Array) -> tuple[list[str], RaggedArray]:
    """Split and dictionary-encode the texts, returning the distinct segments and each text's indices into them.

    Texts are split before a space that follows a visible character. The byte-level split pattern never matches or
    looks across such a boundary, so a text's tokens are the concatenation of its segments' tokens.
    """
    data, offsets = RaggedArray.from_bytes(texts)
    spaces = np.flatnonzero(data[3:] == 0x20) + 3
    # In UTF-8, non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    is_unsafe = (
        (data[spaces - 1] <= 0x20)
        | (data[spaces - 2] == 0xC2)
        | np.isin(data[spaces - 3], (0xE1, 0xE2, 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~is_unsafe]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = RaggedArray(data, boundaries).to_binary().dictionary_encode()
    distinct = [
        segment.decode(errors="replace")
        for segment in segments.dictionary.to_numpy(zero_copy_only=False)
    ]
    return distinct, RaggedArray(
        segments.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )
