"""Vectorized 64-bit hashing of the words, lines and shingles in a batch of texts.

Two distinct words, lines or shingles collide with a probability of about 2**-64.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from offerscore.llm.ragged import RaggedArray

WHITE_SPACE = b" \t\n\v\f\r"
LINE_BREAKS = b"\r\n"

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64).view(
    np.int64
)


def mix64(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Apply the salted SplitMix64 mixing function to signed 64-bit integers."""
    bits = (values + np.multiply(salt, _INCREMENT)).view(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    return (bits ^ bits >> 31).view(np.int64)


def unit_bounds(
    texts: RaggedArray, separators: bytes
) -> tuple[RaggedArray, np.ndarray]:
    """Return unit start offsets (grouped by text) and end offsets. A unit is a maximal run of non-separator bytes."""
    content_table = bytes(byte not in separators for byte in range(256))
    is_content = np.frombuffer(texts.values.tobytes().translate(content_table), bool)
    continues_unit = np.zeros(len(is_content) + 1, bool)
    continues_unit[1:-1] = is_content[1:] & is_content[:-1]
    continues_unit[texts.offsets] = False
    starts = np.flatnonzero(is_content & ~continues_unit[:-1])
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        np.flatnonzero(is_content & ~continues_unit[1:]) + 1,
    )


def unit_hashes(texts: pa.Array, separators: bytes) -> RaggedArray:
    """Hash the units of each text in order, reading eight bytes at a time."""
    data = RaggedArray.from_bytes(texts)
    starts, ends = unit_bounds(data, separators)
    block_counts = (ends - starts.values + 7) >> 3
    blocks = RaggedArray.ranges(np.zeros_like(block_counts), block_counts)
    positions = np.repeat(starts.values, block_counts) + (blocks.values << 3)
    remaining = np.repeat(ends, block_counts) - positions
    int64_windows = np.ndarray(
        len(data.values), "<i8", data.values.tobytes() + bytes(8), strides=(1,)
    )
    block_hashes = mix64(
        int64_windows[positions] & _LOW_BYTES[np.minimum(remaining, 8)], remaining
    )
    return RaggedArray(RaggedArray(block_hashes, blocks.offsets).sums(), starts.offsets)


def ngram_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` units starting at each position, ignoring row boundaries."""
    padded = np.concatenate([units, np.zeros(length, np.int64)])
    hashes = units.copy()
    for offset in range(1, length):
        hashes *= _INCREMENT
        hashes += padded[offset : offset + len(units)]
    return mix64(hashes)


def ngram_start_mask(units: RaggedArray, length: int) -> np.ndarray:
    """Return a mask of the start positions where an n-gram of ``length`` units fits within its row."""
    tail_sizes = np.minimum(units.sizes, length - 1)
    mask = np.ones(len(units.values), bool)
    mask[RaggedArray.ranges(units.offsets[1:] - tail_sizes, tail_sizes).values] = False
    return mask


def shingle_sets(words: RaggedArray, length: int) -> RaggedArray:
    """Return each row's sorted, distinct shingles. A row shorter than ``length`` has one, and an empty row has none."""
    if length < 1:
        raise ValueError("A shingle needs at least one word")
    padding = np.where(words.sizes > 0, np.maximum(length - words.sizes, 0), 0)
    padded = RaggedArray.from_sizes(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        words.sizes + padding,
    )
    shingles = (
        RaggedArray(ngram_hashes(padded.values, length), padded.offsets)
        .where(ngram_start_mask(padded, length))
        .sorted()
    )
    return shingles.where(shingles.differs_from_previous())


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets. ``right`` must not be empty."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to the exact fraction of its decimal representation, so that 4/5 meets a threshold of 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(str(threshold))
