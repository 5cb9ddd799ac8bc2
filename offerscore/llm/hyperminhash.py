"""HyperMinHash sketches (Yu and Weber, 2020) for a batch of sets: 512 bytes each, regardless of set size.

A set's hashes are partitioned into buckets. A 16-bit register encodes the minimum hash of its bucket in
floating-point form: the leading-zero count and the first bits after the leading one. A register value of 0 marks
an empty bucket.
"""

import numpy as np
import pyarrow as pa

from offerscore.llm.hashing import mix64
from offerscore.llm.ragged import RaggedArray

BUCKETS = 256
MANTISSA_BITS = 10
# Probability that two sets exactly at the threshold share no LSH band. It drops quickly above the threshold.
FALSE_NEGATIVE_RATE = 1e-5
# Candidates are still verified if their estimate is up to this many standard deviations below the threshold.
TOLERANCE = 5

_VALUE_BITS = 53
_OCTAVES = 2.0 ** -np.arange(32)
# For each bucket, the fixed random order in which to probe the others when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
).astype(np.uint8)


def sketch(sets: RaggedArray) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes."""
    n_sets = len(sets.sizes)
    empty_value = 1 << _VALUE_BITS
    flat_buckets = np.repeat(np.arange(n_sets) * BUCKETS, sets.sizes) + (
        sets.values & BUCKETS - 1
    )
    minima = np.full(n_sets * BUCKETS, empty_value)
    np.minimum.at(
        minima, flat_buckets, (sets.values >> 64 - _VALUE_BITS) & empty_value - 1 | 1
    )
    fractions, bit_lengths = np.frexp(minima)
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int64)
    leading_zeros = _VALUE_BITS - bit_lengths
    return (
        ((leading_zeros + 1) << MANTISSA_BITS | mantissas)
        .astype("<u2")
        .reshape(n_sets, BUCKETS)
    )


def pack(registers: np.ndarray) -> pa.Array:
    """Serialize each sketch to a binary value."""
    return RaggedArray(
        registers.ravel(), np.arange(len(registers) + 1) * BUCKETS
    ).to_binary()


def unpack_registers(sketches: pa.Array) -> np.ndarray:
    """Deserialize packed sketches into their registers."""
    return RaggedArray.from_bytes(sketches).values.view("<u2").reshape(-1, BUCKETS)


def band_width(threshold: float) -> int:
    """Return the most registers per band that keep misses at the threshold within ``FALSE_NEGATIVE_RATE``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> RaggedArray:
    """Hash each LSH band of each sketch. Empty buckets are densified first, or all small sets would collide."""
    densified = registers.astype(np.int64)
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    n_bands = BUCKETS // width
    hashes = mix64(densified, np.arange(BUCKETS))[:, : n_bands * width]
    return RaggedArray(
        hashes.reshape(-1, width).sum(axis=1), np.arange(len(registers) + 1) * n_bands
    )


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of a query set to each candidate, correcting for chance register collisions."""
    matches = np.count_nonzero((candidates == query) & (query > 0), axis=1)
    collisions = expected_collisions(query_size, candidate_sizes)
    return (matches - collisions) / (
        np.count_nonzero(candidates | query, axis=1) - collisions
    )


def expected_collisions(query_size: int, candidate_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed, with rate equal to the set size per bucket. The
    mantissa divides each power-of-two range into equal intervals, and two minima collide if they fall in the same one.
    """
    rate = query_size / BUCKETS
    rates = candidate_sizes / BUCKETS
    joint_survival = np.exp(-np.outer(rate + rates, _OCTAVES))
    interval_widths = _OCTAVES[1:] / 2**MANTISSA_BITS
    return (
        BUCKETS
        * rate
        * rates
        / (rate + rates)
        * (np.diff(joint_survival, axis=1) @ interval_widths)
    )


def min_candidate_similarity(threshold: float) -> float:
    """Return the lowest similarity estimate worth verifying. A two-register margin covers the skew near 1."""
    return (
        threshold
        - TOLERANCE * (threshold * (1 - threshold) / BUCKETS) ** 0.5
        - 2 / BUCKETS
    )
