"""Tests for the vectorized hashing kernels against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offerscore.llm.hashing import WHITE_SPACE, mix64, shingle_sets, unit_hashes
from offerscore.llm.ragged import RaggedArray
from offerscore.llm.winnowing import Winnowing
from tests.llm.support import get_shingles, split_words

PIECES = [
    "a",
    "b",
    "é",
    "\x00",
    "abcdefgh",
    "abcdefghabcdefgh",
    " ",
    " ",
    "\n",
    "\t",
    " ",
]
BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=30).map("".join), max_size=6
)


@settings(deadline=None, derandomize=True)
@given(BATCHES)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = unit_hashes(pa.array(["cut off", *texts], pa.string())[1:], WHITE_SPACE)
    expected = [split_words(text) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, expected))
    pairs = set(
        zip((word for words in expected for word in words), hashes.values.tolist())
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


@settings(deadline=None, derandomize=True)
@given(BATCHES, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, length):
    actual = (
        shingle_sets(unit_hashes(pa.array(texts, pa.string()), WHITE_SPACE), length)
        .to_lists()
        .to_pylist()
    )
    expected = [get_shingles(split_words(text), length) for text in texts]
    assert all(hashes == sorted(set(hashes)) for hashes in actual)
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=4),
    st.integers(1, 3),
    st.integers(0, 5),
)
def test_winnowing_selects_one_seed_per_window_at_a_consistent_offset(
    rows, anchor_size, max_offset
):
    window_size = anchor_size + max_offset
    flat = np.array([unit for row in rows for unit in row], np.int64)
    seeds = Winnowing(window_size, anchor_size).seeds(
        RaggedArray.from_sizes(mix64(flat), np.array(list(map(len, rows)), np.int64))
    )
    seed_offsets = [
        (tuple(flat[start : start + window_size]), position - start)
        for position, first, end in zip(seeds.positions, seeds.starts, seeds.ends)
        for start in range(first, end - window_size + 1)
    ]
    assert len(seed_offsets) == sum(max(len(row) - window_size + 1, 0) for row in rows)
    assert len(set(seed_offsets)) == len(dict(seed_offsets)) and all(
        0 <= offset <= max_offset for _, offset in seed_offsets
    )
