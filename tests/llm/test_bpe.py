"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from offerscore.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    RankQueue,
    audit_round_trip,
    decode,
    encode,
    read_ranks,
)
from offerscore.llm.queries import RANK_FILE
from offerscore.llm.segments import resolve_tokenizer_path
from offerscore.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    with_edge_case_ids,
)
from tests.support import physical_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def encoders(ranks):
    return Encoder(ranks), make_tiktoken_encoding(ranks)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, encoders):
    long_word = "".join(random.Random(0).choices("thein", k=60_000))
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            long_word,
            "a" * 30_001,
            " " * 5000 + "x",
            random_text(1, 20_000),
        ]
    )
    actual = decode(
        encode(documents(spark, rows, "token_ids", "decoded"), ranks), ranks
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == encoders[1].encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_extra_columns_unchanged(actual)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("ab'sdl 1é中.\n\t    　\u0085  \x1c🙂", max_size=40), max_size=5)
)
def test_mixed_letters_symbols_and_whitespace_match_tiktoken(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode_batch(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_code_points_from_all_unicode_planes_match_tiktoken(encoders):
    encoder, reference = encoders
    text = "".join(
        f"{chr(point)}'s "
        for point in range(0, 0x110000, 61)
        if not 0xD800 <= point < 0xE000
    )
    assert encoder.encode_batch(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


@pytest.mark.parametrize("seed", range(10))
def test_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [bytes(chars) for size in (2, 3, 4) for chars in product(b"ab", repeat=size)],
        20,
    )
    shuffled_ranks = BYTE_RANKS | dict(
        zip(tokens, rng.sample(range(256, 3000), len(tokens)))
    )
    texts = ["".join(rng.choices("ab", k=rng.randrange(1, 60))) for _ in range(100)]
    expected = list(map(make_tiktoken_encoding(shuffled_ranks).encode_ordinary, texts))
    assert Encoder(shuffled_ranks).encode_batch(pa.array(texts)).to_pylist() == expected


def test_queue_orders_by_rank_then_position():
    queue = RankQueue(70_000)
    entries = [(69_999, 0), (256, 7), (255, 9), (256, 3), (0, 5)]
    for entry in entries:
        queue.push(*entry)
    assert (
        list(queue.drain()) == sorted(entries)
        and not queue.summary
        and not any(queue.leaves)
    )


def test_decode_returns_empty_for_null_and_rejects_unknown_ids(spark):
    tokens_df = local_table(spark, [(None,), ([0xC3],)], "token_ids array<int>")
    assert [row.decoded for row in decode(tokens_df, BYTE_RANKS).collect()] == [
        b"",
        b"\xc3",
    ]
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode(
            local_table(spark, [([256],)], "token_ids array<int>"),
            BYTE_RANKS | {b"ab": 257},
        ).collect()


def test_handles_empty_input_without_shuffle_and_rejects_incomplete_vocabulary(
    spark, capsys
):
    encoded = encode(spark.range(0).selectExpr("string(id) AS text"), BYTE_RANKS)
    assert decode(
        encoded, BYTE_RANKS
    ).collect() == [] and "Exchange" not in physical_plan(encoded, capsys)
    assert audit_round_trip(encoded, BYTE_RANKS).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        encode(encoded, {b"a": 0})
