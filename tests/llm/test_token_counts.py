"""Test chunked token counting against reference tokenizers run on the full text."""

from functools import cache, partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from offerscore.llm.queries import COUNTING_TOKENIZER
from offerscore.llm.segments import resolve_tokenizer_path
from offerscore.llm.token_counts import TokenCounter, count_tokens
from offerscore.llm.vocabularies import WORD_MARK, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    with_edge_case_ids,
)

PIECES = [
    "the",
    " cat",
    "'ll",
    "'",
    " ",
    "\n",
    " ",
    "é",
    "🙂",
    "12",
    "<|endoftext|>",
    "<|",
    "x" * 45,
    " " * 45,
]
PIECES += ["<s>", WORD_MARK, "中文"]
PIECE_MODEL = "piece_bpe_32k.model"
# Each entry is (tokenizer name, chunk_chars, overlap_chars).
TOKENIZER_CONFIGS = [
    (COUNTING_TOKENIZER, 30, 3),
    (COUNTING_TOKENIZER, 90, 60),
    ("word_bpe_49k.json", 70, 50),
]
TOKENIZER_CONFIGS += [(PIECE_MODEL, 30, 3), (PIECE_MODEL, 90, 60)]


@cache
def library(name):
    if name == PIECE_MODEL:
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    return partial(
        Tokenizer.from_file(resolve_tokenizer_path(name)).encode,
        add_special_tokens=False,
    )


@cache
def counter(name, chunk_chars, overlap_chars):
    return TokenCounter(
        read_vocabulary(resolve_tokenizer_path(name)), chunk_chars, overlap_chars
    )


def reference_token_count(name, text):
    return len(library(name)(text or ""))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PIECE_MODEL])
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            random_text(1, 30_000),
            "ab" * 30_000,
            " " * 40_000 + "x",
            "<|endoftext|>" * 3000,
        ]
    )
    actual = count_tokens(
        documents(spark, rows, "n_tokens"), resolve_tokenizer_path(name)
    ).collect()
    assert len(actual) == len(rows)
    assert [row.n_tokens for row in actual] == [
        reference_token_count(name, row.text) for row in actual
    ]
    assert_extra_columns_unchanged(actual)


@pytest.mark.parametrize("setup", TOKENIZER_CONFIGS)
@settings(deadline=None, derandomize=True, max_examples=150)
@given(st.lists(st.sampled_from(PIECES), min_size=8, max_size=120).map("".join))
def test_count_is_independent_of_chunk_boundaries(setup, text):
    assert counter(*setup).count_batch(pa.array([text])).to_pylist() == [
        reference_token_count(setup[0], text)
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PIECE_MODEL])
def test_overlap_widens_only_around_a_long_word(monkeypatch, name):
    token_counter = counter(name, 500, 80)
    chunk_sizes = []
    original_encode = token_counter._encode

    def encode_spy(text, start, end):
        chunk_sizes.append(end - start)
        return original_encode(text, start, end)

    monkeypatch.setattr(token_counter, "_encode", encode_spy)
    text = f"{random_text(1, 3000)} {'long' * 500} {random_text(2, 3000)}"
    assert token_counter.count_spliced(text) == reference_token_count(name, text)
    assert chunk_sizes[1] == chunk_sizes[-1] == 580 and 2000 < max(chunk_sizes) < 5000


def test_handles_empty_table_and_rejects_invalid_overlap(spark):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    assert count_tokens(empty_df, path).collect() == []
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(empty_df, path, chunk_chars=10, overlap_chars=10)


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        read_vocabulary("ranks.tiktoken")
