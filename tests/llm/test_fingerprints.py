"""Tests for Order MinHash fingerprints: parity with a reference implementation and sensitivity to edits."""

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql.functions import col

from offerscore.llm.fingerprints import (
    WORD_BREAK,
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprint,
)
from offerscore.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    with_edge_case_ids,
    random_words,
)
from tests.support import physical_plan


def spark_hash(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` of the values as an unsigned integer."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def reference_fingerprint(text, config):
    """For each component, rank the occurrence-numbered k-mers and hash the first ``tuple_size`` in text order."""
    tokens = [
        token.encode()
        for token in re.split(WORD_BREAK, text or "", flags=re.ASCII)
        if token
    ]
    starts = range(max(len(tokens) - config.kmer_words + 1, 1))
    kmers = [spark_hash(*tokens[start : start + config.kmer_words]) for start in starts]
    counts, entries = Counter(), []
    for position, kmer in enumerate(kmer >> 32 << 32 for kmer in kmers):
        occurrence_hash = (
            spark_hash(kmer.to_bytes(8, "little"), counts[kmer].to_bytes(4, "little"))
            if counts[kmer]
            else kmer
        )
        entries.append(occurrence_hash >> 32 << 32 | position)
        counts[kmer] += 1
    components = []
    for index in range(config.components):
        origin = 2**64 * index // config.components - 2**63
        ranked = (
            sorted(entries, key=lambda entry: (entry - origin) % 2**64)
            * config.tuple_size
        )
        positions = sorted(entry % 2**32 for entry in ranked[: config.tuple_size])
        components.append(
            spark_hash(
                *(kmers[position].to_bytes(8, "little") for position in positions)
            )
            >> 32
        )
    return "".join(f"{component:08X}" for component in components)


def compute_similarities(spark, pairs, config):
    texts = local_table(
        spark, [(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string"
    )
    fingerprints = texts.select(
        config.fingerprint(col("a")).alias("a"), config.fingerprint(col("b")).alias("b")
    )
    return np.array(
        fingerprints.select(fingerprint_similarity(col("a"), col("b"))).collect()
    ).ravel()


def test_edge_case_rows_match_reference_fingerprint(spark):
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            "same " * 3000,
            " ".join(random_words(1, 500, vocabulary=4)),
            random_text(2, 20_000),
        ]
    )
    config = OrderMinHash(kmer_words=3, tuple_size=4, components=5)
    docs = with_fingerprint(documents(spark, rows, "fingerprint"))
    actual = with_fingerprint(docs, output="other", shape=config).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.fingerprint, row.other) == (
            reference_fingerprint(row.text, OrderMinHash()),
            reference_fingerprint(row.text, config),
        )
    assert len({row.fingerprint for row in actual if not (row.text or "").strip()}) == 1
    assert_extra_columns_unchanged(actual)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    originals = [random_words(seed, 400) for seed in range(20)]
    pairs = [
        (words, words[: 400 - n_edits] + random_words(words, n_edits))
        for n_edits in (0, 20, 100, 250, 400)
        for words in originals
    ]
    means = (
        compute_similarities(spark, pairs, OrderMinHash()).reshape(5, -1).mean(axis=1)
    )
    assert means[0] == 1 and means[-1] == 0 and all(np.diff(means) < 0)


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    first = random_words(1, 1000)
    second = random_words(2, 1000)
    pairs = [(first + second, second + first), (first, first * 4)]
    swapped, repeated = compute_similarities(spark, pairs, OrderMinHash(components=128))
    assert 0.35 < swapped < 0.65 and repeated < 0.2
    assert compute_similarities(spark, pairs, OrderMinHash(tuple_size=1))[0] > 0.95


def test_handles_empty_input_without_shuffle_or_udfs(spark, capsys):
    fingerprinted = with_fingerprint(spark.range(0).selectExpr("string(id) AS text"))
    assert fingerprinted.collect() == []
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", physical_plan(fingerprinted, capsys)
    )
