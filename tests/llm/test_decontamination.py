"""Tests for containment search against a brute-force comparison of every benchmark item and document."""

import random
import re
import string

import pytest

from offerscore.llm.decontamination import drop_contaminated, find_contamination
from offerscore.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    get_shingles,
    split_words,
    with_conflicting_columns,
    with_edge_case_ids,
)

BENCHMARK_ITEMS = [
    (number, random_text(f"item {number}", size))
    for number, size in enumerate([3, 5, 9, 14, 20, 21, 36, 37, 70, 300])
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[4],
    (None, BENCHMARK_ITEMS[3][1]),
    (20, None),
    (21, ""),
    (22, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        local_table(spark, items, "item_id bigint, text string"), "doc_id", "shingles"
    )


def make_contaminated_texts():
    rng = random.Random(0)
    texts = [
        BENCHMARK_ITEMS[0][1].upper(),
        f"{random_text(1, 40_000)} {BENCHMARK_ITEMS[2][1]} {random_text(2, 500)}",
    ]
    for seed in range(150):
        item_words = rng.choice(BENCHMARK_ITEMS[:10])[1].split()
        prefix = item_words[: round(len(item_words) * rng.uniform(0.7, 1.1))]
        texts.append(
            f"{random_text(seed, 50)} {rng.choice([' ', ', ', chr(10)]).join(prefix)}. {random_text(-seed, 30)}"
        )
    words = BENCHMARK_ITEMS[8][1].split()
    return [
        *texts,
        " ".join([*words[35:], random_text(3, 2000), *words[:35]]),
        " ".join(text for _, text in BENCHMARK_ITEMS[1:6]),
    ]


def brute_force_matches(text):
    def to_shingles(raw_text, width=5):
        return get_shingles(
            split_words(
                re.sub(
                    f"[{re.escape(string.punctuation)}]", " ", (raw_text or "").lower()
                )
            ),
            width,
        )

    doc_set = set().union(*(to_shingles(text, width) for width in range(1, 6)))
    item_sets = [(item_id, to_shingles(item)) for item_id, item in set(BENCHMARK_ITEMS)]
    return {
        (item_id, len(item_set & doc_set) / len(item_set))
        for item_id, item_set in item_sets
        if 5 * len(item_set & doc_set) >= 4 * len(item_set) > 0
    }


@pytest.mark.parametrize("block_shingles", [10_000, 150])
def test_contamination_matches_brute_force(spark, block_shingles):
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, *make_contaminated_texts()])
    actual = find_contamination(
        documents(spark, rows, "leaks"), benchmark(spark), block_shingles=block_shingles
    ).collect()
    assert (
        len(actual) == len(rows) and 50 < sum(bool(row.leaks) for row in actual) < 140
    )
    for row in actual:
        assert sorted(map(tuple, row.leaks), key=repr) == sorted(
            brute_force_matches(row.text), key=repr
        )
    assert any(leak.containment == 0.8 for row in actual for leak in row.leaks)
    assert_extra_columns_unchanged(actual)


@pytest.mark.parametrize("block_shingles", [10_000, 3])
def test_finds_items_shorter_than_a_shingle_in_longer_texts(spark, block_shingles):
    items = [
        (1, "Zebra"),
        (2, "red fox"),
        (3, "one, two, three"),
        (4, "north east south west"),
        (5, "a b c d e"),
    ]
    cases = [
        (
            f"{random_text(item_id, 40)} {item.upper()}! {random_text(-item_id, 40)}",
            [item_id],
        )
        for item_id, item in items
    ]
    cases += [
        ("a red fox", [2]),
        ("zebra a b c d e red\nfox zebra", [1, 2, 5]),
        ("zebras, fox red, one two", []),
    ]
    cases += [("north east south", []), ("west", []), (None, [])]
    docs = (
        documents(spark, enumerate(text for text, _ in cases))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    actual = find_contamination(
        docs, benchmark(spark, items), block_shingles=block_shingles
    ).collect()
    assert {row.text: row.leaks for row in actual} == {
        text: [(item_id, 1.0) for item_id in ids] for text, ids in cases
    }


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = documents(
        spark, [(1, BENCHMARK_ITEMS[4][1]), (1, "clean"), (None, None)], "leaks"
    )
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.columns == docs.columns and {
        row.text for row in clean_docs.collect()
    } == {"clean", None}


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        find_contamination(documents(spark, [(1, "text")]), benchmark(spark, []))
        .first()
        .leaks
        == []
    )
