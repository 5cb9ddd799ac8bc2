"""Test line and substring deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col, xxhash64

from offerscore.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from offerscore.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    split_words,
    with_edge_case_ids,
    random_words,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_overlapping_corpus(separators, vocab_size, passage):
    """Generate documents that share overlapping passages, so matches diverge and end at varying lengths."""
    rng, sequences = random.Random(0), []
    for seed in range(120):
        words = random_words(seed, rng.randrange(passage), vocab_size)
        for source in rng.sample(sequences, min(len(sequences), rng.randrange(3))):
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.randrange(3 * passage)] + random_words(
                words, rng.randrange(3), vocab_size
            )
        sequences.append(words)
    sequences += [
        ["again"] * 300,
        ["tick", "tock"] * passage,
        random_words("long", 30_000, 10**9) + sequences[40],
    ]
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in sequences
    ]
    longest = max(texts[:120], key=len)
    return [
        *with_edge_case_ids(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                longest,
                separators[0].join(random_words("twice", 80)),
            ]
        ),
        (None, longest),
    ]


def brute_force_removed_positions(rows, split_fn, window_size, keep_first):
    """Return each row's word or line positions in duplicate windows, excluding first occurrences if ``keep_first``."""
    occurrences_by_window = defaultdict(list)
    for row_index, row in enumerate(rows):
        units = split_fn(row.original)
        for start in range(len(units) - window_size + 1):
            sort_key = row.doc_id is None, row.doc_id, row.tie_break, start
            occurrences_by_window[tuple(units[start : start + window_size])].append(
                (sort_key, row_index)
            )
    removed = [set() for _ in rows]
    for occurrences in occurrences_by_window.values():
        first_key, _ = min(occurrences)
        for sort_key, row_index in occurrences:
            if sort_key > first_key if keep_first else len(occurrences) > 1:
                removed[row_index].update(
                    range(sort_key[-1], sort_key[-1] + window_size)
                )
    return removed


def assert_matches_brute_force(
    spark, rows, dedup_fn, count_column, split_fn, window_size, keep_first
):
    docs_df = documents(spark, rows, count_column, "n_removed", "removed_spans")
    actual = dedup_fn(
        docs_df.withColumns({"original": col("text"), "tie_break": xxhash64("text")})
    ).collect()
    assert len(actual) == len(rows) and 20 < sum(
        0 < row.n_removed < row[count_column] for row in actual
    )
    for row, removed in zip(
        actual, brute_force_removed_positions(actual, split_fn, window_size, keep_first)
    ):
        units = split_fn(row.original)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(units)), removed.__contains__)
            if is_removed
        ]
        assert (row[count_column], row.n_removed) == (len(units), len(removed))
        assert row.removed_spans == [(run[0], run[-1] + 1) for run in runs]
        assert split_fn(row.text) == [
            unit for position, unit in enumerate(units) if position not in removed
        ]
        assert removed or row.text == row.original
    assert_extra_columns_unchanged(actual)


def split_lines(text):
    return re.findall(r"[^\r\n]+", text or "")


@pytest.mark.parametrize(
    ("window", "vocabulary", "keep_first"),
    [(35, 5000, False), (9, 3, False), (12, 3, True)],
)
def test_passage_deduplication_matches_brute_force(
    spark, window, vocabulary, keep_first
):
    def deduplicate(docs_df):
        return remove_repeated_passages(
            docs_df, min_words=window, keep_first=keep_first
        )

    rows = make_overlapping_corpus(
        [" ", " ", "\n", " \t"], vocabulary, passage=2 * window
    )
    assert_matches_brute_force(
        spark, rows, deduplicate, "n_words", split_words, window, keep_first
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 5000), (3, 12)])
def test_line_deduplication_matches_brute_force(spark, window, vocabulary):
    def deduplicate(docs_df):
        return remove_repeated_lines(docs_df, min_lines=window)

    rows = make_overlapping_corpus(
        [" line\n", " line\r\n", " line\n\n"], vocabulary, passage=8
    )
    assert_matches_brute_force(
        spark, rows, deduplicate, "n_lines", split_lines, window, keep_first=True
    )


def test_preserves_remaining_layout_and_drops_emptied_documents(spark):
    menu = "home\nnews\ncontact"
    texts = [
        f"{menu}\nfirst",
        f"top\n\n{menu}\n\n  body\n",
        f"last\r\n{menu}\n",
        menu,
        "home\nnews",
        "",
        None,
    ]
    docs_df = documents(spark, enumerate(texts), "n_lines", "n_removed")
    cleaned_df = drop_repeated_lines(docs_df)
    expected = {0: texts[0], 1: "top\n\n  body\n", 2: "last\n", 5: "", 6: None}
    assert (
        cleaned_df.columns == docs_df.columns
        and dict(cleaned_df.select("doc_id", "text").collect()) == expected
    )


def test_removes_one_and_two_line_duplicates_regardless_of_length(spark):
    cases = [
        ("notice\nok\nfirst", "notice\nok\nfirst", 0),
        ("above\nnotice\nbelow", "above\nbelow", 1),
        ("notice\nok\nsecond", "second", 2),
        ("echo\nbetween\necho", "echo\nbetween", 1),
        ("alone", "alone", 0),
        ("alone", "", 1),
        ("two\r\n\nlines\n", "two\r\n\nlines\n", 0),
        ("two\r\n\nlines\n", "", 2),
    ]
    cleaned_df = remove_repeated_lines(
        documents(spark, enumerate(text for text, _, _ in cases))
    )
    assert cleaned_df.orderBy("doc_id").select("text", "n_removed").collect() == [
        case[1:] for case in cases
    ]


def test_removes_all_occurrences_of_high_frequency_passage(spark):
    shared = random_text("shared", 60)
    rows = [
        (
            n,
            f"a{n} {random_text(n, 20)} b{n} {shared if n % 3 == 0 else ''} c{n} {random_text(-n, 20)}",
        )
        for n in range(900)
    ]
    removed_counts = (
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert dict(removed_counts) == {n: 0 if n % 3 else 60 for n in range(900)}


@pytest.mark.parametrize("operator", [remove_repeated_lines, remove_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
