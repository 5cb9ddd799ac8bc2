"""Removes long duplicate passages from a corpus using word-level seed-and-extend matching."""

from functools import partial

from pyspark.sql import DataFrame

from offerscore.llm.frames import text_or_empty, workspace
from offerscore.llm.hashing import WHITE_SPACE, unit_hashes
from offerscore.llm.repeats import (
    as_sequences,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from offerscore.llm.winnowing import Winnowing

# Long enough that ordinary prose rarely shares an anchor by chance.
ANCHOR_WORDS = 10


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 35, keep_first: bool = False
) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``min_words`` words that also occurs elsewhere.

    The other occurrence may be in the same document, and duplicates are detected on the original input. With
    ``keep_first``, the earliest occurrence is kept, ordered by ``doc_id`` (nulls last) and then by text hash.
    Adds ``n_words`` (the input word count), ``n_removed`` and the merged ``removed_spans``, which are zero-based,
    end-exclusive word ranges. Words are split on ASCII whitespace and compared without normalization.

    A duplicate row counts as another occurrence, but rows with the same id and text always get the same result.
    Null texts, empty texts and texts shorter than ``min_words`` are unchanged, and a text with every word removed
    becomes empty. Empty input produces empty output.
    """
    winnowing = Winnowing(min_words, min(ANCHOR_WORDS, (min_words + 1) // 2))
    hash_words = partial(unit_hashes, separators=WHITE_SPACE)
    with workspace(docs) as store:
        duplicates = find_duplicate_spans(
            as_sequences(docs, text_or_empty()),
            hash_words,
            winnowing,
            keep_first,
            store,
        )
    return remove_duplicate_spans(docs, duplicates, WHITE_SPACE, count_as="n_words")
