"""Corpus-wide deduplication of lines and runs of lines, using winnowing over line hashes."""

from pyspark.sql import DataFrame

from offerscore.llm.frames import (
    make_arrow_udf,
    text_or_empty,
    unique_column_name,
    workspace,
)
from offerscore.llm.hashing import LINE_BREAKS, unit_hashes
from offerscore.llm.ragged import RaggedArray
from offerscore.llm.repeats import (
    as_sequences,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from offerscore.llm.winnowing import Winnowing


def remove_repeated_lines(
    docs: DataFrame, *, min_lines: int = 1, prefix: str = ""
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    By default every line is an anchor, so only its first occurrence is kept, however short the line or its text is.

    Adds ``n_lines`` (the input line count), ``n_removed`` and ``removed_spans`` (zero-based, end-exclusive line
    ranges), with ``prefix`` prepended to each name. Lines are compared verbatim, and empty lines neither count nor
    interrupt a run. The search shuffles only line hashes; the full texts are joined once to remove the spans.

    Occurrences are ordered by ``doc_id``, then line number. Null ids sort last, and texts with the same id are
    ordered by hash. Rows with the same id and text get the same result. Null and empty texts have no lines and are
    unchanged, and a text with every line removed becomes empty. An empty input returns an empty table.
    """
    winnowing = Winnowing(min_lines, (min_lines + 1) // 2)
    hash_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: unit_hashes(texts, LINE_BREAKS).to_lists(),
        "array<bigint>",
    )
    with workspace(docs) as materialize:
        line_hashes = materialize(as_sequences(docs, hash_udf(text_or_empty())))
        duplicate_spans = find_duplicate_spans(
            line_hashes,
            RaggedArray.from_lists,
            winnowing,
            keep_first=True,
            store=materialize,
        )
    return remove_duplicate_spans(
        docs, duplicate_spans, LINE_BREAKS, count_as="n_lines", prefix=prefix
    )


def drop_repeated_lines(docs: DataFrame, *, min_lines: int = 1) -> DataFrame:
    """Apply ``remove_repeated_lines``, then drop the added columns and any documents that had every line removed."""
    prefix = unique_column_name(docs)
    lines_col, removed_col, spans_col = (
        prefix + name for name in ("n_lines", "n_removed", "removed_spans")
    )
    deduplicated = remove_repeated_lines(docs, min_lines=min_lines, prefix=prefix)
    return deduplicated.where(f"{removed_col} = 0 OR {removed_col} < {lines_col}").drop(
        lines_col, removed_col, spans_col
    )
