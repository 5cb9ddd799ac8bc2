"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerscore.sources.tables import local_table

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "rank",
    "spans",
    "working",
    "group",
    "component",
    "size",
    "quality",
    "payload",
    "a.b`c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "it's  we'll\n\n'd '' 'llama  \n",
    "naïve café    ß　 中文没有空格   🙂🙂 é \u0085 ٣٤ ½",
    "zero\x00byte \x1c\x1f separators\x0b\x0c",
    "before <|endoftext|> and<|endoftext|><|endoftext|>  <|endof",
]


def random_words(seed: object, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed: object, count: int) -> str:
    """Return ``random_words`` joined with spaces."""
    return " ".join(random_words(seed, count))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(words: Sequence[str], length: int) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. A non-empty input shorter than ``length`` forms a single shingle."""
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and an operator's output columns, each filled with its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_cols)}
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *output_cols: str,
) -> DataFrame:
    """Create a DataFrame of (id, text) rows in three partitions, with conflicting extra columns."""
    return with_conflicting_columns(
        local_table(spark, rows, "doc_id bigint, text string").repartition(3),
        *output_cols,
    )


def with_edge_case_ids(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0, then append a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (0, "another text"),
        (None, "no id"),
    ]


def assert_extra_columns_unchanged(rows: Iterable) -> None:
    """Assert that each column in ``CONFLICTING_COLUMNS`` still contains its own name."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
