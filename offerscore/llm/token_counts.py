"""Exact token counts of documents of any length, as a map over the documents with no shuffle.

An encoding takes over a hundred times the memory of its text, so a long text is encoded in overlapping chunks.
A chunk may be split wrongly at either edge. But a tokenizer has boundaries, such as the start of a pre-token, that
no token spans and no state crosses. So once a chunk that is known to be right and the following chunk both have
one at the same offset, clear of their edges, the following chunk is right from there on.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offerscore.llm.frames import make_arrow_udf, text_or_empty
from offerscore.llm.ragged import RaggedArray
from offerscore.llm.segments import BoundedCache, distinct_segments
from offerscore.llm.vocabularies import Vocabulary, read_vocabulary


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``: how many tokens a ``tokenizers`` or SentencePiece file makes of the whole ``text``.

    Nothing is added, truncated or padded; a special token's string within a text counts as that library counts it
    by default. The chunk sizes change only memory and speed. A null or empty text has 0 tokens. Each row is counted
    on its own, so null ids, repeated rows and empty tables need no care.
    """
    counter = TokenCounter(read_vocabulary(tokenizer_path), chunk_chars, overlap_chars)
    n_tokens = make_arrow_udf(docs.sparkSession, counter.count_batch, "bigint")
    return docs.withColumn("n_tokens", n_tokens(text_or_empty()))


class Chunk(NamedTuple):
    """An encoded stretch of a text. ``tokens_before`` is keyed by the offsets of its boundaries."""

    start: int
    end: int
    tokens: int
    tokens_before: dict[int, int]


class TokenCounter:
    """Counts the batches of one task."""

    def __init__(
        self, vocabulary: Vocabulary, chunk_chars: int, overlap_chars: int
    ) -> None:
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("The overlap must be positive and shorter than a chunk")
        self.vocabulary = vocabulary
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self.margin = vocabulary.margin
        self.known = BoundedCache()

    def count_batch(self, texts: pa.Array) -> pa.Array:
        """The number of tokens of each text."""
        is_long = pc.greater(pc.utf8_length(texts), self.chunk_chars)
        counts = self._count_single_chunks(pc.if_else(is_long, "", texts))
        for row in pc.indices_nonzero(is_long).to_pylist():
            counts[row] = self.count_spliced(
                texts[row].as_buffer().to_pybytes().decode(errors="replace")
            )
        return pa.array(counts)

    def count_spliced(self, text: str) -> int:
        """The number of tokens of a text, from chunks spliced where they agree.

        Where two chunks have no stable boundary in common, as inside a very long word, their overlap doubles.
        """
        current = self._encode(text, 0, self.chunk_chars)
        proven_from, correction = 0, 0
        start = current.end - self.overlap_chars
        overlap = self.overlap_chars
        while current.end < len(text):
            following = self._encode(text, start, current.end + self.chunk_chars)
            stable = range(
                max(proven_from, start + self.margin), current.end - self.margin
            )
            seam = next(
                (
                    at
                    for at in stable
                    if at in current.tokens_before and at in following.tokens_before
                ),
                None,
            )
            if seam is None:
                overlap *= 2
                current = self._encode(text, current.start, start + overlap)
            else:
                correction += (
                    current.tokens_before[seam] - following.tokens_before[seam]
                )
                current, proven_from = following, seam
                start = current.end - self.overlap_chars
                overlap = self.overlap_chars
        return correction + current.tokens

    def _encode(self, text: str, start: int, end: int) -> Chunk:
        tokens, boundaries = self.vocabulary.boundaries(text[start:end])
        return Chunk(
            start,
            min(end, len(text)),
            tokens,
            {start + offset: before for offset, before in boundaries},
        )

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray:
        """Texts that fit in one chunk have no seams, and so need no offsets."""
        if not self.vocabulary.counts_by_segment:
            return np.fromiter(map(self.vocabulary.count, texts.to_pylist()), np.int64)
        segments, uses = distinct_segments(texts)
        self.known.make_room()
        new = self.known.missing(segments)
        self.known.learn(new, map(self.vocabulary.count, new))
        return RaggedArray(
            np.fromiter(map(self.known.get, segments), np.int64)[uses.values],
            uses.offsets,
        ).sums()
