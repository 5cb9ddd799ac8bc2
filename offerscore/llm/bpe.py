"""Byte-level BPE encoding and decoding, applied per document with no shuffle.

The symbols of a pre-token form a linked list, and merge candidates are held in a priority queue with one bucket
per merge rank. No step rescans the pre-token, so a megabyte without a space costs about as much per byte as a word.
Short pre-tokens are processed in chunks to amortize the cost of visiting a bucket.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from offerscore.llm.frames import make_arrow_udf, text_or_empty, with_outputs
from offerscore.llm.ragged import RaggedArray
from offerscore.llm.segments import BoundedCache, distinct_segments

# Pre-tokenizer pattern of the public 50k byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens per chunk: enough to amortize bucket visits, but few enough for their lists to fit in the CPU cache.
PIECES_PER_RUN = 1024

Ranks = Mapping[bytes, int]

_AUDIT = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}


def read_ranks(path: str) -> Ranks:
    """Read a rank file with one base64 token and its rank per line. Executors do not need a copy of the file."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``token_ids``: the token ranks for the full ``text``, with no special tokens.

    The lowest-ranked pair merges first, with ties going to the leftmost. A null or empty text has no tokens.
    Rows are encoded independently, so null ids, duplicate rows and empty tables need no special handling.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession, Encoder(ranks).encode_batch, "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``decoded``: the bytes represented by ``token_ids``, which may include partial characters.

    A null or empty list decodes to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    decode_udf = make_arrow_udf(
        encoded_df.sparkSession, Decoder(ranks).decode_batch, "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def audit_round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode each text, adding only ``n_tokens`` and SHA-256 digests of the ids and the decoded bytes.

    The ids are hashed as little-endian 32-bit integers. Both ids and bytes stay in the Python worker, which
    avoids transferring about seven times the size of the text between processes.
    """
    encoder, decoder = Encoder(ranks), Decoder(ranks)

    def audit_batch(texts: pa.Array) -> pa.Array:
        token_ids = encoder.encode_batch(texts)
        ids = RaggedArray.from_lists(token_ids)
        outputs = RaggedArray(
            ids.values.astype("<u4"), ids.offsets
        ).to_binary(), decoder.decode_batch(token_ids)
        digests = (
            [hashlib.sha256(value).hexdigest() for value in output.to_pylist()]
            for output in outputs
        )
        return pa.StructArray.from_arrays([ids.sizes, *digests], names=list(_AUDIT))

    audit_udf = make_arrow_udf(
        docs.sparkSession, audit_batch, ", ".join(map(" ".join, _AUDIT.items()))
    )
    return with_outputs(
        docs,
        audit_udf(text_or_empty()),
        lambda result: {name: result[name] for name in _AUDIT},
    )


class RankQueue:
    """A priority queue of positions bucketed by merge rank, with a two-level bitmap of the non-empty buckets.

    Each leaf has one bit for each of 256 ranks and the summary has one bit per leaf, so two find-first-set
    operations locate the lowest queued rank.
    """

    def __init__(self, n_ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self.leaves = [0] * ((n_ranks >> 8) + 1)
        self.summary = 0
        self.serving = -1

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, position)
        else:
            self.open(rank, [position])

    def open(self, rank: int, positions: list[int]) -> None:
        """Fill an empty bucket. ``positions`` must be in ascending order."""
        self.buckets[rank] += positions
        self.leaves[rank >> 8] |= 1 << (rank & 255)
        self.summary |= 1 << (rank >> 8)
        if rank < self.serving:
            self.serving = -1

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop (rank, position) pairs, lowest first, including any pushed during iteration."""
        while self.summary:
            leaf = _lowest_set_bit(self.summary)
            self.serving = rank = leaf << 8 | _lowest_set_bit(self.leaves[leaf])
            bucket = self.buckets[rank]
            while bucket and self.serving == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self.leaves[leaf] ^= 1 << (rank & 255)
                if not self.leaves[leaf]:
                    self.summary ^= 1 << leaf


class Encoder:
    """Encodes the batches of one task. Token ids are stored as packed 32-bit integers."""

    def __init__(self, ranks: Ranks) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.known = BoundedCache()

    @cached_property
    def _splitter(self) -> Split:
        """The pre-tokenizer. It matches the same letters and digits as tiktoken; the ``regex`` package adds newer ones."""
        return Split(Regex(SPLIT_PATTERN), "isolated")

    @cached_property
    def _queue(self) -> RankQueue:
        return RankQueue(max(self.ranks.values()) + 1)

    @cached_property
    def _short_ranks(self) -> list[np.ndarray]:
        """Rank lookup tables for single bytes and byte pairs, indexed by value; -1 where there is no token."""
        return [
            np.array(
                [self.ranks.get(code.to_bytes(n, "big"), -1) for code in range(256**n)]
            )
            for n in (1, 2)
        ]

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        cache, (segments, segment_ids) = self.known, distinct_segments(texts)
        cache.make_room()
        splits = {segment: self._split(segment) for segment in cache.missing(segments)}
        pieces = cache.missing(chain.from_iterable(splits.values()))
        for start in range(0, len(pieces), PIECES_PER_RUN):
            chunk = pieces[start : start + PIECES_PER_RUN]
            cache.learn(chunk, self._encode_pieces(list(map(str.encode, chunk))))
        multi_piece_segments = cache.missing(splits)
        cache.learn(
            multi_piece_segments,
            (
                b"".join(map(cache.get, splits[segment]))
                for segment in multi_piece_segments
            ),
        )

        ids = RaggedArray.from_bytes(
            pa.array(list(map(cache.get, segments)), pa.large_binary()).take(
                segment_ids.values
            )
        )
        return RaggedArray(
            ids.values.view(np.int32), ids.offsets[segment_ids.offsets] // 4
        ).to_lists()

    def _split(self, segment: str) -> Sequence[str]:
        if segment[0] == " " and segment[1:].isalpha():
            return (segment,)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(segment)]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed ids of each pre-token. An exact vocabulary match overrides the merge result."""
        data, offsets = RaggedArray.from_bytes(pa.array(pieces, pa.large_binary()))
        byte_ranks, pair_ranks = self._short_ranks
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        merge_ranks = np.where(
            is_boundary[1:],
            -1,
            pair_ranks[data.astype(np.intp) << 8 | np.roll(data, -1)],
        )
        rank_order = np.argsort(merge_ranks, kind="stable")
        ranks, starts = np.unique(merge_ranks[rank_order], return_index=True)
        positions = rank_order.tolist()
        starts = starts.tolist()
        for rank, start, end in zip(ranks.tolist(), starts, [*starts[1:], len(data)]):
            if rank >= 0:
                self._queue.open(rank, positions[start:end])

        ids = np.array(
            self._merge(
                data.tobytes(),
                is_boundary.tolist(),
                byte_ranks[data].tolist(),
                merge_ranks.tolist(),
            ),
            "i4",
        )
        merged = (
            RaggedArray(ids, offsets)
            .where(ids >= 0)
            .to_binary()
            .to_numpy(zero_copy_only=False)
        )
        piece_ranks = map(self.ranks.get, pieces)
        return [
            packed_ids if rank is None else np.int32(rank).tobytes()
            for packed_ids, rank in zip(merged, piece_ranks)
        ]

    def _merge(
        self,
        data: bytes,
        is_boundary: list[bool],
        ids: list[int],
        merge_ranks: list[int],
    ) -> list[int]:
        """Apply the queued merges and return the id of the symbol starting at each position, or -1 if there is none.

        ``ends`` links each symbol to the next and ``previous`` to the one before. ``merge_ranks`` holds the rank
        for merging a symbol with the next; a queue entry with a different rank is stale.
        """
        get_rank, push = self.ranks.get, self._queue.push
        ends = list(range(1, len(data) + 1))
        previous = list(range(-1, len(data)))
        for rank, start in self._queue.drain():
            if merge_ranks[start] != rank:
                continue
            right_start = ends[start]
            ends[start] = end = ends[right_start]
            previous[end], ids[start] = start, rank
            merge_ranks[start] = merge_ranks[right_start] = ids[right_start] = -1
            if not is_boundary[end]:
                merge_ranks[start] = next_rank = get_rank(data[start : ends[end]], -1)
                if next_rank >= 0:
                    push(next_rank, start)
            if not is_boundary[start]:
                prev_start = previous[start]
                merge_ranks[prev_start] = prev_rank = get_rank(data[prev_start:end], -1)
                if prev_rank >= 0:
                    push(prev_rank, prev_start)
        return ids


class Decoder:
    """Decodes batches by gathering the bytes of their tokens."""

    def __init__(self, ranks: Ranks) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = RaggedArray.from_lists(token_ids)
        tokens = self.tokens.take(ids.values)
        if tokens.null_count:
            raise ValueError("A token id is not in the vocabulary")
        token_bytes = RaggedArray.from_bytes(tokens)
        return RaggedArray(
            token_bytes.values, token_bytes.offsets[ids.offsets]
        ).to_binary()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
