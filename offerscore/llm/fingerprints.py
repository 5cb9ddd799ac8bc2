"""Order MinHash fingerprints (Marcais et al., 2019), computed with built-in array functions and no shuffle.

Each word k-mer is tagged with its occurrence index, so repetitions affect the result. Each fingerprint component
selects the first few tagged k-mers under a random permutation, sorts them by text position and hashes the tuple.
Two texts match on a component only if they contain those k-mers in the same order, so the similarity tracks edit
distance, whereas standard MinHash does not detect reordered passages.

The permutations are rotations of a single hash ring, each starting at a different offset. This requires one sort
plus a binary search per component, instead of a full scan of the text per component.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    get,
    greatest,
    length,
    lit,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from offerscore.llm.arrays import bind, count_leading
from offerscore.llm.frames import text_or_empty

# Split on whitespace and after each Thai, Lao, Japanese or Chinese character, as those scripts do not use spaces.
WORD_BREAK = r"\s+|(?<=[฀-໿⺀-鿿])"
HEX_DIGITS = 8

# Each entry is packed into a bigint: the k-mer's hash in the upper 32 bits and its position in the lower 32 bits.
_POSITION_BITS = 2**32 - 1
_HASH_BITS = ~_POSITION_BITS


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters. Fingerprints are comparable only if computed with the same parameters."""

    kmer_words: int = 2
    tuple_size: int = 2
    components: int = 32

    def __post_init__(self) -> None:
        if min(self.kmer_words, self.tuple_size, self.components) < 1:
            raise ValueError(f"All sizes of {self} must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the text as a hex string of concatenated component hashes."""

        def fingerprint_words(words: Column) -> Column:
            ring = sort_array(
                bind(sort_array(self._entries(words)), _rehash_repeated_kmers)
            )
            return bind(ring, lambda entries: self._components(words, entries))

        return bind(array_remove(split(text, WORD_BREAK), ""), fingerprint_words)

    def _kmer_hash(self, words: Column, position: Column) -> Column:
        next_words = (
            get(words, position + offset) for offset in range(1, self.kmer_words)
        )
        return xxhash64(get(words, position), *next_words)

    def _entries(self, words: Column) -> Column:
        positions = sequence(lit(0), greatest(size(words) - self.kmer_words, lit(0)))
        return transform(
            positions,
            lambda position: _pack_entry(self._kmer_hash(words, position), position),
        )

    def _components(self, words: Column, ring: Column) -> Column:
        def hash_tuple(start_index: Column) -> Column:
            entries = (
                get(ring, (start_index + offset) % size(ring))
                for offset in range(self.tuple_size)
            )
            sorted_positions = sort_array(array(*map(_unpack_position, entries)))
            tuple_hash = xxhash64(
                transform(
                    sorted_positions, lambda position: self._kmer_hash(words, position)
                )
            )
            return lpad(
                F.hex(shiftrightunsigned(tuple_hash, 64 - 4 * HEX_DIGITS)),
                HEX_DIGITS,
                "0",
            )

        ring_offsets = lit(
            [2**64 * i // self.components - 2**63 for i in range(self.components)]
        )
        start_indices = transform(
            ring_offsets,
            lambda offset: count_leading(ring, lambda entry: entry < offset),
        )
        return array_join(transform(start_indices, hash_tuple), "")


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output: str = "fingerprint",
    shape: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a column with the fingerprint of each row's full text. It depends only on the word sequence.

    A text shorter than one k-mer is treated as a single k-mer, so null, empty and blank texts have the same
    fingerprint. Rows are processed independently, so null IDs, duplicates and empty tables need no special handling.
    """
    return docs.withColumn(output, shape.fingerprint(text_or_empty(text_col)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching components in two fingerprints (0 to 1), or null if either is null."""
    starts = sequence(lit(1), length(left), lit(HEX_DIGITS))
    width = lit(HEX_DIGITS)

    def count_matches(acc: Column, start: Column) -> Column:
        return acc + (left.substr(start, width) == right.substr(start, width)).cast(
            "int"
        )

    return aggregate(starts, lit(0), count_matches) / size(starts)


def _pack_entry(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(_HASH_BITS).bitwiseOR(position.cast("bigint"))


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_BITS).cast("int")


def _rehash_repeated_kmers(ordered: Column) -> Column:
    """Rehash each repeat of a k-mer with its occurrence index. The input must be sorted so repeats are adjacent."""

    def rehash_if_repeated(entry: Column, index: Column) -> Column:
        kmer_hash = entry.bitwiseAND(_HASH_BITS)
        occurrence = index - count_leading(ordered, lambda other: other < kmer_hash)
        is_repeat = get(ordered, index - 1) >= kmer_hash
        return when(
            is_repeat,
            _pack_entry(xxhash64(kmer_hash, occurrence), _unpack_position(entry)),
        ).otherwise(entry)

    return transform(ordered, rehash_if_repeated)
