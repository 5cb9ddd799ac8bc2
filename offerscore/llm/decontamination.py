"""Benchmark contamination detection using size-partitioned MinHash containment search.

A document is contaminated when it contains at least a given fraction of a benchmark item's shingles. Their Jaccard
similarity can still be tiny, so fixed-length signatures would not collide. Instead, items are partitioned by size,
and each keeps its k smallest shingle hashes, where k exceeds the number of missing shingles allowed for the largest
item in its partition. A document's sketch for a partition is all of its hashes up to the largest one kept there.
The sketches are therefore guaranteed to overlap for every true match, and each candidate is verified on the full sets.

An item with fewer words than a shingle becomes a single shingle of its own width. Each width has separate partitions,
which are probed with the document's shingles of that width.

Items are sent to the executors in size-bounded blocks, so the search itself shuffles no text.
"""

import string
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    make_valid_utf8,
    size,
    sort_array,
    xxhash64,
)

from offerscore.functions.common import integer_divide
from offerscore.llm.frames import (
    make_arrow_udf,
    checkpoint_result,
    text_digest,
    text_or_empty,
    unique_column_name,
    with_lookup,
    workspace,
)
from offerscore.llm.hashing import (
    WHITE_SPACE,
    to_exact_fraction,
    ngram_hashes,
    intersection_size,
    shingle_sets,
    unit_hashes,
)
from offerscore.llm.ragged import RaggedArray
from offerscore.operators.ordered import with_running_totals

# Benchmark shingles searched per pass over the documents; their index takes about 60 MB.
BLOCK_SHINGLES = 4_000_000
# Extra hashes per sketch beyond the number allowed to be missing, so one common phrase does not produce a candidate.
SPARE_HASHES = 2

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_SHINGLES = "struct<width: bigint, shingles: array<bigint>>"
_LEAKS = "array<struct<item_id: bigint, containment: double>>"
_ARROW_LEAKS = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    output: str = "leaks",
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and exact ``containment`` of each benchmark item in the full text, sorted by id.

    Matching ignores case and ASCII punctuation. An item with fewer words than a shingle matches wherever all its
    words appear consecutively. Null or empty items and texts never match. Items are deduplicated, and a null
    ``item_id`` is reported as null. Each document row is checked independently, regardless of its id. Either table
    may be empty.
    """
    spark = docs.sparkSession
    min_containment = to_exact_fraction(threshold)
    text = make_valid_utf8(text_or_empty())
    shingle_udf = make_arrow_udf(
        spark,
        lambda texts: _item_shingles(_hash_words(texts), shingle_words),
        _SHINGLES,
    )
    distinct_items = benchmark.select(
        col("item_id").cast("bigint"), text.alias("text")
    ).distinct()
    shingled = distinct_items.select("item_id", shingle_udf("text").alias("item"))
    item_sets = shingled.select("item_id", "item.*").withColumn(
        "size", size("shingles")
    )

    def search_block(block_df: DataFrame) -> Column:
        index = ItemIndex(
            block_df.select("item_id", "width", "shingles").toArrow(), min_containment
        )
        return make_arrow_udf(
            spark, lambda texts: index.search(_hash_words(texts)), _LEAKS
        )(text)

    with workspace(docs) as materialize:
        items = materialize(item_sets.where("size > 0"))
        total_shingles = items.agg(F.sum("size")).first()[0] or 0
        if total_shingles <= block_shingles:
            return docs.withColumn(output, sort_array(search_block(items)))

        with_totals = with_running_totals(
            items, ["size"], ["size", "item_id", xxhash64("shingles")]
        )
        blocks = materialize(
            with_totals.withColumn(
                "block", integer_divide(col("size_running") - 1, block_shingles)
            )
        )
        digest = text_digest(text_or_empty())
        block_results = []
        for (block_id,) in blocks.select("block").distinct().collect():
            matches = docs.select(
                digest.alias("digest"),
                search_block(blocks.where(col("block") == block_id)).alias("leaks"),
            )
            block_results.append(
                materialize(
                    matches.select("digest", explode("leaks").alias("leak")).distinct()
                )
            )
        matches_by_digest = (
            reduce(DataFrame.union, block_results)
            .groupBy("digest")
            .agg(collect_list("leak").alias("leaks"))
        )
        joined = with_lookup(docs, digest, checkpoint_result(matches_by_digest), output)
    return joined.withColumn(
        output, sort_array(coalesce(col(output)["leaks"], array().cast(_LEAKS)))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags with the same options. The schema is unchanged."""
    matches_col = unique_column_name(docs)
    return (
        find_contamination(docs, benchmark, output=matches_col, **options)
        .where(size(matches_col) == 0)
        .drop(matches_col)
    )


class SizePartition(NamedTuple):
    """An inverted index over the sketches of similarly sized items: sorted hashes and the item each belongs to."""

    hashes: np.ndarray
    items: np.ndarray
    fewest_shingles: int

    def hits(self, doc_shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """For each document with a sketch overlap, yield its row index and the matching items, once per shared hash."""
        sketches = doc_shingles.where(doc_shingles.values <= self.hashes[-1])
        shared = sketches.where(
            self.hashes[np.searchsorted(self.hashes, sketches.values)]
            == sketches.values
        )
        for row in np.flatnonzero(
            (shared.sizes > 0) & (doc_shingles.sizes >= self.fewest_shingles)
        ):
            starts, ends = (
                np.searchsorted(self.hashes, shared.row(row), side)
                for side in ("left", "right")
            )
            yield row, self.items[RaggedArray.ranges(starts, ends - starts).values]


class ItemIndex:
    """Indexes a block of benchmark items: full shingle sets, plus sketches partitioned by width and power-of-two size."""

    def __init__(self, items: pa.Table, min_containment: Fraction) -> None:
        self.ids = items["item_id"].to_pylist()
        self.sets = RaggedArray.from_lists(items["shingles"].combine_chunks())
        sizes = self.sets.sizes
        widths = items["width"].to_numpy()
        upper_bounds = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
        self.shingles_needed = sizes - _max_missing_shingles(sizes, min_containment)
        sketch_sizes = np.minimum(
            _max_missing_shingles(upper_bounds, min_containment) + SPARE_HASHES, sizes
        )
        self.hits_needed = sketch_sizes - _max_missing_shingles(sizes, min_containment)
        self.partitions = {}
        for width, bound in np.unique(
            np.column_stack([widths, upper_bounds]), axis=0
        ).tolist():
            members = np.flatnonzero((widths == width) & (upper_bounds == bound))
            hashes = self.sets.values[
                RaggedArray.ranges(
                    self.sets.offsets[members], sketch_sizes[members]
                ).values
            ]
            item_indices = np.repeat(members, sketch_sizes[members])
            order = np.argsort(hashes)
            partition = SizePartition(
                hashes[order], item_indices[order], self.shingles_needed[members].min()
            )
            self.partitions.setdefault(width, []).append(partition)

    def search(self, word_hashes: RaggedArray) -> pa.Array:
        """Return the verified benchmark matches for each document, given its word hashes."""
        matches = [[] for _ in word_hashes.sizes]
        for width, partitions in self.partitions.items():
            doc_shingles = shingle_sets(word_hashes, width)
            for row, hit_items in chain.from_iterable(
                partition.hits(doc_shingles) for partition in partitions
            ):
                items, hit_counts = np.unique(hit_items, return_counts=True)
                for item in items[hit_counts >= self.hits_needed[items]]:
                    overlap = intersection_size(
                        self.sets.row(item), doc_shingles.row(row)
                    )
                    if overlap >= self.shingles_needed[item]:
                        matches[row].append(
                            (self.ids[item], overlap / len(self.sets.row(item)))
                        )
        return pa.array(matches, _ARROW_LEAKS)


def _max_missing_shingles(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """For each item size, return how many shingles a document can lack and still meet the containment threshold."""
    return (
        sizes.astype(object)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    ).astype(np.int64)


def _hash_words(texts: pa.Array) -> RaggedArray:
    return unit_hashes(pc.utf8_lower(texts), _SEPARATORS)


def _item_shingles(word_hashes: RaggedArray, length: int) -> pa.Array:
    """Build a ``_SHINGLES`` struct per item. A short item's only shingle is hashed unpadded, as it is in a document."""
    sets = shingle_sets(word_hashes, length)
    widths = np.minimum(word_hashes.sizes, length)
    for width in np.setdiff1d(widths, [0, length]):
        rows = np.flatnonzero(widths == width)
        sets.values[sets.offsets[rows]] = ngram_hashes(word_hashes.values, width)[
            word_hashes.offsets[rows]
        ]
    return pa.StructArray.from_arrays(
        [pa.array(widths), sets.to_lists()], names=["width", "shingles"]
    )
