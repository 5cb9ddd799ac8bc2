"""Verifies groups of near-duplicate candidates in bounded-size tiles and emits similarity edges.

Some texts in each group are marked as probes, and each probe must be compared with all other members. Both sides
are partitioned into blocks, and a tile pairs one probe block with one member block, so no task has to load a whole
group. Within a tile, sketches filter out most pairs, exact Jaccard similarity verifies the rest, and pairs that are
already connected are skipped. A tile therefore emits fewer edges than it has texts.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from offerscore.llm import hyperminhash
from offerscore.llm.frames import Materializer, limit_arrow_batch_size, splittable
from offerscore.llm.hashing import intersection_size
from offerscore.llm.ragged import RaggedArray

# Upper bounds on the average number of texts and shingles per block.
BLOCK_TEXTS = 128
BLOCK_SHINGLES = 2_000_000

_TILE = ["group", "probe_block", "member_block"]
_SIDES = ("probe", "member")
_HOLDERS = "group bigint, shingle bigint, holders bigint, text_no bigint"
_LINKS_PER_BATCH = 10_000


class TileEntry(NamedTuple):
    """A text in a tile, on the probe side (``probes``), the member side (``answers``), or both."""

    tile: tuple[int, int, int]
    doc_id: int
    component: int
    is_probe: bool
    probes: bool
    answers: bool
    registers: np.ndarray
    shingles: np.ndarray


def verify_candidate_pairs(
    groups: DataFrame, shingle_sets: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return id pairs that connect each probe to every text in its group that meets the Jaccard threshold.

    ``groups`` has the columns ``group``, ``text_no``, ``n_shingles``, ``component`` and ``is_probe``. Texts in the
    same component are treated as already connected. ``shingle_sets`` has the ``doc_id``, ``registers`` and
    ``shingles`` of each ``text_no``.
    """
    sized_groups = store(_with_block_counts(groups))
    large_groups = sized_groups.where("probe_blocks > 1")
    if not large_groups.isEmpty():
        candidates = sized_groups.join(
            _find_prunable_texts(large_groups, shingle_sets, float(threshold), store),
            ["group", "text_no"],
            "left_anti",
        )
        sized_groups = store(_with_block_counts(candidates.select(*groups.columns)))

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            chain.from_iterable(map(_iter_tile_entries, batches)),
            key=lambda entry: entry.tile,
        )
        edges = chain.from_iterable(
            find_tile_edges(list(entries), threshold) for _, entries in tiles
        )
        while pairs := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(pairs, np.int64).T), names=["doc_id", "other_id"]
            )

    limit_arrow_batch_size(groups.sparkSession)
    tiled = (
        _place(sized_groups)
        .join(shingle_sets, "text_no")
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
    )
    return tiled.mapInArrow(verify_tiles, "doc_id bigint, other_id bigint")


def find_tile_edges(
    entries: Sequence[TileEntry], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the verified edges of one tile. A pair of probes is compared only from the one with the larger id."""
    columns = TileEntry(*zip(*entries))
    ids = np.array(columns.doc_id)
    components = np.array(columns.component)
    registers = np.array(columns.registers)
    is_member = np.array(columns.answers)
    is_probe = np.array(columns.is_probe)
    sizes = np.array([len(shingles) for shingles in columns.shingles])
    cutoff = hyperminhash.min_candidate_similarity(float(threshold))
    for probe in np.flatnonzero(columns.probes):
        candidates = np.flatnonzero(
            is_member
            & (components != components[probe])
            & (~is_probe | (ids < ids[probe]))
        )
        estimates = hyperminhash.estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        for other in candidates[estimates >= cutoff]:
            disconnected = components[other] != components[probe]
            if disconnected and _meets_jaccard_threshold(
                columns.shingles[probe], columns.shingles[other], threshold
            ):
                components[components == components[other]] = components[probe]
                yield ids[probe], ids[other]


def _meets_jaccard_threshold(
    first: np.ndarray, second: np.ndarray, threshold: Fraction
) -> bool:
    overlap = int(intersection_size(first, second))
    return (
        overlap * threshold.denominator
        >= (len(first) + len(second) - overlap) * threshold.numerator
    )


def _with_block_counts(groups: DataFrame) -> DataFrame:
    """Add each group's probe and member block counts. Most groups fit in a single tile."""
    load = least(
        greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_TEXTS)), lit(1.0)
    )
    probe_load = greatest(F.sum(when(col("is_probe"), load)), lit(1.0))
    block_counts = groups.groupBy("group").agg(
        ceil(probe_load).cast("int").alias("probe_blocks"),
        ceil(F.sum(load)).cast("int").alias("member_blocks"),
    )
    multi_block = splittable(block_counts.where("member_blocks > 1"))
    return groups.join(multi_block, "group", "left").fillna(
        1, ["probe_blocks", "member_blocks"]
    )


def _find_prunable_texts(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Find texts with too many unique shingles to meet the threshold with any other text in their group.

    A text's shared shingle count gives an upper bound on the size of a match, while the threshold and the group's
    smallest text give a lower bound. This prunes texts that share only boilerplate, as well as heavily edited
    copies, in a single pass regardless of how many there are.
    """
    keys = ["group", "text_no"]
    partial_counts = (
        members.join(shingle_sets, "text_no")
        .select(*keys, "shingles")
        .mapInArrow(_count_shingle_frequencies, _HOLDERS)
    )
    doc_freqs = partial_counts.groupBy("group", "shingle").agg(
        F.sum("holders").alias("holders"), F.min("text_no").alias("text_no")
    )
    unique_counts = members.join(
        doc_freqs.where("holders = 1").groupBy(*keys).count(), keys, "left"
    )
    size = col("n_shingles")
    # Add 0.5 so that rounding error cannot prune a text that is exactly at the threshold.
    max_match_size = (size - zeroifnull("count")) * (1 + 1 / threshold) - size + 0.5
    bounds = store(
        unique_counts.select(*keys, size, max_match_size.alias("largest_partner"))
    )
    can_match = col("largest_partner") >= threshold * size
    min_sizes = splittable(
        bounds.groupBy("group").agg(F.min(when(can_match, size)).alias("smallest"))
    )
    return (
        bounds.join(min_sizes, "group")
        .where(~can_match | expr("largest_partner < smallest"))
        .select(*keys)
    )


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per group and shingle, with its text count and minimum ``text_no``."""
    for batch in batches:
        shingles = RaggedArray.from_lists(batch["shingles"])
        keys = {
            name: np.repeat(batch[name].to_numpy(), shingles.sizes)
            for name in ("group", "text_no")
        }
        grouped = pa.table({**keys, "shingle": shingles.values}).group_by(
            ["group", "shingle"], use_threads=False
        )
        counts = grouped.aggregate([("text_no", "count"), ("text_no", "min")])
        yield from counts.rename_columns(
            ["group", "shingle", "holders", "text_no"]
        ).to_batches()


def _place(groups: DataFrame) -> DataFrame:
    """Emit a row per text and tile, pairing its member block with every probe block, and vice versa for probes."""
    bucketed = groups.withColumns(
        {f"own_{side}": pmod(F.hash("text_no"), f"{side}_blocks") for side in _SIDES}
    )
    probe_blocks = explode(sequence(lit(0), col("probe_blocks") - 1))
    member_rows = bucketed.select(
        "*", probe_blocks.alias("probe_block"), col("own_member").alias("member_block")
    )

    multi_block = bucketed.where("member_blocks > 1")
    member_blocks = multi_block.select(
        "group", col("own_member").alias("member_block")
    ).distinct()
    probe_rows = (
        multi_block.where("is_probe")
        .join(member_blocks, "group")
        .where("member_block != own_member")
    )
    return member_rows.unionByName(
        probe_rows.withColumn("probe_block", col("own_probe"))
    ).selectExpr(
        *(*_TILE, "text_no", "component", "is_probe"),
        "is_probe AND probe_block = own_probe AS probes",
        "member_block = own_member AS answers",
    )


def _iter_tile_entries(batch: pa.RecordBatch) -> Iterator[TileEntry]:
    tiles = zip(*(batch[name].to_pylist() for name in _TILE))
    scalar_columns = (
        batch[name].to_pylist()
        for name in ("doc_id", "component", "is_probe", "probes", "answers")
    )
    shingles = map(RaggedArray.from_lists(batch["shingles"]).row, range(len(batch)))
    return map(
        TileEntry,
        tiles,
        *scalar_columns,
        hyperminhash.unpack_registers(batch["registers"]),
        shingles,
    )
