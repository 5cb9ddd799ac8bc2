"""Isotonic calibration: the least-squares monotonic mapping from probabilities to response rates.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Each range
partition is therefore pooled by its own task, and the remaining blocks are pooled again over progressively
fewer partitions. These blocks have strictly increasing rates, which are distinct fractions, so n rows yield
fewer than about n^(2/3) blocks, and in practice about n^(1/3).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerscore.operators.joins import lookup_join
from offerscore.operators.metrics import class_counts, labelled
from offerscore.sources.scratch import materialize

BLOCKS_PER_TASK = 1_000_000
# Rows are matched to steps by an equi-join on at most this many buckets, each with a similar number of steps.
LOOKUP_CELLS = 4096

_BLOCK_TYPES = {
    "probability_from": "double",
    "responders": "bigint",
    "non_responders": "bigint",
    "probability_to": "double",
    "is_first": "boolean",
}


def fit_isotonic(
    scored: DataFrame, blocks_per_task: int = BLOCKS_PER_TASK
) -> DataFrame:
    """Fit an exact isotonic regression as steps over the intervals ``[probability_from, probability_to)``.

    The first step starts at 0 and the last ends at infinity. The result is empty if no row is labelled.
    """
    counts = class_counts(
        labelled(scored), [col("probability").alias("probability_from")]
    )
    blocks = _pool_partitions(counts.repartitionByRange("probability_from"))
    while (num_partitions := blocks.rdd.getNumPartitions()) > 1:
        target_partitions = min(
            num_partitions // 2, max(1, math.ceil(blocks.count() / blocks_per_task))
        )
        blocks = _pool_partitions(
            blocks.repartitionByRange(target_partitions, "probability_from")
        )
    return blocks.selectExpr(
        "if(is_first, 0D, probability_from) AS probability_from",
        "probability_to",
        "responders + non_responders AS evaluation_rows",
        "responders / (responders + non_responders) AS calibrated_probability",
    )


def apply_isotonic(
    scored: DataFrame, steps: DataFrame, id_col: str = "score_id"
) -> DataFrame:
    """Add ``calibrated_probability`` to every row, without interpolation; null when there are no steps."""
    quantiles = [i / LOOKUP_CELLS for i in range(1, LOOKUP_CELLS)]
    bucket_edges = {
        0.0,
        *steps.approxQuantile("probability_from", quantiles, 1 / LOOKUP_CELLS),
    }
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(bucket_edges), math.inf], outputCol="_cell"
    )
    bucketed_steps = bucketizer.transform(
        steps.drop("evaluation_rows"), {bucketizer.inputCol: "probability_from"}
    )
    bucketed_scores = bucketizer.transform(scored, {bucketizer.inputCol: "probability"})
    return (
        lookup_join(
            bucketed_scores,
            bucketed_steps,
            ["_cell"],
            lookup_rows=bucketed_steps.count(),
            spread_by=[id_col],
            how="left",
        )
        .where(
            "probability_from IS NULL OR probability >= probability_from AND probability < probability_to"
        )
        .drop("_cell", "probability_from", "probability_to")
    )


def _pool_partitions(blocks: DataFrame) -> DataFrame:
    sorted_blocks = blocks.select(
        "probability_from", "responders", "non_responders"
    ).sortWithinPartitions("probability_from")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _BLOCK_TYPES.items())
    return materialize(sorted_blocks.mapInArrow(_pool_adjacent_violators, schema))


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run PAVA on one sorted partition, comparing rates by integer cross-multiplication to avoid rounding errors."""
    stack = []
    for batch in batches:
        for start, responders, non_responders in zip(
            *(column.tolist() for column in _pool_vectorized(batch))
        ):
            while stack and stack[-1][1] * non_responders >= responders * stack[-1][2]:
                start, prev_responders, prev_non_responders = stack.pop()
                responders = responders + prev_responders
                non_responders = non_responders + prev_non_responders
            stack.append((start, responders, non_responders))
    if stack:
        starts, responders, non_responders = zip(*stack)
        ends = [*starts[1:], math.inf]
        is_first = [start == starts[0] for start in starts]
        yield pa.record_batch(
            [starts, responders, non_responders, ends, is_first], list(_BLOCK_TYPES)
        )


def _pool_vectorized(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pool a batch's unambiguous violations in vectorized passes, until a pass removes under 10% of the blocks.

    Floating-point rounding is monotonic, so a decrease between doubles implies a decrease in the exact rates.
    Equal doubles guarantee equal rates only at 0 and 1.
    """
    starts, responders, non_responders = (column.to_numpy() for column in batch.columns)
    prev_block_count = math.inf
    while 1 < len(starts) <= 0.9 * prev_block_count:
        prev_block_count = len(starts)
        rates = responders / (responders + non_responders)
        is_violation = (
            (rates[1:] < rates[:-1])
            | (responders[1:] == 0)
            | (non_responders[:-1] == 0)
        )
        offsets = np.flatnonzero(np.concatenate([[True], ~is_violation]))
        starts = starts[offsets]
        responders = np.add.reduceat(responders, offsets)
        non_responders = np.add.reduceat(non_responders, offsets)
    return starts, responders, non_responders
