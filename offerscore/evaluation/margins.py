"""Exact metrics for many scorers on the same rows, such as every stage of a model.

One row per customer and scorer would multiply the shuffle size by the number of scorers. Instead, tasks compute
value counts of each scorer's margins by label, split them into ranges of similar size, and serialize them for
the shuffle. Each range is ranked independently, and the range totals are combined into the AUC as in ``roc_auc``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from offerscore.functions.scores import DEFAULT_SCALE
from offerscore.functions.tally import ValueCounts
from offerscore.functions.walk import compute_log_losses, margins_to_probabilities
from offerscore.operators.batches import Arrays, in_chunks
from offerscore.operators.metrics import auc_from_ranges
from offerscore.operators.ordered import RANGE_ID
from offerscore.operators.quantiles import build_quantile_summaries

# A task ranks an entire range in memory, which takes several times the size of its serialized value counts.
ROWS_PER_RANGE = 500_000

Scorers = Callable[[Arrays], Iterable[tuple[np.ndarray, np.ndarray]]]

_RANGE_TOTALS = ("responders", "non_responders", "wins", "right", "loss")


def evaluate_scorers(
    stored_inputs: DataFrame, scorers: Scorers, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Compute ``evaluation_rows``, ``accuracy``, ``roc_auc`` and ``log_loss`` per zero-based ``scorer`` index.

    Given a chunk of rows, ``scorers`` must yield every scorer's margins and 0/1 labels in a consistent
    order. AUC and log loss are null unless both classes are present. Scorers with no rows are omitted.
    """
    needs_ranges = stored_inputs.count() > rows_per_range
    summaries = (
        build_quantile_summaries(
            stored_inputs, lambda chunk: (margins for margins, _ in scorers(chunk))
        )
        if needs_ranges
        else {}
    )

    def count_margins_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            for scorer_id, (margins, labels) in enumerate(scorers(chunk)):
                for label in (0, 1):
                    value_counts = ValueCounts.of(margins[labels == label])
                    range_ids, serialized_counts = _split_by_range(
                        value_counts, summaries.get(scorer_id), rows_per_range
                    )
                    columns = [
                        np.full_like(range_ids, scorer_id),
                        range_ids,
                        np.full_like(range_ids, label),
                        serialized_counts,
                    ]
                    yield pa.record_batch(
                        columns, ["scorer", RANGE_ID, "label", "tally"]
                    )

    key_schema = f"scorer bigint, {RANGE_ID} bigint"
    return (
        stored_inputs.mapInArrow(
            count_margins_by_range, f"{key_schema}, label bigint, tally binary"
        )
        .groupBy("scorer", RANGE_ID)
        .applyInArrow(
            _compute_range_totals,
            ", ".join([key_schema, *(f"{name} double" for name in _RANGE_TOTALS)]),
        )
        .groupBy("scorer")
        .agg(
            expr("bigint(sum(responders + non_responders)) AS evaluation_rows"),
            expr("sum(right) / sum(responders + non_responders) AS accuracy"),
            auc_from_ranges().alias("roc_auc"),
            expr("sum(loss) / sum(responders + non_responders) AS log_loss"),
        )
        .withColumn("log_loss", when(col("roc_auc").isNotNull(), col("log_loss")))
    )


def _split_by_range(
    value_counts: ValueCounts, summary: ValueCounts | None, rows_per_range: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the IDs and serialized value counts of non-empty ranges. ``summary`` only balances the range sizes."""
    ranks = (
        summary.estimated_ranks(value_counts.values)
        if summary
        else np.zeros(len(value_counts.values), np.int64)
    )
    range_ids, starts = np.unique(ranks // rows_per_range, return_index=True)
    return range_ids, value_counts.pack_parts(starts)


def _compute_range_totals(cells: pa.Table) -> pa.Table:
    """Compute the ``_RANGE_TOTALS`` for a single scorer and range."""
    labels = cells["label"].to_numpy()
    positives, negatives = (
        ValueCounts.merge(cells["tally"].filter(labels == label).to_pylist())
        for label in (1, 0)
    )
    is_true_positive, is_false_positive = (
        margins_to_probabilities(value_counts.values) >= DEFAULT_SCALE.threshold
        for value_counts in (positives, negatives)
    )
    totals = (
        positives.rows,
        negatives.rows,
        positives.counts @ negatives.rows_below(positives.values),
        positives.counts[is_true_positive].sum()
        + negatives.counts[~is_false_positive].sum(),
        positives.counts @ compute_log_losses(positives.values, 1)
        + negatives.counts @ compute_log_losses(negatives.values, 0),
    )
    key_columns = {name: cells[name][:1] for name in ("scorer", RANGE_ID)}
    return pa.table(
        {
            **key_columns,
            **{name: [float(total)] for name, total in zip(_RANGE_TOTALS, totals)},
        }
    )
