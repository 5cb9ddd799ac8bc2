"""Poisson bootstrap confidence intervals for per-run metrics.

Each resample gives every row a Poisson(1) weight, so tied rows of the same class can share a single
Poisson(count) draw. Rows are therefore sorted once and never replicated: each task weights its probability
range for all resamples at once and emits partial aggregates per resample. Draws are hashes of the seed, run
and probability, so the result is independent of row order, partitioning and task retries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    percentile,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from offerscore.operators.batches import batch_to_arrays
from offerscore.operators.metrics import auc_from_ranges, class_counts, labelled
from offerscore.operators.ordered import RANGE_ID, assign_range_ids

_TOTALS = ("responders", "non_responders", "true_positive", "false_positive", "wins")
_METRICS = ("accuracy", "precision", "recall", "roc_auc")
# A chunk's weights for all resamples should fit in the CPU cache.
_CHUNK_ROWS = 256


def bootstrap_intervals(
    scored: DataFrame, resamples: int = 200, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute each metric's exact estimate, standard error and percentile interval for runs with both classes."""
    sort_cols = ["run_date", "probability"]
    cells = assign_range_ids(
        class_counts(labelled(scored), [*sort_cols, "prediction"]), sort_cols
    )
    range_totals = (
        cells.sortWithinPartitions(*sort_cols)
        .withColumn("key", xxhash64(lit(seed), *sort_cols))
        .mapInArrow(
            lambda batches: _resample_range(batches, resamples),
            f"{RANGE_ID} int, run_date date, resample int, "
            + ", ".join(f"{name} double" for name in _TOTALS),
        )
    )
    correct_count = F.expr("sum(true_positive + non_responders - false_positive)")
    metrics = range_totals.groupBy("run_date", "resample").agg(
        try_divide(correct_count, F.expr("sum(responders + non_responders)")).alias(
            "accuracy"
        ),
        F.expr(
            "try_divide(sum(true_positive), sum(true_positive + false_positive)) AS precision"
        ),
        F.expr("try_divide(sum(true_positive), sum(responders)) AS recall"),
        auc_from_ranges().alias("roc_auc"),
    )

    is_original = col("resample") == 0
    resampled_value = when(~is_original, col("value"))
    tail_probability = (1 - confidence) / 2
    aggregations = {
        "estimate": F.max(when(is_original, col("value"))),
        "std_error": F.round(stddev_samp(resampled_value), 12),
        "ci_lower": percentile(resampled_value, tail_probability),
        "ci_upper": percentile(resampled_value, 1 - tail_probability),
    }
    return (
        metrics.withColumn("has_both_labels", col("roc_auc").isNotNull())
        .unpivot(
            ["run_date", "resample", "has_both_labels"],
            list(_METRICS),
            "metric",
            "value",
        )
        .groupBy("run_date", "metric")
        .agg(
            bool_or("has_both_labels").alias("kept"),
            *(zeroifnull(expr).alias(name) for name, expr in aggregations.items()),
        )
        .where("kept")
        .drop("kept")
    )


def poisson_draws(means: np.ndarray, keys: np.ndarray, num_draws: int) -> np.ndarray:
    """Return one row of deterministic Poisson draws per integer mean, seeded by its 64-bit key."""
    samples = np.zeros((len(means), num_draws))
    for mean in np.unique(means[means > 0]):
        half_width = 10 * int(np.sqrt(mean)) + 10
        support = np.arange(max(0, mean - half_width), mean + half_width)
        log_weights = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
        mask = means == mean
        samples[mask] = support[
            np.searchsorted(
                cum_weights / cum_weights[-1], _uniform_draws(keys[mask], num_draws)
            )
        ]
    return samples


def _uniform_draws(keys: np.ndarray, num_draws: int) -> np.ndarray:
    """Return the first ``num_draws`` outputs of a SplitMix64 generator seeded with each key, scaled to [0, 1)."""
    state = keys.view(np.uint64)[:, None] + np.arange(
        1, num_draws + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> 31)) >> 11) * 2.0**-53


def _resample_range(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``_TOTALS`` per run and resample for one sorted range. Resample 0 is the original data."""
    totals = {}
    for batch in batches:
        cells = batch_to_arrays(batch)
        for run_date in np.unique(cells["run_date"]):
            indices = np.flatnonzero(cells["run_date"] == run_date)
            run_totals = totals.setdefault(
                (cells[RANGE_ID][0], run_date), np.zeros((len(_TOTALS), resamples + 1))
            )
            for start in range(0, len(indices), _CHUNK_ROWS):
                _accumulate_cells(
                    run_totals,
                    {
                        name: column[indices[start : start + _CHUNK_ROWS]]
                        for name, column in cells.items()
                    },
                )
    for (range_id, run_date), run_totals in totals.items():
        resample_ids = np.arange(resamples + 1, dtype=np.int32)
        key_columns = {
            RANGE_ID: np.full_like(resample_ids, range_id),
            "run_date": np.full(len(resample_ids), run_date),
        }
        yield pa.record_batch(
            {**key_columns, "resample": resample_ids, **dict(zip(_TOTALS, run_totals))}
        )


def _accumulate_cells(run_totals: np.ndarray, cells: dict[str, np.ndarray]) -> None:
    """Add cells to ``run_totals`` in place. Probabilities must be ascending, both within and across calls."""
    responders, non_responders = (
        np.column_stack(
            [cells[name], poisson_draws(cells[name], keys, run_totals.shape[1] - 1)]
        )
        for name, keys in (
            ("responders", cells["key"]),
            ("non_responders", ~cells["key"]),
        )
    )
    non_responders_below = (
        run_totals[_TOTALS.index("non_responders")]
        + np.cumsum(non_responders, axis=0)
        - non_responders / 2
    )
    is_selected = cells["prediction"] == 1
    increments = (
        responders,
        non_responders,
        responders[is_selected],
        non_responders[is_selected],
        responders * non_responders_below,
    )
    run_totals += [increment.sum(axis=0) for increment in increments]
