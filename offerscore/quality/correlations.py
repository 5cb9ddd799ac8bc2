"""Pearson correlation of every pair of model inputs, using pairwise-complete observations.

Each task computes centred moments per pair using matrix products, and Spark merges the partial results.
The merge uses the pairwise update of Chan, Golub and LeVeque, which avoids the catastrophic cancellation
of naive sums of squares and keeps the variance of a constant input at exactly zero.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide, zeroifnull

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.metrics import clip
from offerscore.operators.batches import batch_to_arrays, select_as_doubles
from offerscore.sources.tables import local_table

_MOMENTS_SCHEMA = "pair bigint, rows double, mean_a double, mean_b double, square_a double, square_b double, product double"


def correlate_inputs(
    features_df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return one row per pair of inputs. The correlation is null if either is constant over the pair's rows."""
    names = sorted(input_cols)
    indices_a, indices_b = np.triu_indices(len(names), 1)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = _PairMoments(len(names))
        for batch in batches:
            moments.add(np.column_stack(list(batch_to_arrays(batch).values())))
        matrices = (
            moments.rows,
            moments.mean,
            moments.mean.T,
            moments.square,
            moments.square.T,
            moments.product,
        )
        columns = [
            np.arange(len(indices_a)),
            *(matrix[indices_a, indices_b] for matrix in matrices),
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
        )

    moments_df = (
        select_as_doubles(features_df, names)
        .mapInArrow(compute_partial_moments, _MOMENTS_SCHEMA)
        .where("rows > 0")
    )
    pairs_df = local_table(
        features_df.sparkSession,
        [
            (pair_id, names[a], names[b])
            for pair_id, (a, b) in enumerate(zip(indices_a, indices_b))
        ],
        "pair bigint, feature_a string, feature_b string",
    )
    return pairs_df.join(broadcast(_merge(moments_df)), "pair", "left").select(
        "feature_a",
        "feature_b",
        zeroifnull("pair_rows").alias("pair_rows"),
        "correlation",
    )


def _merge(moments_df: DataFrame) -> DataFrame:
    """Merge the partial moments (one row per pair and task) and compute each pair's correlation."""
    pair_window = Window.partitionBy("pair")
    row_count = col("rows")
    shifts = {
        f"shift_{side}": col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }
    centred_shifts = {
        name: col(name)
        - F.sum(row_count * col(name)).over(pair_window)
        / F.sum(row_count).over(pair_window)
        for name in shifts
    }
    denominator = expr(
        "sqrt(sum(square_a + rows * shift_a * shift_a)) * sqrt(sum(square_b + rows * shift_b * shift_b))"
    )
    correlation = try_divide(
        expr("sum(product + rows * shift_a * shift_b)"), denominator
    )
    return (
        moments_df.withColumns(shifts)
        .withColumns(centred_shifts)
        .groupBy("pair")
        .agg(
            F.sum(row_count).cast("bigint").alias("pair_rows"),
            clip(correlation, -1.0, 1.0).alias("correlation"),
        )
    )


class _PairMoments:
    """Running pairwise moments. Entry ``[a, b]`` describes input ``a`` over rows where ``a`` and ``b`` are finite."""

    def __init__(self, num_inputs: int) -> None:
        self.rows, self.mean, self.square, self.product = np.zeros(
            (4, num_inputs, num_inputs)
        )

    def add(self, values: np.ndarray) -> None:
        """Update the moments from a (rows, inputs) matrix, grouping rows by missing-value pattern."""
        is_finite = np.isfinite(values)
        patterns = np.packbits(is_finite, axis=1)
        order = np.lexsort(patterns.T)
        split_points = 1 + np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1))
        for row_indices in np.split(order, split_points):
            is_present = is_finite[row_indices[0]]
            self._add_block(np.where(is_present, values[row_indices], 0.0), is_present)

    def _add_block(self, values: np.ndarray, is_present: np.ndarray) -> None:
        mean = values[0] + (values - values[0]).mean(axis=0)
        centred = values - mean
        comoments = centred.T @ centred
        pair_mask = np.outer(is_present, is_present)
        block_counts = pair_mask * len(values)
        weight = block_counts / np.maximum(self.rows + block_counts, 1)
        delta = pair_mask * (mean[:, None] - self.mean)
        self.square += (
            pair_mask * comoments.diagonal()[:, None]
            + self.rows * weight * delta * delta
        )
        self.product += comoments + self.rows * weight * delta * delta.T
        self.mean += weight * delta
        self.rows += block_counts
