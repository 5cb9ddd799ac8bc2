"""Cluster customers by behaviour using k-means.

K-means is highly sensitive to initialization, so several k-means++ initializations are sampled and optimized
together. Each pass scans the customers once for all runs and returns only a few aggregates per centroid.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit, min_by, xxhash64

from offerscore.functions.common import sql_double
from offerscore.operators.batches import (
    Arrays,
    in_chunks,
    single_chunk_batches,
    store_chunks,
    sum_over_chunks,
)
from offerscore.operators.metrics import with_label
from offerscore.schema import KEY
from offerscore.sources.scratch import materialize
from offerscore.training.scaling import fit_scaling, standardize_columns

BEHAVIOUR = (
    "log_income",
    "log_monthly_spend",
    "log_avg_balance",
    "log_web_visits",
    "credit_utilization",
)
STARTS = 12
MAX_STEPS = 300
# A run has converged when the relative decrease in its sum of squared distances is at most this value.
TOLERANCE = 1e-4


def cluster_customers(
    features: DataFrame,
    clusters: int = 8,
    feature_cols: Sequence[str] = BEHAVIOUR,
    seed: int = 42,
) -> DataFrame:
    """Return each customer's standardized features, ``label``, 1-based ``cluster`` and ``distance`` to its mean.

    Raises RuntimeError if any run has not converged after ``MAX_STEPS`` iterations.
    """
    customers = materialize(with_label(features).select(KEY, "label", *feature_cols))
    points = customers.select(
        KEY, "label", *standardize_columns(fit_scaling(customers, feature_cols))
    )
    if customers.isEmpty():
        return points.selectExpr("*", "1 AS cluster", "0D AS distance")

    chunks = store_chunks(
        points.select(xxhash64(lit(seed), KEY).alias("lot"), *feature_cols)
    )
    centroids = _fit_best_centroids(
        chunks, feature_cols, _init_centroids(chunks, feature_cols, clusters, seed)
    )
    assignments = points.withColumn(
        "cluster", expr(_nearest_centroid_sql(feature_cols, centroids))
    )
    means = centroids.copy()
    for cluster, *mean in assignments.groupBy("cluster").avg(*feature_cols).collect():
        means[cluster - 1] = mean
    return assignments.withColumn(
        "distance",
        expr(f"sqrt({_squared_distances_sql(feature_cols, means)}[cluster - 1])"),
    )


def describe_clusters(
    assignments: DataFrame, feature_cols: Sequence[str] = BEHAVIOUR
) -> DataFrame:
    """Return each cluster's size, response rate among labelled customers, and standardized centroid."""
    centroid_cols = [avg(name).alias(name) for name in feature_cols]
    return assignments.groupBy("cluster").agg(
        count("*").alias("customers"),
        avg("label").alias("response_rate"),
        *centroid_cols,
    )


def _init_centroids(
    chunks: DataFrame, feature_cols: Sequence[str], clusters: int, seed: int
) -> np.ndarray:
    """Return k-means++ centroids indexed by run, cluster and feature, with at most one cluster per distinct point."""
    rng = np.random.default_rng(seed)
    centroids = np.empty((STARTS, 0, len(feature_cols)))
    for _ in range(clusters):
        sampled = _sample_next_centroids(
            chunks,
            feature_cols,
            centroids,
            rng.integers(2**64, size=STARTS, dtype=np.uint64) | 1,
        )
        if len(sampled) < STARTS:
            break
        centroids = np.concatenate([centroids, np.array(sampled)[:, None]], axis=1)
    return centroids


def _sample_next_centroids(
    chunks: DataFrame,
    feature_cols: Sequence[str],
    centroids: np.ndarray,
    multipliers: np.ndarray,
) -> list[list[float]]:
    """Sample one point per run in a single pass, weighted by squared distance to the nearest existing centroid.

    Each point gets an exponentially distributed key with its weight as the rate, and the smallest key is selected.
    Keys derive from the customer's hash (``lot``), so sampling is deterministic across partitionings and retries.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            coords = np.stack([chunk[name] for name in feature_cols])
            for run, run_centroids in enumerate(centroids):
                weights = (
                    ((coords - run_centroids[:, :, None]) ** 2).sum(axis=1).min(axis=0)
                    if len(run_centroids)
                    else np.ones(coords.shape[1])
                )
                eligible = np.flatnonzero(weights)
                if len(eligible):
                    uniform = (
                        chunk["lot"][eligible].view(np.uint64) * multipliers[run] + 0.5
                    ) / 2.0**64
                    sampling_keys = -np.log(uniform) / weights[eligible]
                    candidate = coords[:, eligible[sampling_keys.argmin()]].tolist()
                    yield pa.record_batch(
                        {
                            "start": [run],
                            "time": [sampling_keys.min()],
                            "point": [candidate],
                        }
                    )

    candidates = chunks.mapInArrow(
        sample_candidates, "start bigint, time double, point array<double>"
    )
    with single_chunk_batches(chunks):
        return [
            point
            for _, point in sorted(
                candidates.groupBy("start").agg(min_by("point", "time")).collect()
            )
        ]


def _fit_best_centroids(
    chunks: DataFrame, feature_cols: Sequence[str], starts: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm from each initialization; pick the run with the fewest empty clusters, then lowest cost."""
    costs = np.full(len(starts), np.inf)
    converged_runs = []
    for _ in range(MAX_STEPS):
        stats = _compute_cluster_stats(chunks, feature_cols, starts)
        sizes = stats[..., :1]
        squared_norms = stats[..., 1]
        sums = stats[..., 2:]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), starts)
        previous_costs = costs
        costs = (squared_norms - (sums * means).sum(axis=2)).sum(axis=1).clip(min=0)
        converged = previous_costs - costs <= TOLERANCE * costs
        converged_runs += zip(
            (sizes[converged] == 0).sum(axis=(1, 2)),
            costs[converged],
            starts[converged].tolist(),
        )
        starts = means[~converged]
        costs = costs[~converged]
        if not len(starts):
            return np.array(min(converged_runs)[-1])
    raise RuntimeError(f"k-means has not converged after {MAX_STEPS} steps")


def _compute_cluster_stats(
    chunks: DataFrame, feature_cols: Sequence[str], starts: np.ndarray
) -> np.ndarray:
    """Compute the point count, sum of squared norms and vector sum per run and cluster in a single pass."""

    def aggregate_chunk(chunk: Arrays) -> np.ndarray:
        points = np.column_stack([chunk[name] for name in feature_cols])
        terms = np.vstack([np.ones(len(points)), (points**2).sum(axis=1), points.T])
        assignments = (
            ((centroids**2).sum(axis=1) - points @ (2 * centroids.T)).argmin(axis=1)
            for centroids in starts
        )
        return np.array(
            [
                [np.bincount(cluster_ids, term, starts.shape[1]) for term in terms]
                for cluster_ids in assignments
            ]
        ).swapaxes(1, 2)

    return sum_over_chunks(
        chunks, aggregate_chunk, (*starts.shape[:2], 2 + len(feature_cols))
    )


def _squared_distances_sql(feature_cols: Sequence[str], centroids: np.ndarray) -> str:
    squared_diffs = [
        [
            f"pow({name} - {sql_double(value)}, 2)"
            for name, value in zip(feature_cols, centroid)
        ]
        for centroid in centroids
    ]
    return f"array({', '.join(map(' + '.join, squared_diffs))})"


def _nearest_centroid_sql(feature_cols: Sequence[str], centroids: np.ndarray) -> str:
    distances = _squared_distances_sql(feature_cols, centroids)
    return f"int(array_position({distances}, array_min({distances})))"
