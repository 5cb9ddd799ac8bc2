"""Exact Shapley contributions of each feature to each customer's margin (path-dependent TreeSHAP).

The value function is a sum of one term per leaf, and each term depends on a customer only through which
features satisfy the splits on that leaf's path. Each leaf's Shapley values are therefore precomputed for
every such match pattern, and a customer's contributions are sums of table lookups.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from offerscore.explain.traffic import compute_node_covers
from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal
from offerscore.model import Leaf, Path, TreeModel, iter_leaf_paths
from offerscore.operators.batches import batch_to_arrays, select_as_doubles
from offerscore.operators.columns import aggregate_per_feature
from offerscore.operators.joins import join_reports_by_key
from offerscore.schema import KEY
from offerscore.sources.scratch import materialize


def compute_shapley_values(features: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per customer and one column per feature; each row sums to its margin minus the mean margin."""
    inputs = materialize(select_as_doubles(features, MODEL_INPUTS, keep=[KEY]))
    lookup_tables = [
        (path, _build_pattern_table(leaf, path, covers))
        for root, covers in zip(model.trees, compute_node_covers(inputs, model))
        for leaf, path in iter_leaf_paths(root)
    ]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            traversal = TreeTraversal(batch_to_arrays(batch))
            totals = {name: np.zeros(len(batch)) for name in MODEL_INPUTS}
            for path, lookup_table in lookup_tables:
                pattern = np.zeros(len(batch), np.intp)
                for match_mask in reversed(traversal.agreement(path).values()):
                    pattern += pattern + match_mask
                for name, values_by_pattern in lookup_table.items():
                    totals[name] += values_by_pattern.take(pattern)
            yield pa.record_batch({KEY: batch[KEY], **totals})

    return inputs.mapInArrow(
        explain_batches, ", ".join(f"{name} {dtype}" for name, dtype in inputs.dtypes)
    )


def compute_global_importance(contributions: DataFrame) -> DataFrame:
    """Return each feature's mean absolute, minimum and maximum contribution across all customers."""
    summaries = aggregate_per_feature(
        contributions,
        MODEL_INPUTS,
        avg(F.abs("value")).alias("mean_abs_contribution"),
        F.min("value").alias("min_contribution"),
        F.max("value").alias("max_contribution"),
    )
    return join_reports_by_key("feature", MODEL_INPUTS, summaries)


def _build_pattern_table(
    leaf: Leaf, path: Path, covers: Mapping[int, int]
) -> dict[str, np.ndarray]:
    """Precompute a leaf's Shapley values for each feature on its path, indexed by match pattern.

    Bit ``i`` of a pattern is set when feature ``i`` satisfies all of its splits on the path.

    A coalition's value is the leaf value times one factor per path feature: its match indicator (0 or 1)
    if it is in the coalition, otherwise the fraction of customers that its splits route along the path.
    For such a product, Owen's formula expresses the Shapley value as the integral of a polynomial, which
    Gauss-Legendre quadrature evaluates exactly.
    """
    cover_fractions = {}
    for split, child in path:
        parent_cover = covers[split.node_no]
        cover_fractions[split.feature] = cover_fractions.get(split.feature, 1.0) * (
            covers[child.node_no] / parent_cover if parent_cover else 0.5
        )
    absent_factors = np.array(list(cover_fractions.values()))
    factor_deltas = (
        np.arange(2 ** len(cover_fractions))[:, None] >> np.arange(len(cover_fractions))
        & 1
    ) - absent_factors
    points, weights = np.polynomial.legendre.leggauss(len(cover_fractions) // 2 + 1)
    factors = absent_factors + (points[:, None, None] + 1) / 2 * factor_deltas
    return {
        name: leaf.value
        * factor_deltas[:, index]
        * (weights / 2 @ np.delete(factors, index, axis=2).prod(axis=2))
        for index, name in enumerate(cover_fractions)
    }
