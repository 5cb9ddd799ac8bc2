"""Partial dependence: the mean margin when one feature is fixed to the same value for all customers.

No rescoring is needed. With one feature fixed, a customer reaches a leaf exactly when the fixed value and
their other features satisfy the split conditions on its path. A single pass counts the matching customers
per leaf and feature, and every feature's full curve is derived from these counts.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal
from offerscore.model import Split, TreeModel, iter_leaf_paths
from offerscore.operators.batches import Arrays, select_as_doubles, sum_over_chunks
from offerscore.sources.tables import local_table


def compute_partial_dependence(features: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the exact mean margin just below and at each split threshold of each feature."""
    thresholds = defaultdict(set)
    for _, node in model.nodes():
        if isinstance(node, Split):
            thresholds[node.feature].add(node.threshold)
    # Curves are piecewise constant, so the grid only needs one point below all thresholds and one at each.
    grids = {
        name: np.array([-np.inf, *sorted(values)])
        for name, values in thresholds.items()
    }
    leaf_paths = [
        leaf_path for root in model.trees for leaf_path in iter_leaf_paths(root)
    ]

    def sum_margins(inputs: Arrays) -> np.ndarray:
        traversal = TreeTraversal(inputs)
        grid_traversal = TreeTraversal({**inputs, **grids})
        baseline_sum = traversal.rows * model.base_margin
        deltas = {name: np.zeros(len(values)) for name, values in grids.items()}
        for leaf, path in leaf_paths:
            feature_masks = traversal.agreement(path)
            leaf_row_count = _count_matching_rows(
                traversal.rows, list(feature_masks.values())
            )
            baseline_sum += leaf.value * leaf_row_count
            for name, grid_mask in grid_traversal.agreement(path).items():
                candidate_count = _count_matching_rows(
                    traversal.rows,
                    [mask for other, mask in feature_masks.items() if other != name],
                )
                deltas[name] += leaf.value * (
                    candidate_count * grid_mask - leaf_row_count
                )
        return np.concatenate(
            [[traversal.rows], *(baseline_sum + delta for delta in deltas.values())]
        )

    sizes = [1, *map(len, grids.values())]
    sums = sum_over_chunks(
        select_as_doubles(features, MODEL_INPUTS), sum_margins, sum(sizes)
    )
    [customer_count], *curves = np.split(sums, np.cumsum(sizes)[:-1])
    rows = []
    for (name, values), curve in zip(grids.items(), curves):
        means = (
            (curve / customer_count).tolist() if customer_count else [None] * len(curve)
        )
        rows += [(name, *point) for point in zip(values[1:].tolist(), means, means[1:])]
    schema = "feature string, threshold double, margin_below double, margin_from double"
    return local_table(features.sparkSession, rows, schema)


def _count_matching_rows(total_rows: int, masks: list[np.ndarray]) -> int:
    return np.count_nonzero(np.logical_and.reduce(masks)) if masks else total_rows
