"""Reason codes: the features that contribute most to each customer's score, by decision path attribution."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerscore.explain.traffic import compute_node_covers
from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal
from offerscore.model import Node, TreeModel, features_of, get_leaves, iter_leaf_paths
from offerscore.operators.batches import batch_to_arrays, select_as_doubles
from offerscore.schema import KEY
from offerscore.sources.scratch import materialize

# Minimum absolute contribution, in log-odds, to report as a reason code.
CONTRIBUTION_EPSILON = 1e-9


def compute_reason_codes(
    features: DataFrame, model: TreeModel, max_reasons: int = 3
) -> DataFrame:
    """Return each customer's top log-odds contributions by absolute value, breaking ties by feature name.

    A node's expected value is the mean leaf value of the customers who reach it. Each split on a decision
    path attributes the change in expected value to the split feature.
    """
    inputs = materialize(select_as_doubles(features, MODEL_INPUTS, keep=[KEY]))
    tree_contributions = [
        _compute_leaf_contributions(root, covers)
        for root, covers in zip(model.trees, compute_node_covers(inputs, model))
    ]
    feature_names = sorted(MODEL_INPUTS)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            traversal = TreeTraversal(batch_to_arrays(batch))
            totals = {name: np.zeros(len(batch)) for name in feature_names}
            for root, feature_contributions in zip(model.trees, tree_contributions):
                leaf_indices = traversal.positions(root)
                for name, leaf_contributions in feature_contributions.items():
                    totals[name] += leaf_contributions.take(leaf_indices)
            contributions = np.column_stack(list(totals.values()))
            top_indices = np.argsort(-np.abs(contributions), axis=1, kind="stable")[
                :, :max_reasons
            ]
            top_contributions = np.take_along_axis(contributions, top_indices, axis=1)
            row_indices, ranks = np.nonzero(
                np.abs(top_contributions) >= CONTRIBUTION_EPSILON
            )
            yield pa.record_batch(
                {
                    KEY: batch[KEY].take(row_indices),
                    "reason_rank": (ranks + 1).astype(np.int32),
                    "feature": pa.array(feature_names).take(
                        top_indices[row_indices, ranks]
                    ),
                    "contribution": top_contributions[row_indices, ranks],
                }
            )

    key_type = inputs.schema[KEY].dataType.simpleString()
    return inputs.mapInArrow(
        explain_batches,
        f"{KEY} {key_type}, reason_rank int, feature string, contribution double",
    )


def _compute_leaf_contributions(
    root: Node, covers: Mapping[int, int]
) -> dict[str, np.ndarray]:
    """Return the contribution of each feature in a tree along the path to each leaf."""

    def compute_expected_value(node: Node) -> float:
        return sum(
            leaf.value * covers[leaf.node_no] for leaf in get_leaves(node)
        ) / max(covers[node.node_no], 1)

    contributions = {
        name: np.zeros(len(get_leaves(root))) for name in features_of(root)
    }
    for leaf_index, (_, path) in enumerate(iter_leaf_paths(root)):
        for split, child in path:
            contributions[split.feature][leaf_index] += compute_expected_value(
                child
            ) - compute_expected_value(split)
    return contributions
