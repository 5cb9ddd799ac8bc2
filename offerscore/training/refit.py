"""Refit a model on current labels: keep every split, and recompute the leaf values tree by tree.

Each tree's values depend on the preceding trees, but several trees can be refitted from one pass over the data.
Let ``q = tanh(margin / 2)``, so that the probability is ``(1 + q) / 2``. Adding ``d`` to the margin turns
``q`` into ``(q + t) / (1 + q * t)`` with ``t = tanh(d / 2)``, which is a power series in ``q``. Customers
assigned to the same leaves in the next few trees have the same ``d``. Spark therefore sums the powers of ``q``
per leaf combination, and those trees' leaf values are derived from the sums to double precision.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate
from operator import mul

import numpy as np
from pyspark.sql import DataFrame

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal
from offerscore.model import Leaf, Node, TreeModel, get_leaves, map_leaves
from offerscore.operators.batches import (
    Arrays,
    select_as_doubles,
    store_chunks,
    sum_over_chunks,
)
from offerscore.operators.metrics import labelled
from offerscore.sources.tables import local_table

# Maximum number of leaf combinations across the trees in one pass, which bounds the size of its result.
MAX_COMBINATIONS = 32_768
MAX_TREES_PER_PASS = 16
# With this many powers, the truncation error is below 1e-13 as long as no margin shift exceeds SHIFT_LIMIT.
POWERS = 20
SHIFT_LIMIT = 0.35


def refit_leaves(
    features: DataFrame,
    model: TreeModel,
    version: str,
    learning_rate: float = 0.05,
    l2: float = 1.0,
) -> tuple[TreeModel, DataFrame]:
    """Return the refitted model and a table of each leaf's labelled customer count, old value and new value.

    A leaf's new value is one damped Newton step from the margins of the previously refitted trees.
    The trees are traversed only once; later passes read the materialized leaf indices.
    """

    def compute_leaf_indices(chunk: Arrays) -> Arrays:
        # Sharing one traversal across all trees would cache every row's decision at every split of the model.
        leaf_indices = {
            f"tree_{n}": TreeTraversal(chunk).positions(root)
            for n, root in enumerate(model.trees)
        }
        return {"label": chunk["label"], **leaf_indices}

    leaf_chunks = store_chunks(
        select_as_doubles(labelled(features), MODEL_INPUTS, keep=["label"]),
        compute_leaf_indices,
    )
    leaf_values, customer_counts = [], []
    while leaf_counts := _next_pass_leaf_counts(model.trees[len(leaf_values) :]):
        stats = _LeafCombinationStats(
            leaf_chunks, model.base_margin, leaf_values, leaf_counts
        )
        for num_leaves, leaf_indices in zip(leaf_counts, stats.positions):
            if np.abs(stats.shift).max(initial=0) > SHIFT_LIMIT:
                break
            count, residual, hessian = (
                np.bincount(leaf_indices, sums, num_leaves) for sums in stats.sums()
            )
            customer_counts.append(count)
            leaf_values.append(learning_rate * residual / (hessian + l2))
            stats.shift += leaf_values[-1][leaf_indices]

    refitted_trees, report_rows = [], []
    for tree_no, (root, counts, new_values) in enumerate(
        zip(model.trees, customer_counts, leaf_values), 1
    ):
        new_leaves = {
            leaf: Leaf(leaf.node_no, value)
            for leaf, value in zip(get_leaves(root), new_values.tolist())
        }
        refitted_trees.append(map_leaves(root, new_leaves.get))
        report_rows += [
            (tree_no, leaf.node_no, int(count), leaf.value, new_leaves[leaf].value)
            for leaf, count in zip(new_leaves, counts)
        ]
    schema = (
        "tree_no int, node_no int, labelled bigint, old_value double, new_value double"
    )
    return replace(model, version=version, trees=tuple(refitted_trees)), local_table(
        features.sparkSession, report_rows, schema
    )


def _next_pass_leaf_counts(roots: Sequence[Node]) -> list[int]:
    """Return the leaf counts of the trees that fit in the next pass, including at least one tree if any remain."""
    leaf_counts = [len(get_leaves(root)) for root in roots[:MAX_TREES_PER_PASS]]
    return leaf_counts[
        : max(
            1,
            sum(
                combinations <= MAX_COMBINATIONS
                for combinations in accumulate(leaf_counts, mul)
            ),
        )
    ]


class _LeafCombinationStats:
    """Aggregates per leaf combination for the trees in one pass, and each one's margin ``shift`` since that pass."""

    def __init__(
        self,
        leaf_chunks: DataFrame,
        base_margin: float,
        leaf_values: Sequence[np.ndarray],
        leaf_counts: list[int],
    ) -> None:
        num_combinations = math.prod(leaf_counts)

        def compute_power_sums(chunk: Arrays) -> np.ndarray:
            labels, *leaf_indices = chunk.values()
            margins = sum(
                map(np.take, leaf_values, leaf_indices),
                np.full(len(labels), base_margin),
            )
            combination_ids = np.ravel_multi_index(
                leaf_indices[len(leaf_values) : len(leaf_values) + len(leaf_counts)],
                leaf_counts,
            )
            powers = accumulate([np.tanh(margins / 2)] * POWERS, mul)
            return np.array(
                [
                    np.bincount(combination_ids, term, num_combinations)
                    for term in (labels, None, *powers)
                ]
            )

        sums = sum_over_chunks(
            leaf_chunks, compute_power_sums, (POWERS + 2, num_combinations)
        )
        observed_ids = np.flatnonzero(sums[1])
        self.positions = np.unravel_index(observed_ids, leaf_counts)
        self.responders = sums[0, observed_ids]
        self.powers = sums[1:, observed_ids]
        self.shift = np.zeros(len(observed_ids))

    def sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each combination's count and sums of ``label - p`` and ``p * (1 - p)`` at the shifted margins."""
        t = np.tanh(self.shift / 2)
        k = np.arange(POWERS - 1)[:, None]
        customer_counts = self.powers[0]
        series = (1 - t * t) * (-t) ** k
        shifted_q = customer_counts * t + (series * self.powers[1:-1]).sum(axis=0)
        hessian = ((k + 1) * series * (self.powers[:-2] - self.powers[2:])).sum(
            axis=0
        ) / 4
        return (
            customer_counts,
            self.responders - (customer_counts + shifted_q) / 2,
            hessian,
        )
