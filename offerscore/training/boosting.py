"""Gradient-boosted trees with the scorer's split semantics: strict thresholds, and missing values go right.

Features are binned once. In each pass, tasks sum gradients by leaf, feature and bin over their partition; the
histograms are shuffled by tree and merged, and only the best splits are collected to the driver.

Passes over the data dominate the cost. Growing one level of one tree per pass, as MLlib does, takes 300
passes for 100 trees of depth 3. Here each pass starts several trees, each with its own random half of the
features, and grows all partial trees (``saplings``) by one level. Leaf values always use the current gradients.
A model of the same size takes 22 passes, which any number of fits can share.

Bin edges are exact quantiles, and gradients are quantized so that their sums have no rounding error. Training is
therefore deterministic regardless of row order, partitioning or task retries.
"""

import math
import random
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, when

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal, margins_to_probabilities
from offerscore.model import Leaf, Node, Split, TreeModel, get_leaves, map_leaves
from offerscore.operators.batches import (
    Arrays,
    select_as_doubles,
    in_chunks,
    single_chunk_batches,
    store_chunks,
    use_all_cores,
)
from offerscore.operators.metrics import class_counts
from offerscore.operators.quantiles import quantile_ranks, compute_order_statistics
from offerscore.sources.tables import arrow_schema

BINS = 32
# Sums of multiples of this step are exact in double precision for over 30 billion rows.
GRADIENT_STEP = 2.0**-18
_SPLITS_SCHEMA = "fit int, sapling int, node_no int, value double, feature string, bin int, left double, right double"

_Edges = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class BoostingParams:
    """Parameters for one fit. Rows whose ``fold`` equals ``held_out_fold`` are excluded from training."""

    version: str
    trees: int = 100
    max_depth: int = 3
    held_out_fold: int | None = None
    learning_rate: float = 0.1
    l2: float = 10.0
    min_leaf_weight: float = 1.0
    trees_per_pass: int = 5
    seed: int = 42


class _PartialTree(NamedTuple):
    """A partially built tree whose thresholds are bin indices."""

    root: Node
    depth: int
    features: list[str]


class _FitState:
    """Training state for one fit: its completed and partial trees."""

    def __init__(self, params: BoostingParams, base_score: float) -> None:
        self.settings = params
        self.finished = TreeModel(
            params.version, "campaign_response", "boosted_trees", base_score, ()
        )
        self.saplings: list[_PartialTree] = []
        self.plant()

    def plant(self) -> None:
        num_started = len(self.finished.trees) + len(self.saplings)
        for tree_idx in range(
            num_started,
            min(num_started + self.settings.trees_per_pass, self.settings.trees),
        ):
            features = random.Random(f"{self.settings.seed}/{tree_idx}").sample(
                MODEL_INPUTS, len(MODEL_INPUTS) // 2
            )
            self.saplings.append(_PartialTree(Leaf(1, 0.0), 0, features))

    def deepen(self, splits: Sequence[Row]) -> None:
        new_nodes = {(row.sapling, row.node_no): _node_from_row(row) for row in splits}
        updated_trees = [
            _PartialTree(
                map_leaves(root, lambda leaf, idx=idx: new_nodes[idx, leaf.node_no]),
                depth + 1,
                features,
            )
            for idx, (root, depth, features) in enumerate(self.saplings)
        ]
        completed_roots = [
            tree.root for tree in updated_trees if tree.depth >= self.settings.max_depth
        ]
        self.finished = replace(
            self.finished, trees=(*self.finished.trees, *completed_roots)
        )
        self.saplings = updated_trees[len(completed_roots) :]
        self.plant()

    def model(self, edges: _Edges) -> TreeModel:
        return replace(
            self.finished,
            trees=tuple(
                _bins_to_thresholds(root, edges) for root in self.finished.trees
            ),
        )


def fit_boosted_trees(
    train_df: DataFrame, param_sets: Sequence[BoostingParams]
) -> list[TreeModel]:
    """Train one model per parameter set on materialized rows with the model inputs, a 0/1 ``label`` and a ``fold``.

    Raises ``ValueError`` unless every fit has both classes. Held-out rows never affect a model or its bin edges.
    """
    features_df = select_as_doubles(train_df, MODEL_INPUTS, keep=["label", "fold"])
    fold_counts = class_counts(features_df, ["fold"]).collect()
    fits = [
        _FitState(params, _response_rate(fold_counts, params.held_out_fold))
        for params in param_sets
    ]
    edges = _compute_bin_edges(
        features_df, {params.held_out_fold for params in param_sets}
    )
    binned_df = store_chunks(
        use_all_cores(features_df), lambda chunk: _bin_features(chunk, edges)
    )
    while active_fits := [fit for fit in fits if fit.saplings]:
        splits = _find_splits(binned_df, active_fits)
        for fit_idx, fit in enumerate(active_fits):
            fit.deepen([row for row in splits if row.fit == fit_idx])
    return [fit.model(edges[fit.settings.held_out_fold]) for fit in fits]


def _response_rate(fold_counts: Sequence[Row], held_out_fold: int | None) -> float:
    train_folds = [fold for fold in fold_counts if fold.fold != held_out_fold]
    responders = sum(fold.responders for fold in train_folds)
    non_responders = sum(fold.non_responders for fold in train_folds)
    if not responders or not non_responders:
        raise ValueError("Training needs both responders and non-responders")
    return responders / (responders + non_responders)


def _compute_bin_edges(
    features_df: DataFrame, held_out_folds: set[int | None]
) -> dict[int | None, _Edges]:
    """For each held-out fold, compute ascending bin edges per feature from the remaining rows, in shared passes.

    The edges are the quantiles padded with the largest double, so only missing values fall above the last edge.
    """
    aliases = {
        pair: f"input_{idx}"
        for idx, pair in enumerate(product(held_out_folds, MODEL_INPUTS))
    }
    masked_cols = [
        when(~col("fold").eqNullSafe(fold), col(name)).alias(alias)
        for (fold, name), alias in aliases.items()
    ]
    order_stats = compute_order_statistics(
        features_df.select(masked_cols),
        list(aliases.values()),
        lambda count: quantile_ranks(count, BINS - 2),
    )
    edges = {fold: {} for fold in held_out_folds}
    for (fold, name), alias in aliases.items():
        quantiles = sorted(set(order_stats[alias][1])) if alias in order_stats else []
        edges[fold][name] = np.array(
            quantiles + [sys.float_info.max] * (BINS - 1 - len(quantiles))
        )
    return edges


def _bin_features(chunk: Arrays, edges: Mapping[int | None, _Edges]) -> Arrays:
    """Map each value to its bin index, the number of edges at or below it. NaN sorts last, into the top bin."""
    bins = {
        f"{name} without {fold}": np.searchsorted(
            edges[fold][name], chunk[name], "right"
        ).astype(np.int8)
        for fold, name in product(edges, MODEL_INPUTS)
    }
    return {"label": chunk["label"], "fold": chunk["fold"], **bins}


def _bins_to_thresholds(node: Node, edges: _Edges) -> Node:
    if isinstance(node, Leaf):
        return node
    threshold = float(edges[node.feature][int(node.threshold) - 1])
    return Split(
        node.node_no,
        node.feature,
        threshold,
        _bins_to_thresholds(node.left, edges),
        _bins_to_thresholds(node.right, edges),
    )


def _node_from_row(row: Row) -> Node:
    if row.feature is None:
        return Leaf(row.node_no, row.value)
    left = Leaf(2 * row.node_no, row.left)
    right = Leaf(2 * row.node_no + 1, row.right)
    return Split(row.node_no, row.feature, row.bin, left, right)


def _find_splits(binned_df: DataFrame, fits: Sequence[_FitState]) -> list[Row]:
    """Find each leaf's value and best split for all partial trees in one pass. Tasks hold one histogram per tree."""

    def aggregate_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in in_chunks(batches):
            traversals = {
                fold: _walk_excluding_fold(chunk, fold)
                for fold in {fit.settings.held_out_fold for fit in fits}
            }
            for fit_idx, fit in enumerate(fits):
                for tree_idx, histogram in enumerate(
                    _build_histograms(traversals[fit.settings.held_out_fold], fit)
                ):
                    totals[fit_idx, tree_idx] = (
                        totals.get((fit_idx, tree_idx), 0) + histogram
                    )
        rows = [
            {"fit": fit_idx, "sapling": tree_idx, "sums": sums.tobytes()}
            for (fit_idx, tree_idx), sums in totals.items()
        ]
        yield from pa.Table.from_pylist(rows).to_batches()

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for fit_idx, tree_idx, sums in zip(*batch.to_pydict().values()):
                totals[fit_idx, tree_idx] = totals.get(
                    (fit_idx, tree_idx), 0
                ) + np.frombuffer(sums)
        rows = [
            {"fit": fit_idx, "sapling": tree_idx, **split}
            for (fit_idx, tree_idx), sums in totals.items()
            for split in _select_best_splits(
                sums, fits[fit_idx].saplings[tree_idx], fits[fit_idx].settings
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, splits_schema)

    splits_schema = arrow_schema(_SPLITS_SCHEMA)
    histograms_df = binned_df.mapInArrow(
        aggregate_histograms, "fit bigint, sapling bigint, sums binary"
    )
    with single_chunk_batches(binned_df):
        return (
            histograms_df.repartition("fit", "sapling")
            .mapInArrow(select_splits, _SPLITS_SCHEMA)
            .collect()
        )


def _walk_excluding_fold(chunk: Arrays, fold: int | None) -> TreeTraversal:
    train_indices = np.flatnonzero(chunk["fold"] != fold)
    inputs = {
        name: chunk[f"{name} without {fold}"].take(train_indices)
        for name in MODEL_INPUTS
    }
    return TreeTraversal({"label": chunk["label"].take(train_indices), **inputs})


def _build_histograms(traversal: TreeTraversal, fit: _FitState) -> Iterator[np.ndarray]:
    """Yield each partial tree's residual and Hessian sums, laid out as [feature, leaf, bin, statistic]."""
    probability = margins_to_probabilities(traversal.margin(fit.finished))
    # Pack residuals and Hessians into the real and imaginary parts so that one operation sums both.
    grad_stats = (
        traversal.inputs["label"] - probability + 1j * (probability * (1 - probability))
    )
    quantized_stats = np.rint(grad_stats / GRADIENT_STEP) * GRADIENT_STEP
    leaf_offsets = {
        root: traversal.positions(root).astype(np.intp) * BINS
        for root, _, _ in fit.saplings
    }

    # Trees started in the same pass are initially identical, so they share histograms for their common features.
    @cache
    def build_histogram(root: Node, feature: str) -> np.ndarray:
        sums = np.zeros(len(get_leaves(root)) * BINS, complex)
        np.add.at(sums, leaf_offsets[root] + traversal.inputs[feature], quantized_stats)
        return sums.view(float)

    for root, _, features in fit.saplings:
        yield np.array([build_histogram(root, feature) for feature in features])


def _select_best_splits(
    sums: np.ndarray, sapling: _PartialTree, params: BoostingParams
) -> Iterator[dict]:
    """Yield each leaf's Newton step value and the split that reduces the loss most, if any does."""

    def leaf_value(residual: float, hessian: float) -> float:
        return params.learning_rate * residual / (hessian + params.l2)

    def leaf_gain(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return np.where(
            hessian >= params.min_leaf_weight,
            residual * leaf_value(residual, hessian),
            -math.inf,
        )

    leaves = get_leaves(sapling.root)
    cumulative_sums = sums.reshape(len(sapling.features), len(leaves), BINS, 2).cumsum(
        axis=2
    )
    for leaf, left in zip(leaves, cumulative_sums.transpose(1, 3, 0, 2)):
        parent = left[:, 0, -1]
        right = left[:, :, -1:] - left
        gains = leaf_gain(*left) + leaf_gain(*right)
        feature_idx, bin_idx = np.unravel_index(gains.argmax(), gains.shape)
        result = {"node_no": leaf.node_no, "value": leaf_value(*parent)}
        if gains[feature_idx, bin_idx] > leaf_gain(*parent):
            child_values = {
                "left": leaf_value(*left[:, feature_idx, bin_idx]),
                "right": leaf_value(*right[:, feature_idx, bin_idx]),
            }
            result |= {
                "feature": sapling.features[feature_idx],
                "bin": bin_idx + 1,
                **child_values,
            }
        yield result
