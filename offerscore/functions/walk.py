"""Vectorized NumPy tree traversal over a chunk of rows, for jobs that inspect the trees rather than score."""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np

from offerscore.functions.metrics import LOSS_CLIP
from offerscore.model import Leaf, Node, Path, Split, TreeModel, features_of, get_leaves


class TreeTraversal:
    """Evaluates trees on a chunk of rows, given as one array per feature with NaN for missing values.

    Thresholds are compared in the precision of the arrays. Each distinct comparison is cached.
    """

    def __init__(self, inputs: Mapping[str, np.ndarray]) -> None:
        self.inputs = inputs
        self.rows = len(next(iter(inputs.values())))
        self._decided: dict[tuple[str, float], np.ndarray] = {}

    def goes_left(self, split: Split) -> np.ndarray:
        """Return a mask of the rows that the split would route left, whether or not they reach it."""
        cache_key = split.feature, split.threshold
        if cache_key not in self._decided:
            values = self.inputs[split.feature]
            self._decided[cache_key] = values < values.dtype.type(split.threshold)
        return self._decided[cache_key]

    def agreement(self, path: Path) -> dict[str, np.ndarray]:
        """For each feature on a path, return a mask of the rows that follow the path at every split on that feature."""
        match_masks = {}
        for split, child in path:
            follows_path = (
                self.goes_left(split) if child is split.left else ~self.goes_left(split)
            )
            match_masks[split.feature] = (
                follows_path & match_masks[split.feature]
                if split.feature in match_masks
                else follows_path
            )
        return match_masks

    def visits(
        self, root: Node, row_mask: np.ndarray | None = None
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each node of a tree with a mask of the rows that reach it, in ``iter_nodes`` order."""
        row_mask = np.ones(self.rows, bool) if row_mask is None else row_mask
        yield root, row_mask
        if isinstance(root, Split):
            yield from self.visits(root.left, row_mask & self.goes_left(root))
            yield from self.visits(root.right, row_mask & ~self.goes_left(root))

    def positions(self, root: Node) -> np.ndarray:
        """Return each row's leaf index, numbered left to right, in the smallest unsigned dtype that fits."""
        leaves = get_leaves(root)
        index_type = np.min_scalar_type(len(leaves)).type
        return np.broadcast_to(
            self._positions_below(root, map(index_type, range(len(leaves)))), self.rows
        )

    def _positions_below(
        self, node: Node, leaf_indices: Iterator[np.unsignedinteger]
    ) -> np.ndarray:
        # A recursive closure would create a reference cycle and keep the chunk in memory until garbage collection.
        if isinstance(node, Leaf):
            return next(leaf_indices)
        left = self._positions_below(node.left, leaf_indices)
        right = self._positions_below(node.right, leaf_indices)
        return right - self.goes_left(node).view(np.uint8) * (right - left)

    def values(self, root: Node) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        return np.array([leaf.value for leaf in get_leaves(root)]).take(
            self.positions(root)
        )

    def stages(self, model: TreeModel) -> Iterator[np.ndarray]:
        """Yield each row's cumulative margin after each tree, summed in tree order to match the scorer."""
        margin = np.full(self.rows, model.base_margin)
        for root in model.trees:
            margin = margin + self.values(root)
            yield margin

    def margin(self, model: TreeModel) -> np.ndarray:
        """Return each row's final margin."""
        margin = np.full(self.rows, model.base_margin)
        for root in model.trees:
            margin += self.values(root)
        return margin

    def variants(
        self, model: TreeModel, override_sets: Iterable[Mapping[str, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Yield the margins for each set of feature overrides, re-evaluating only the trees that use those features."""
        baseline_results = [
            (root, features_of(root), self.values(root)) for root in model.trees
        ]
        for overrides in override_sets:
            traversal = TreeTraversal({**self.inputs, **overrides})
            traversal._decided = {
                cache_key: mask
                for cache_key, mask in self._decided.items()
                if cache_key[0] not in overrides
            }
            margin = np.full(self.rows, model.base_margin)
            for root, features, values in baseline_results:
                margin += (
                    values if features.isdisjoint(overrides) else traversal.values(root)
                )
            yield margin


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the same numerically stable logistic function as the scorer."""
    exp_neg_abs = np.exp(-np.abs(margins))
    return np.where(margins >= 0, 1.0, exp_neg_abs) / (1 + exp_neg_abs)


def compute_log_losses(margins: np.ndarray, labels: np.ndarray | int) -> np.ndarray:
    """Return each row's log loss, with the same clipping as the run metrics."""
    losses = np.logaddexp(0, np.where(labels == 1, -margins, margins))
    return losses.clip(-math.log1p(-LOSS_CLIP), -math.log(LOSS_CLIP))
