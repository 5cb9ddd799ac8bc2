"""Immutable data structures for a boosted ensemble of binary decision trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

from offerscore.functions.features import MODEL_INPUTS

PRODUCTION_VERSION = "1.0"


@dataclass(frozen=True)
class Leaf:
    """A terminal node whose ``value``, in log-odds, is added to the margin."""

    node_no: int
    value: float


@dataclass(frozen=True)
class Split:
    """A decision node. Rows go left if the feature is strictly below the threshold; missing values go right."""

    node_no: int
    feature: str
    threshold: float
    left: Node
    right: Node


Node = Leaf | Split
Path = tuple[tuple[Split, Node], ...]


@dataclass(frozen=True)
class TreeModel:
    """A versioned tree ensemble. ``trees`` holds the root nodes in order; tree numbers start at 1."""

    version: str
    name: str
    model_type: str
    base_score: float
    trees: tuple[Node, ...]

    def __post_init__(self) -> None:
        if not 0 < self.base_score < 1:
            raise ValueError(
                f"Model {self.version}: base_score must lie strictly between 0 and 1"
            )
        unknown_features = sorted(self.features() - set(MODEL_INPUTS))
        if unknown_features:
            raise ValueError(
                f"Model {self.version} splits on unknown inputs: {', '.join(unknown_features)}"
            )

    @property
    def base_margin(self) -> float:
        """The initial margin: ``base_score`` converted to log-odds."""
        return math.log(self.base_score / (1 - self.base_score))

    def nodes(self) -> Iterator[tuple[int, Node]]:
        """Yield ``(tree_no, node)`` for every node in the ensemble."""
        for tree_no, root in enumerate(self.trees, 1):
            for node in iter_nodes(root):
                yield tree_no, node

    def features(self) -> set[str]:
        """Return the features used by at least one split."""
        return set().union(*map(features_of, self.trees))


def iter_nodes(root: Node) -> Iterator[Node]:
    """Yield the nodes of a tree in pre-order."""
    yield root
    if isinstance(root, Split):
        yield from iter_nodes(root.left)
        yield from iter_nodes(root.right)


def get_leaves(root: Node) -> list[Leaf]:
    """Return the leaves of a tree from left to right."""
    return [node for node in iter_nodes(root) if isinstance(node, Leaf)]


def features_of(root: Node) -> set[str]:
    """Return the features that a tree splits on."""
    return {node.feature for node in iter_nodes(root) if isinstance(node, Split)}


def iter_leaf_paths(root: Node, path: Path = ()) -> Iterator[tuple[Leaf, Path]]:
    """Yield each leaf with its path from the root, as (split, child) pairs."""
    if isinstance(root, Leaf):
        yield root, path
    else:
        for child in (root.left, root.right):
            yield from iter_leaf_paths(child, (*path, (root, child)))


def map_leaves(root: Node, transform: Callable[[Leaf], Node]) -> Node:
    """Return a copy of the tree with each leaf replaced by ``transform(leaf)``."""
    if isinstance(root, Leaf):
        return transform(root)
    return replace(
        root,
        left=map_leaves(root.left, transform),
        right=map_leaves(root.right, transform),
    )


def build_trees(rows: Iterable[Mapping]) -> tuple[Node, ...]:
    """Build trees from split and leaf rows, raising on cycles and on missing, conflicting or unreachable nodes."""
    unvisited = {}
    for row in rows:
        node_key = row["tree_no"], row["node_no"]
        if unvisited.setdefault(node_key, row) != row:
            raise ValueError(f"Tree {node_key[0]} defines node {node_key[1]} twice")

    def build_subtree(tree_no: int, node_no: int) -> Node:
        row = unvisited.pop((tree_no, node_no), None)
        if row is None:
            raise ValueError(
                f"Tree {tree_no} is incomplete: node {node_no} is absent or has two parents"
            )
        value = row["leaf_value"] if row["feature"] is None else row["threshold"]
        if value is None or not math.isfinite(value):
            raise ValueError(f"Tree {tree_no}, node {node_no} holds no finite number")
        if row["feature"] is None:
            return Leaf(node_no, value)
        return Split(
            node_no,
            row["feature"],
            value,
            build_subtree(tree_no, row["left_no"]),
            build_subtree(tree_no, row["right_no"]),
        )

    num_trees = max((tree_no for tree_no, _ in unvisited), default=0)
    trees = tuple(build_subtree(tree_no, 1) for tree_no in range(1, num_trees + 1))
    if unvisited:
        raise ValueError(
            f"No root leads to these (tree, node) pairs: {sorted(unvisited)}"
        )
    return trees
