"""Count the customers that reach each tree node, to expose dead branches and routing caused by missing values."""

import numpy as np
from pyspark.sql import DataFrame

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal
from offerscore.model import Split, TreeModel
from offerscore.operators.batches import Arrays, select_as_doubles, sum_over_chunks
from offerscore.operators.metrics import with_label
from offerscore.sources.tables import local_table

_SCHEMA = (
    "tree_no int, node_no int, feature string, "
    "customers bigint, labelled bigint, responders bigint, missing_routed bigint"
)


def compute_node_traffic(features: DataFrame, model: TreeModel) -> DataFrame:
    """Return total, labelled, responder and missing-split-feature counts for every node, including unreached ones."""
    rows = [
        (
            tree_no,
            node.node_no,
            node.feature if isinstance(node, Split) else None,
            *counts,
        )
        for (tree_no, node), counts in zip(
            model.nodes(), _count_visits(features, model)
        )
    ]
    return local_table(features.sparkSession, rows, _SCHEMA)


def compute_node_covers(features: DataFrame, model: TreeModel) -> list[dict[int, int]]:
    """Return one mapping per tree from node number to cover, the number of customers that reach the node."""
    covers = [{} for _ in model.trees]
    for (tree_no, node), (customer_count, *_) in zip(
        model.nodes(), _count_visits(features, model)
    ):
        covers[tree_no - 1][node.node_no] = customer_count
    return covers


def _count_visits(features: DataFrame, model: TreeModel) -> list[list[int]]:
    """Compute the four traffic counts for each of ``model.nodes()`` in one pass, shuffling only the counts."""
    shape = (sum(1 for _ in model.nodes()), 4)

    def count_chunk_visits(inputs: Arrays) -> np.ndarray:
        traversal = TreeTraversal(inputs)
        missing_masks = {name: np.isnan(values) for name, values in inputs.items()}
        is_labelled = ~missing_masks["label"]
        is_responder = inputs["label"] == 1
        counts = []
        for root in model.trees:
            for node, row_mask in traversal.visits(root):
                is_missing = (
                    missing_masks[node.feature] if isinstance(node, Split) else False
                )
                counts += map(
                    np.count_nonzero,
                    (
                        row_mask,
                        row_mask & is_labelled,
                        row_mask & is_responder,
                        row_mask & is_missing,
                    ),
                )
        return np.reshape(counts, shape)

    customers = select_as_doubles(with_label(features), [*MODEL_INPUTS, "label"])
    return sum_over_chunks(customers, count_chunk_visits, shape).astype(int).tolist()
