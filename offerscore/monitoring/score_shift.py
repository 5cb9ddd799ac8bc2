"""Feature attribution for score shifts. Drift shows which inputs changed; this measures their effect on scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode_outer,
    struct,
)

from offerscore.functions import trees
from offerscore.functions.features import MODEL_INPUTS
from offerscore.model import TreeModel, iter_leaf_paths
from offerscore.operators.features import build_features
from offerscore.operators.scoring import with_tree_columns
from offerscore.sources.tables import local_table

_STEPS_SCHEMA = (
    "tree int, leaf int, leaf_value double, parent int, child int, feature string"
)


def compute_margin_shifts(snapshots_df: DataFrame, model: TreeModel) -> DataFrame:
    """Attribute the difference between each snapshot's mean margin and the overall mean to the model inputs.

    As in reason codes, a node's expected value is the mean leaf value of the customers who reach it, and each
    split on a path attributes the change in expected value to its feature. Customers are counted per date and
    leaf on the map side, so later stages process only a model-sized table per date. Every input gets a row,
    with 0 if no traversed path splits on it.
    """
    leaves_df = with_tree_columns(
        build_features(snapshots_df, within=["run_date"]),
        {"leaves": trees.leaf_numbers(model)},
    )
    leaf_counts_df = (
        leaves_df.select("run_date", posexplode_outer("leaves").alias("tree", "leaf"))
        .groupBy("run_date", "tree", "leaf")
        .agg(count("*").alias("customers"))
        .repartition("tree")
        .withColumn(
            "share",
            col("customers")
            / F.sum("customers").over(Window.partitionBy("tree", "run_date")),
        )
    )
    steps = [
        (
            tree_index,
            leaf.node_no,
            leaf.value,
            split.node_no,
            child.node_no,
            split.feature,
        )
        for tree_index, root in enumerate(model.trees)
        for leaf, path in iter_leaf_paths(root)
        for split, child in path
    ]
    return (
        leaf_counts_df.join(
            broadcast(local_table(snapshots_df.sparkSession, steps, _STEPS_SCHEMA)),
            ["tree", "leaf"],
        )
        .withColumn(
            "credit",
            col("share")
            * (_expected_node_value("child") - _expected_node_value("parent")),
        )
        .groupBy("run_date", "feature")
        .agg(F.sum("credit").alias("credit"))
        .groupBy("run_date")
        .agg(
            map_from_entries(collect_list(struct("feature", "credit"))).alias("credits")
        )
        .withColumn("feature", explode(lit(list(MODEL_INPUTS))))
        .selectExpr(
            "run_date", "feature", "coalesce(credits[feature], 0D) AS margin_shift"
        )
    )


def _expected_node_value(node_col: str) -> Column:
    node_window = Window.partitionBy("tree", node_col)
    return expr("sum(customers * leaf_value)").over(node_window) / F.sum(
        "customers"
    ).over(node_window)
