"""Distributed connected components, computed with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from offerscore.llm.frames import Materializer, splittable


def connected_components(edge_list: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves have no row. Edges point from the larger node to the smaller. Each iteration reconnects a node's
    other targets to its minimum target, then redirects every edge to its target's minimum target (pointer jumping).
    This halves paths and flattens trees until only stars remain. High-degree nodes are only ever aggregated or joined.
    """
    directed = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = materialize(directed.where("node != root").distinct())
    while not _is_star_forest(edges):
        min_targets = splittable(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        rewired = edges.join(min_targets, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        with_grandparents = rewired.join(
            min_targets.toDF("root", "above"), "root", "left"
        )
        edges = materialize(
            with_grandparents.select(
                "node", coalesce("above", "root").alias("root")
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg((F.max("points") & (count("*") > 1)).alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
