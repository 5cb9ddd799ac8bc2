"""Compile trees to nested ``if`` expressions, evaluated in the JVM without a UDF, a join or a shuffle.

The expressions read the staging columns provided by ``operators.scoring.with_tree_columns``, which encode
missing values as NaN. NaN fails ``value < threshold``, so it goes right without an explicit check. Since
the columns are non-nullable, the generated code skips null checks and runs about five times faster.

Each expression deliberately passes one constant through a higher-order function. Whole-stage code
generation would otherwise inline all trees into one Java method, far beyond the JIT's size limit.
A higher-order function excludes only this projection from whole-stage codegen; Spark then generates it
as many small methods, which the JIT does compile. No session configuration has to change.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from offerscore.functions.common import sql_double
from offerscore.model import Leaf, Node, TreeModel


def staging_column_name(feature: str) -> str:
    """Return the name of the staging column that holds a feature as a non-nullable double."""
    return f"_{feature}"


def margin(model: TreeModel) -> Column:
    """Return the log-odds of a response: the base margin plus the value of the leaf reached in each tree."""
    return leaf_sum(model, start=model.base_margin)


def leaf_sum(model: TreeModel, start: float = 0.0) -> Column:
    """Add the values of the reached leaves to ``start``, sequentially in tree order."""
    terms = [_tree_to_sql(root, _leaf_value_sql) for root in model.trees]
    return expr(" + ".join([_codegen_barrier(sql_double(start)), *terms]))


def leaf_values(model: TreeModel) -> Column:
    """Return the value of the leaf reached in each tree, as an array in tree order."""
    return _per_tree_array(
        [_tree_to_sql(root, _leaf_value_sql) for root in model.trees], "double"
    )


def leaf_numbers(model: TreeModel) -> Column:
    """Return the node number of the leaf reached in each tree, as an array in tree order."""
    return _per_tree_array(
        [_tree_to_sql(root, lambda leaf: str(leaf.node_no)) for root in model.trees],
        "int",
    )


def _leaf_value_sql(leaf: Leaf) -> str:
    return sql_double(leaf.value)


def _tree_to_sql(node: Node, render_leaf: Callable[[Leaf], str]) -> str:
    if isinstance(node, Leaf):
        return render_leaf(node)
    condition = f"{staging_column_name(node.feature)} < {sql_double(node.threshold)}"
    return f"if({condition}, {_tree_to_sql(node.left, render_leaf)}, {_tree_to_sql(node.right, render_leaf)})"


def _per_tree_array(tree_exprs: list[str], element_type: str) -> Column:
    return expr(
        f"if({_codegen_barrier('true')}, CAST(array({', '.join(tree_exprs)}) AS array<{element_type}>), NULL)"
    )


def _codegen_barrier(constant: str) -> str:
    return (
        f"coalesce(aggregate(array(0), {constant}, (kept, unused) -> kept), {constant})"
    )
