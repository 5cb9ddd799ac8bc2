"""Model metrics after each tree, to assess whether the ensemble can be truncated."""

from pyspark.sql import DataFrame

from offerscore.evaluation.margins import evaluate_scorers
from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal
from offerscore.model import TreeModel
from offerscore.operators.batches import select_as_doubles
from offerscore.operators.joins import join_reports_by_key
from offerscore.operators.metrics import labelled
from offerscore.sources.scratch import materialize


def evaluate_stages(features: DataFrame, model: TreeModel) -> DataFrame:
    """Compute accuracy, exact AUC and log loss on labelled customers after each tree of the model."""
    inputs = materialize(
        select_as_doubles(labelled(features), MODEL_INPUTS, keep=["label"])
    )
    metrics = evaluate_scorers(
        inputs,
        lambda chunk: (
            (margins, chunk["label"]) for margins in TreeTraversal(chunk).stages(model)
        ),
    )
    report = metrics.selectExpr(
        "int(scorer) + 1 AS trees_used", "accuracy", "roc_auc", "log_loss"
    )
    return join_reports_by_key("trees_used", range(1, len(model.trees) + 1), report)
