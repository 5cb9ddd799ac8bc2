"""Weight of evidence and information value: how well each input alone separates responders from non-responders."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from offerscore.functions.features import MODEL_INPUTS
from offerscore.operators.metrics import labelled
from offerscore.operators.quantiles import count_in_bins, compute_quantile_edges
from offerscore.sources.scratch import materialize

# Added to both class counts in every bin, so a single-class bin has a finite weight of evidence.
SMOOTHING = 0.5


def compute_information_values(features_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute weight of evidence over exact quantile bins of the labelled customers. Bin 0 holds missing values."""
    labelled_df = materialize(labelled(features_df).select("label", *MODEL_INPUTS))
    return compute_weights_of_evidence(
        labelled_df, compute_quantile_edges(labelled_df, MODEL_INPUTS, num_bins)
    )


def compute_weights_of_evidence(
    labelled_df: DataFrame, bin_edges: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return the class counts and ``woe`` of every non-empty bin, with its feature's ``information_value``."""
    feature_window = Window.partitionBy("feature")
    responders, non_responders = (
        col(name) + SMOOTHING for name in ("responders", "non_responders")
    )
    proportions = {
        "a": responders / F.sum(responders).over(feature_window),
        "b": non_responders / F.sum(non_responders).over(feature_window),
    }
    return (
        count_in_bins(labelled_df, bin_edges, "label")
        .groupBy("feature", "bin")
        .agg(
            expr("sum(rows * label) AS responders"),
            expr("sum(rows * (1 - label)) AS non_responders"),
        )
        .withColumns(proportions)
        .withColumn("woe", expr("ln(a / b)"))
        .withColumn(
            "information_value", expr("sum((a - b) * woe)").over(feature_window)
        )
        .drop(*proportions)
    )
