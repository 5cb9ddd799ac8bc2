"""Find customers who score differently when splits are compared in float32, as in training, instead of float64."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.scores import DEFAULT_SCALE, ScoreScale, sigmoid
from offerscore.functions.walk import TreeTraversal
from offerscore.model import TreeModel
from offerscore.operators.batches import batch_to_arrays, select_as_doubles
from offerscore.schema import KEY


def find_precision_differences(
    features: DataFrame, model: TreeModel, scale: ScoreScale = DEFAULT_SCALE
) -> DataFrame:
    """Return the float64 and float32 results of customers who reach a different leaf in at least one tree."""

    def compare_precisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                double_traversal, single_traversal = _build_precision_traversals(batch)
                mismatch_counts = np.zeros(len(batch), np.int32)
                for root in model.trees:
                    mismatch_counts += double_traversal.positions(
                        root
                    ) != single_traversal.positions(root)
                affected_rows = batch.filter(mismatch_counts > 0)
                margins = [
                    traversal.margin(model)
                    for traversal in _build_precision_traversals(affected_rows)
                ]
            columns = [
                affected_rows[KEY],
                mismatch_counts[mismatch_counts > 0],
                *margins,
            ]
            yield pa.record_batch(
                columns, [KEY, "trees_differing", "margin", "margin_single"]
            )

    key_type = features.schema[KEY].dataType.simpleString()
    differences = select_as_doubles(features, MODEL_INPUTS, keep=[KEY]).mapInArrow(
        compare_precisions,
        f"{KEY} {key_type}, trees_differing int, margin double, margin_single double",
    )
    probability_double = sigmoid(col("margin"))
    probability_single = sigmoid(col("margin_single"))
    return differences.select(
        KEY,
        "trees_differing",
        scale.score(probability_double).alias("score"),
        scale.score(probability_single).alias("score_single"),
        probability_double.alias("probability"),
        probability_single.alias("probability_single"),
        (
            scale.prediction(probability_double) != scale.prediction(probability_single)
        ).alias("prediction_flips"),
    )


def _build_precision_traversals(
    batch: pa.RecordBatch,
) -> tuple[TreeTraversal, TreeTraversal]:
    inputs = batch_to_arrays(batch.select(MODEL_INPUTS))
    return TreeTraversal(inputs), TreeTraversal(
        {name: values.astype(np.float32) for name, values in inputs.items()}
    )
