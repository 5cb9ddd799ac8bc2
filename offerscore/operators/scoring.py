"""Score rows with a tree model. Scoring is a stateless projection with no shuffles or Python UDFs."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit

from offerscore.functions import trees
from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.parsing import parse_number
from offerscore.functions.scores import DEFAULT_SCALE, ScoreScale, sigmoid
from offerscore.model import TreeModel
from offerscore.operators.columns import require_columns


def with_tree_columns(
    features_df: DataFrame, output_cols: Mapping[str, Column]
) -> DataFrame:
    """Add ``functions.trees`` expressions, evaluated on inputs cast to double. The input columns are unchanged."""
    require_columns(features_df, MODEL_INPUTS)
    staging_cols = {name: trees.staging_column_name(name) for name in MODEL_INPUTS}
    string_cols = [
        name
        for name, dtype in features_df.dtypes
        if dtype == "string" and name in staging_cols
    ]
    cast_exprs = [
        f"coalesce(double({name}), double('NaN')) AS {staging_cols[name]}"
        for name in staging_cols
        if name not in string_cols
    ]
    parse_exprs = [
        coalesce(parse_number(col(name)), lit(math.nan)).alias(staging_cols[name])
        for name in string_cols
    ]
    return (
        features_df.selectExpr("*", *cast_exprs)
        .select("*", *parse_exprs)
        .withColumns(dict(output_cols))
        .drop(*staging_cols.values())
    )


def with_decisions(df: DataFrame, scale: ScoreScale = DEFAULT_SCALE) -> DataFrame:
    """Add ``prediction`` and ``score`` columns derived from ``probability``."""
    probability = col("probability")
    return df.withColumns(
        {"prediction": scale.prediction(probability), "score": scale.score(probability)}
    )


def with_outcomes(df: DataFrame, scale: ScoreScale = DEFAULT_SCALE) -> DataFrame:
    """Add ``probability``, ``prediction`` and ``score`` columns derived from ``prediction_margin``."""
    return with_decisions(
        df.withColumn("probability", sigmoid(col("prediction_margin"))), scale
    )


def score_table(
    features_df: DataFrame, model: TreeModel, scale: ScoreScale = DEFAULT_SCALE
) -> DataFrame:
    """Add margin, probability, prediction and score columns, overwriting any that already exist.

    Raises an error listing all missing input columns. Unparseable inputs are treated as missing values,
    and outputs are never null.
    """
    return with_outcomes(
        with_tree_columns(features_df, {"prediction_margin": trees.margin(model)}),
        scale,
    )


def with_margins(features_df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Add ``margins``, a map from model version to margin, scoring with all models in one pass."""
    map_args = [
        expr for model in models for expr in (lit(model.version), trees.margin(model))
    ]
    return with_tree_columns(features_df, {"margins": create_map(*map_args)})
