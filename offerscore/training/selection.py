"""Train tree models and evaluate them on held-out customers, using a campaign date split or cross-validation."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from offerscore.evaluation.margins import evaluate_scorers
from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.scores import sigmoid
from offerscore.functions.walk import TreeTraversal
from offerscore.model import TreeModel
from offerscore.operators.batches import Arrays, select_as_doubles
from offerscore.operators.metrics import class_counts, evaluate, labelled, with_label
from offerscore.operators.scoring import with_margins
from offerscore.schema import DATE, KEY
from offerscore.sources.model_store import load_model, save_model
from offerscore.sources.scratch import materialize
from offerscore.sources.tables import local_table, write_table
from offerscore.training.boosting import BoostingParams, fit_boosted_trees

log = logging.getLogger(__name__)


def with_data_role(features: DataFrame, test_from: date) -> DataFrame:
    """Add ``label`` and ``data_role``: ``train`` before ``test_from`` and ``test`` on or after it.

    Rows with a null label or date are marked ``unused``.
    """
    has_label_and_date = col("label").isNotNull() & col(DATE).isNotNull()
    role = (
        when(~has_label_and_date, "unused")
        .when(col(DATE) < lit(test_from), "train")
        .otherwise("test")
    )
    return with_label(features).withColumn("data_role", role)


def report_test_metrics(
    scored: DataFrame, probability_cols: Mapping[str, str], path: str
) -> DataFrame:
    """Write and log the test set AUC and log loss for each model version's probability column."""
    test_scores = scored.where("data_role = 'test'")
    predictions = [
        struct(lit(version).alias("model_version"), col(name).alias("probability"))
        for version, name in probability_cols.items()
    ]
    metrics = evaluate(
        test_scores.select("label", inline(array(*predictions))),
        ["model_version"],
        target="label",
    )
    saved_metrics = write_table(
        metrics.select("model_version", "evaluation_rows", "roc_auc", "log_loss"), path
    )
    if log.isEnabledFor(logging.INFO):
        for row in saved_metrics.collect():
            log.info("Model %s on %s test customers: AUC %s, log loss %s", *row)
    return saved_metrics


def retrain(
    features: DataFrame,
    champion: TreeModel,
    params: BoostingParams,
    test_from: date,
    output_dir: str,
) -> DataFrame:
    """Fit a new model on campaigns before ``test_from``, and return every customer's predicted probability.

    Writes the three model tables, ``scores`` computed with the reloaded model, and ``test_metrics`` for
    both the new model and the champion under ``output_dir``.
    """
    customers = materialize(
        with_data_role(features, test_from).select(
            KEY, "label", "data_role", *MODEL_INPUTS
        )
    )
    [fitted_model] = fit_boosted_trees(
        customers.where("data_role = 'train'").withColumn("fold", lit(0)), [params]
    )
    save_model(features.sparkSession, output_dir, fitted_model)
    model = load_model(features.sparkSession, output_dir, fitted_model.version)

    probability_cols = {
        model.version: "probability",
        champion.version: "champion_probability",
    }
    probabilities = [
        sigmoid(col("margins")[version]).alias(name)
        for version, name in probability_cols.items()
    ]
    scored = with_margins(customers, [model, champion]).select(
        KEY, "label", "data_role", *probabilities
    )
    saved_scores = write_table(scored, f"{output_dir}/scores")
    report_test_metrics(saved_scores, probability_cols, f"{output_dir}/test_metrics")
    return saved_scores


def cross_validate(
    features: DataFrame,
    depths: Sequence[int] = (2, 3, 4),
    sizes: Sequence[int] = (25, 50, 100),
    folds: int = 3,
) -> DataFrame:
    """Return the held-out ``roc_auc`` and ``fold_rows`` for each combination of ``max_depth``, ``trees`` and ``fold``.

    A customer's fold is their campaign month modulo ``folds``, which keeps each campaign wave in one fold. The
    smaller models are prefixes of the largest, so each depth and fold is fitted once. Raises ValueError if a
    fold is missing either class.
    """
    features_with_fold = (
        labelled(features)
        .where(col(DATE).isNotNull())
        .withColumn("fold", col("campaign_month") % folds)
    )
    dataset = materialize(
        select_as_doubles(features_with_fold, MODEL_INPUTS, keep=["label", "fold"])
    )
    if (
        class_counts(dataset, ["fold"])
        .where("responders > 0 AND non_responders > 0")
        .count()
        < folds
    ):
        raise ValueError("Every fold needs both responders and non-responders")
    sizes = sorted(set(sizes))
    param_grid = [
        BoostingParams("candidate", sizes[-1], depth, fold)
        for depth in depths
        for fold in range(folds)
    ]
    models = fit_boosted_trees(dataset, param_grid)

    def predict_held_out_margins(
        chunk: Arrays,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for params, model in zip(param_grid, models):
            held_out = {
                name: values[chunk["fold"] == params.held_out_fold]
                for name, values in chunk.items()
            }
            stages = enumerate(TreeTraversal(held_out).stages(model), 1)
            yield from (
                (margins, held_out["label"])
                for num_trees, margins in stages
                if num_trees in sizes
            )

    candidates = [
        (params.max_depth, num_trees, params.held_out_fold)
        for params in param_grid
        for num_trees in sizes
    ]
    scorers = local_table(
        features.sparkSession,
        [(scorer_id, *candidate) for scorer_id, candidate in enumerate(candidates)],
        "scorer bigint, max_depth int, trees int, fold int",
    )
    return (
        evaluate_scorers(dataset, predict_held_out_margins)
        .join(broadcast(scorers), "scorer")
        .selectExpr(
            "max_depth", "trees", "fold", "evaluation_rows AS fold_rows", "roc_auc"
        )
    )


def rank_settings(fold_results: DataFrame) -> DataFrame:
    """Average each configuration's AUC over folds and flag the best, breaking ties by fewer trees, then lower depth."""
    mean_metrics = fold_results.groupBy("max_depth", "trees").agg(
        F.sum("fold_rows").alias("evaluation_rows"), avg("roc_auc").alias("mean_auc")
    )
    rank_window = Window.orderBy(desc("mean_auc"), "trees", "max_depth")
    return mean_metrics.withColumn("is_best", row_number().over(rank_window) == 1)
