"""Training jobs that read tables from a data directory and write fitted artifacts to the shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscore.datasets import customer_features
from offerscore.functions.features import MODEL_INPUTS
from offerscore.operators.scoring import score_table
from offerscore.schema import KEY
from offerscore.sources.model_store import load_model, save_model
from offerscore.sources.scratch import materialize, new_scratch_path
from offerscore.sources.tables import read_table, write_table
from offerscore.training.boosting import BoostingParams
from offerscore.training.clusters import cluster_customers, describe_clusters
from offerscore.training.isotonic import apply_isotonic, fit_isotonic
from offerscore.training.logistic import baseline_coefficients
from offerscore.training.platt import apply_platt, fit_platt
from offerscore.training.refit import refit_leaves
from offerscore.training.scorecard import fit_scorecard
from offerscore.training.selection import (
    cross_validate,
    rank_settings,
    report_test_metrics,
    retrain,
    with_data_role,
)

# Campaigns on or after this date are held out as the test set.
TEST_FROM = date(2026, 7, 1)


def retrain_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new 100-tree model and return each customer's predicted probability and ``data_role``."""
    features = customer_features(spark, data_dir)
    champion = load_model(spark, data_dir)
    scores = retrain(
        features,
        champion,
        BoostingParams(f"trained-{TEST_FROM}"),
        TEST_FROM,
        new_scratch_path(spark, "retrained"),
    )
    return scores.select(KEY, "data_role", "probability")


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search three depths and three ensemble sizes, and return cross-validated AUCs with the best flagged."""
    return rank_settings(
        write_table(
            cross_validate(customer_features(spark, data_dir)),
            new_scratch_path(spark, "tuning"),
        )
    )


def refit_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the production model's leaves, save it as a new version, and return the old and new leaf values."""
    model = load_model(spark, data_dir)
    refitted_model, leaf_report = refit_leaves(
        customer_features(spark, data_dir), model, f"{model.version}-refit"
    )
    save_model(spark, new_scratch_path(spark, "refit"), refitted_model)
    return leaf_report


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the model inputs, then write and return its coefficients and scaling."""
    coefficients = baseline_coefficients(customer_features(spark, data_dir))
    return write_table(coefficients.coalesce(1), new_scratch_path(spark, "baseline"))


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-segment Platt scaling on the score log, write the fits and calibrated scores, and return the fits."""
    output_dir = new_scratch_path(spark, "platt")
    scores = read_table(spark, data_dir, "score_log")
    fits = write_table(fit_platt(scores), f"{output_dir}/fits")
    write_table(apply_platt(scores, fits), f"{output_dir}/scores")
    return fits


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic calibration on the score log, write its steps, and return the calibrated probabilities."""
    scores = read_table(spark, data_dir, "score_log")
    steps = write_table(fit_isotonic(scores), new_scratch_path(spark, "isotonic"))
    return apply_isotonic(scores, steps).select("score_id", "calibrated_probability")


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of eight behavioural clusters, and write the centroids, sizes and response rates."""
    assignments = cluster_customers(customer_features(spark, data_dir))
    write_table(describe_clusters(assignments), new_scratch_path(spark, "clusters"))
    return assignments.select(KEY, "cluster", "distance")


def production_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorecard and return each customer's score alongside the production model's linear score.

    Writes the scores, the points table and both models' test metrics.
    """
    output_dir = new_scratch_path(spark, "scorecard")
    champion = load_model(spark, data_dir)
    features_with_role = with_data_role(customer_features(spark, data_dir), TEST_FROM)
    customers = materialize(
        features_with_role.select(KEY, "label", "data_role", *MODEL_INPUTS)
    )
    scorecard = fit_scorecard(customers.where("data_role = 'train'"))
    write_table(scorecard.points_table(spark).coalesce(1), f"{output_dir}/points")

    output_cols = [
        "scorecard_score",
        "scorecard_probability",
        "score AS linear_score",
        "probability AS model_probability",
    ]
    scored = scorecard.apply(score_table(customers, champion)).selectExpr(
        KEY, "label", "data_role", *output_cols
    )
    saved_scores = write_table(scored, f"{output_dir}/scores")
    probability_cols = {
        "scorecard": "scorecard_probability",
        champion.version: "model_probability",
    }
    report_test_metrics(saved_scores, probability_cols, f"{output_dir}/test_metrics")
    return saved_scores.drop("label")
