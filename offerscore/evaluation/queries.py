"""Evaluation jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerscore.datasets import customer_features, logged_scores, scored_customers
from offerscore.evaluation.auc_bounds import auc_summaries, compute_auc_bounds
from offerscore.evaluation.backtest import compare_scorers, replay_offers
from offerscore.evaluation.bootstrap import bootstrap_intervals
from offerscore.evaluation.breakdowns import evaluate_age_fairness, evaluate_cube
from offerscore.evaluation.comparison import compare_models, paired_auc_test
from offerscore.evaluation.decisions import build_calibration_table, sweep_cutoffs
from offerscore.evaluation.ranking import (
    compute_curve_points,
    gains_table,
    compute_ranking_metrics,
)
from offerscore.evaluation.stages import evaluate_stages
from offerscore.schema import CATEGORICAL_COLS, KEY, TARGET
from offerscore.sources.model_store import load_model, load_models
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import read_table, write_table

SEGMENT_METRICS = (
    "row_count",
    "score_mean",
    "score_median",
    "prediction_rate",
    "evaluation_rows",
    "actual_response_rate",
    "precision",
    "recall",
    "roc_auc",
    "log_loss",
)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision-recall curves, pooled over all past runs."""
    return compute_curve_points(logged_scores(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC, Gini, Kolmogorov-Smirnov statistic and average precision per run and segment."""
    return compute_ranking_metrics(
        logged_scores(spark, data_dir), ["run_date", "customer_segment"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every score cutoff over all past runs and flag the one with the highest F1."""
    return sweep_cutoffs(logged_scores(spark, data_dir))


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains table for each past run."""
    return gains_table(logged_scores(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with actual response rates for each past run."""
    return build_calibration_table(logged_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guaranteed per-run and cumulative AUC bounds from stored histograms."""
    return compute_auc_bounds(
        write_table(
            auc_summaries(logged_scores(spark, data_dir)),
            new_scratch_path(spark, "auc-summaries"),
        )
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for the accuracy, precision, recall and AUC of each past run."""
    return bootstrap_intervals(logged_scores(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's metrics by segment, channel and employment type, with all subtotals."""
    return evaluate_cube(scored_customers(spark, data_dir)).select(
        "grouped_by", *CATEGORICAL_COLS, *SEGMENT_METRICS
    )


def age_band_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production model's selection and error rates across age bands."""
    return evaluate_age_fairness(scored_customers(spark, data_dir))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model version on the same customers."""
    models = list(load_models(spark, data_dir).values())
    return compare_models(
        customer_features(spark, data_dir),
        models,
        new_scratch_path(spark, "comparison"),
    )


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each challenger's AUC differs significantly from the production model's."""
    return paired_auc_test(
        customer_features(spark, data_dir), list(load_models(spark, data_dir).values())
    )


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore past offers on point-in-time data, and write them with a report comparing replayed and logged scores."""
    output_dir = new_scratch_path(spark, "backtest")
    snapshots = read_table(spark, data_dir, "raw_snapshots")
    replayed = replay_offers(
        read_table(spark, data_dir, "score_log"), snapshots, load_model(spark, data_dir)
    )
    stored_offers = write_table(replayed, f"{output_dir}/offers")
    write_table(compare_scorers(stored_offers), f"{output_dir}/report")
    snapshot_cols = ["snapshot_date", "record_id", "probability", "score"]
    return stored_offers.select(
        "score_id", "run_date", KEY, *snapshot_cols, "logged_probability", TARGET
    )


def staged_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's accuracy, AUC and log loss after each tree."""
    return evaluate_stages(
        customer_features(spark, data_dir), load_model(spark, data_dir)
    )
