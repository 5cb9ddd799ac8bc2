"""Entry points that run the monitoring jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerscore.datasets import logged_scores
from offerscore.monitoring.drift import compute_input_drift, compute_probability_drift
from offerscore.monitoring.reach import estimate_reach, build_reach_sketches
from offerscore.monitoring.score_movement import (
    compute_band_migration,
    compute_score_trends,
)
from offerscore.monitoring.score_shift import compute_margin_shifts
from offerscore.sources.model_store import load_model
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import read_table, write_table


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model input relative to the first raw snapshot."""
    return compute_input_drift(read_table(spark, data_dir, "raw_snapshots"))


def score_shift_by_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's contribution to the mean margin shift of each raw snapshot."""
    return compute_margin_shifts(
        read_table(spark, data_dir, "raw_snapshots"), load_model(spark, data_dir)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in predicted probabilities between consecutive scoring runs."""
    return compute_probability_drift(read_table(spark, data_dir, "score_log"))


def score_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score band transitions between consecutive runs, including customers who entered or left."""
    return compute_band_migration(logged_scores(spark, data_dir))


def customer_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's score across runs to identify upward and downward trends."""
    return compute_score_trends(logged_scores(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers reached per segment from persisted sketches."""
    sketches_df = build_reach_sketches(read_table(spark, data_dir, "customer_records"))
    return estimate_reach(write_table(sketches_df, new_scratch_path(spark, "reach")))
