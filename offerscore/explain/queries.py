"""Explainability queries that run the production model on the current customers in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerscore.datasets import customer_features
from offerscore.explain.dependence import compute_partial_dependence
from offerscore.explain.permutation import compute_permutation_losses
from offerscore.explain.precision import find_precision_differences
from offerscore.explain.reasons import compute_reason_codes
from offerscore.explain.scenarios import find_best_increments, compute_outage_impact
from offerscore.explain.shapley import compute_global_importance, compute_shapley_values
from offerscore.explain.traffic import compute_node_traffic
from offerscore.sources.model_store import load_model
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import write_table


def tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers at each tree node, and those routed right because of a missing value."""
    return compute_node_traffic(
        customer_features(spark, data_dir), load_model(spark, data_dir)
    )


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each customer's score."""
    return compute_reason_codes(
        customer_features(spark, data_dir), load_model(spark, data_dir)
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-customer Shapley values to a scratch table and return the global importance of each feature."""
    contributions = compute_shapley_values(
        customer_features(spark, data_dir), load_model(spark, data_dir)
    )
    return compute_global_importance(
        write_table(contributions, new_scratch_path(spark, "shapley"))
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in log loss when each feature is permuted across customers."""
    return compute_permutation_losses(
        customer_features(spark, data_dir), load_model(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's average response to each feature across all of its split thresholds."""
    return compute_partial_dependence(
        customer_features(spark, data_dir), load_model(spark, data_dir)
    )


def input_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score impact of setting each source column to null, given that missing values always go right."""
    return compute_outage_impact(
        customer_features(spark, data_dir), load_model(spark, data_dir)
    )


def what_if_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of extra marketing contacts, up to three, that maximizes each customer's margin."""
    features = customer_features(spark, data_dir)
    model = load_model(spark, data_dir)
    best_increments = find_best_increments(
        features, model, "marketing_contacts_90d", [1, 2, 3]
    )
    return best_increments.withColumnRenamed("best_increment", "best_extra_contacts")


def single_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose result depends on whether splits are compared in float64 or float32."""
    return find_precision_differences(
        customer_features(spark, data_dir), load_model(spark, data_dir)
    )
