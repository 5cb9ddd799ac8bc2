"""Datasets derived from a data directory and used as input by most queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscore.operators.features import build_features
from offerscore.operators.scoring import score_table, with_decisions
from offerscore.sources.model_store import load_model
from offerscore.sources.tables import read_table

# Snapshot date of ``customer_records`` assumed by the built-in queries. The jobs accept any date.
RUN_DATE = date(2026, 10, 6)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current record with the derived features."""
    return build_features(read_table(spark, data_dir, "customer_records"))


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``customer_features`` with the production model's four output columns."""
    return score_table(customer_features(spark, data_dir), load_model(spark, data_dir))


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probabilities logged by past runs, with their predictions and three-digit scores."""
    return with_decisions(read_table(spark, data_dir, "score_log"))
