"""Standalone queries for each preprocessing, scoring and evaluation step over the tables in a data directory.

The feature queries cover all customer records, including superseded versions. They select from a shared
feature transform; Spark prunes unused expressions and source columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from offerscore.datasets import customer_features, logged_scores, scored_customers
from offerscore.functions import trees
from offerscore.functions.features import (
    CALENDAR_FEATURES,
    CAPS,
    DERIVED_FEATURES,
    FLAG_FEATURES,
    INTERACTION_FEATURES,
    LOG_FEATURES,
    RATIO_FEATURES,
)
from offerscore.functions.metrics import CONFUSION_COUNTS
from offerscore.functions.scores import ScoreScale
from offerscore.operators.columns import require_columns, union_by_name
from offerscore.operators.features import coerce_types, derive_features
from offerscore.operators.metrics import (
    labelled,
    roc_auc,
    summarize_score_aggregates,
    aggregate_by_score,
)
from offerscore.operators.records import deduplicate_with_counts, drop_null_keys
from offerscore.operators.scoring import with_tree_columns
from offerscore.schema import (
    CATEGORICAL_COLS,
    DATE,
    KEY,
    NUMERIC_COLS,
    REQUIRED_COLS,
    SCORE_OUTPUT_COLS,
    TARGET,
)
from offerscore.sources.model_store import load_model
from offerscore.sources.tables import read_table

# Standard credit score range, used as an example of overriding the default scale.
BUREAU_SCALE = ScoreScale(300, 850)
PREVIEW_ROWS = 10


def records_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records with a non-null customer ID."""
    return drop_null_keys(_read_records(spark, data_dir))


def checked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the customer records have all required columns, and select those columns."""
    return require_columns(
        read_table(spark, data_dir, "customer_records"), REQUIRED_COLS
    ).select(*REQUIRED_COLS)


def record_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten customer records in load order."""
    return _read_records(spark, data_dir).orderBy("record_id").limit(PREVIEW_ROWS)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one arbitrary record per customer and add the source row count."""
    return deduplicate_with_counts(_read_records(spark, data_dir))


def all_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical snapshots and the change feed by column name."""
    return union_by_name(
        [
            read_table(spark, data_dir, name)
            for name in ("raw_snapshots", "customer_feed")
        ]
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a run would have in the source, after extraction and after deduplication."""
    return _read_records(spark, data_dir).agg(
        count("*").alias("source_rows"),
        count(KEY).alias("raw_rows"),
        count_distinct(KEY).alias("customers"),
    )


def clean_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase segment, channel and employment type."""
    return _select_record_features(spark, data_dir, *CATEGORICAL_COLS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign date with its month, quarter, day of week, weekend flag and cyclical month encoding."""
    return _select_record_features(spark, data_dir, DATE, *CALENDAR_FEATURES)


def capped_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capped income, spend and balance, and the four log-transformed features."""
    return _select_record_features(spark, data_dir, *CAPS, *LOG_FEATURES)


def ratio_engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income ratios, engagement measures, product penetration and monthly rates."""
    return _select_record_features(spark, data_dir, *RATIO_FEATURES)


def flag_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three business flags and the three interaction features."""
    return _select_record_features(
        spark, data_dir, *FLAG_FEATURES, *INTERACTION_FEATURES
    )


def cast_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the label to double, preserving nulls."""
    return _select_record_features(spark, data_dir, TARGET)


def cast_campaign_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the campaign date to a date, dropping the time component."""
    return _select_record_features(spark, data_dir, DATE)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, quarter and day of week (Sunday = 1) from the campaign date."""
    return _select_record_features(
        spark, data_dir, "campaign_month", "campaign_quarter", "campaign_dayofweek"
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag offers made on a Saturday or Sunday."""
    return _select_record_features(spark, data_dir, "campaign_is_weekend")


def cyclic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the campaign month as sine and cosine so that December is adjacent to January."""
    return _select_record_features(
        spark, data_dir, "campaign_month_sin", "campaign_month_cos"
    )


def cap_two_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip income and spend to their lower and upper bounds."""
    return _select_record_features(spark, data_dir, "annual_income", "monthly_spend")


def cap_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the balance to its upper bound, leaving negative balances unchanged."""
    return _select_record_features(spark, data_dir, "avg_monthly_balance")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ln(1 + x) to web visits and to capped income, spend and balance."""
    return _select_record_features(spark, data_dir, *LOG_FEATURES)


def income_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of spend and balance to monthly income."""
    return _select_record_features(
        spark, data_dir, "spend_to_income", "balance_to_income"
    )


def digital_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted sum of the digital transaction ratio and mobile logins."""
    return _select_record_features(spark, data_dir, "digital_engagement")


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mobile logins and web visits."""
    return _select_record_features(spark, data_dir, "channel_engagement")


def product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of products held relative to years of tenure."""
    return _select_record_features(spark, data_dir, "product_penetration")


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquencies and marketing contacts per month."""
    return _select_record_features(
        spark, data_dir, "delinquency_rate", "contact_pressure"
    )


def high_value_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with both a high income and a high balance."""
    return _select_record_features(spark, data_dir, "high_value_customer")


def digital_customer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with a high digital transaction ratio and frequent mobile logins."""
    return _select_record_features(spark, data_dir, "digital_customer")


def credit_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with at least one credit risk indicator."""
    return _select_record_features(spark, data_dir, "credit_risk_flag")


def income_x_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply income, in units of 100,000, by the credit score."""
    return _select_record_features(spark, data_dir, "income_x_credit_score")


def digital_x_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the digital transaction ratio by spend."""
    return _select_record_features(spark, data_dir, "digital_x_spend")


def tenure_x_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply tenure in months by the number of products held."""
    return _select_record_features(spark, data_dir, "tenure_x_products")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current record with all derived features, without persisting any data."""
    return customer_features(spark, data_dir).select(*REQUIRED_COLS, *DERIVED_FEATURES)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns of the text extracts as model inputs, treating unparseable values as missing."""
    return coerce_types(read_table(spark, data_dir, "text_extracts")).select(
        "line_id", *NUMERIC_COLS
    )


def tree_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's contribution to each customer's margin under the production model."""
    output_cols = {"leaf_values": trees.leaf_values(load_model(spark, data_dir))}
    return with_tree_columns(customer_features(spark, data_dir), output_cols).select(
        KEY, *output_cols
    )


def tree_leaf_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's leaf index in every tree, for auditing or as features for other models."""
    model = load_model(spark, data_dir)
    output_cols = {
        "leaf_nos": trees.leaf_numbers(model),
        "leaf_sum": trees.leaf_sum(model),
    }
    return with_tree_columns(customer_features(spark, data_dir), output_cols).select(
        KEY, *output_cols
    )


def ensemble_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's log-odds of responding."""
    return scored_customers(spark, data_dir).select(KEY, "prediction_margin")


def sigmoid_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's response probability."""
    return scored_customers(spark, data_dir).select(KEY, "probability")


def threshold_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's binary response prediction."""
    return scored_customers(spark, data_dir).select(KEY, "prediction")


def three_digit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's score on a scale of 100 to 999."""
    return scored_customers(spark, data_dir).select(KEY, "score")


def scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with all four model outputs, using one shuffle and persisting no data."""
    return scored_customers(spark, data_dir).select(
        *REQUIRED_COLS, *DERIVED_FEATURES, *SCORE_OUTPUT_COLS
    )


def score_from_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored probabilities to predictions and to default- and bureau-scale scores, without rescoring."""
    rescaled_score = BUREAU_SCALE.score(col("probability")).alias("rescaled_score")
    return logged_scores(spark, data_dir).select(
        "score_id", "prediction", "score", rescaled_score
    )


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged scores that have a ground-truth label."""
    return labelled(logged_scores(spark, data_dir)).select(
        "score_id", "label", "prediction", "probability"
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact median score across all past runs."""
    return _compute_pooled_metrics(
        spark, data_dir, "score_min", "score_max", "score_mean", "score_median"
    )


def probability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean probability across all past runs."""
    return _compute_pooled_metrics(
        spark, data_dir, "probability_min", "probability_max", "probability_mean"
    )


def prediction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive prediction rate across all logged scores."""
    return _compute_pooled_metrics(spark, data_dir, "prediction_rate")


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and actual response rate of the labelled rows in the score log."""
    return _compute_pooled_metrics(
        spark, data_dir, "evaluation_rows", "actual_response_rate"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives across all past runs."""
    return _compute_pooled_metrics(spark, data_dir, *CONFUSION_COUNTS)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 across all past runs."""
    return _compute_pooled_metrics(
        spark, data_dir, "accuracy", "precision", "recall", "f1"
    )


def pooled_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss across all past runs."""
    return _compute_pooled_metrics(spark, data_dir, "log_loss")


def pooled_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC across all past runs."""
    return roc_auc(labelled(logged_scores(spark, data_dir)))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_records").select(
        "record_id", *REQUIRED_COLS
    )


def _select_record_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return derive_features(read_table(spark, data_dir, "customer_records")).select(
        "record_id", *columns
    )


def _compute_pooled_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return summarize_score_aggregates(
        aggregate_by_score(logged_scores(spark, data_dir))
    ).select(*metrics)
