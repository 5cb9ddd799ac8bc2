"""Data quality jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerscore.datasets import customer_features
from offerscore.operators.features import coerce_types
from offerscore.operators.records import get_current_records
from offerscore.quality.correlations import correlate_inputs
from offerscore.quality.duplicates import audit_duplicates
from offerscore.quality.information_value import compute_information_values
from offerscore.quality.profile import check_caps, estimate_quantiles, profile_inputs
from offerscore.quality.text_batches import quarantine_bad_lines, score_raw_lines
from offerscore.schema import DATE, KEY, NUMERIC_COLS, SCORE_OUTPUT_COLS, TARGET
from offerscore.sources.model_store import load_model
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import read_table, write_table


def coerce_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date, numeric and label columns of the text batches. Unparseable values are treated as missing."""
    return coerce_types(read_table(spark, data_dir, "text_extracts")).select(
        "line_id", KEY, DATE, *NUMERIC_COLS, TARGET
    )


def score_text_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text batches and return the stored scores with selected raw text columns."""
    scored_df = score_raw_lines(
        read_table(spark, data_dir, "text_extracts"), load_model(spark, data_dir)
    )
    stored_df = write_table(scored_df, new_scratch_path(spark, "scored-text"))
    return stored_df.select(
        "line_id",
        KEY,
        "annual_income",
        "credit_score",
        "missing_inputs",
        *SCORE_OUTPUT_COLS
    )


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each text batch line was accepted or quarantined, and which columns failed validation."""
    result = quarantine_bad_lines(
        read_table(spark, data_dir, "text_extracts"), new_scratch_path(spark, "intake")
    )
    return result.verdicts("line_id", "batch_name")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer keys with their conflicting attributes and the score range across their records."""
    return audit_duplicates(
        read_table(spark, data_dir, "customer_records"), load_model(spark, data_dir)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct counts, range, mean, standard deviation and exact median per model input."""
    return profile_inputs(customer_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles for every model input."""
    return estimate_quantiles(customer_features(spark, data_dir))


def cap_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed outlier caps with the exact tail percentiles of the current records."""
    return check_caps(
        coerce_types(
            get_current_records(read_table(spark, data_dir, "customer_records"))
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between model inputs to identify redundant features."""
    return correlate_inputs(customer_features(spark, data_dir))


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence by decile and information value for every model input."""
    return compute_information_values(customer_features(spark, data_dir))
