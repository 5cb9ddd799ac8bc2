"""Independent DuckDB SQL reference implementations of the feature, scoring and metric queries, used in tests.

The query builders each wrap an input SELECT and provide the base statements for other packages' SQL.
"""

from offerscore.functions.features import DERIVED_FEATURES, MODEL_INPUTS
from offerscore.schema import (
    CATEGORICAL_COLS,
    NUMERIC_COLS,
    REQUIRED_COLS,
    SCORE_OUTPUT_COLS,
)

REQUIRED_COLUMNS = ", ".join(REQUIRED_COLS)
FEATURE_COLUMNS = ", ".join([*REQUIRED_COLS, *DERIVED_FEATURES])
OUTPUT_COLUMNS = ", ".join(SCORE_OUTPUT_COLS)
CLEAN_CATEGORIES = ", ".join(
    f"lower(trim({name}, ' ')) AS {name}" for name in CATEGORICAL_COLS
)
INPUTS_AS_ROWS = (
    f"unnest({list(MODEL_INPUTS)}) AS feature, "
    f"unnest([{', '.join(f'{name}::DOUBLE' for name in MODEL_INPUTS)}]) AS value"
)


def parse_number_sql(col_name: str) -> str:
    """Build an expression that parses a string column as a double, or null if invalid."""
    pattern = (
        r"[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*"
    )
    parsed = f"try_cast(regexp_extract({col_name}, '^{pattern}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def parse_date_sql(col_name: str) -> str:
    """Build an expression that parses a string column as a date, or null if invalid."""
    trimmed = f"regexp_replace({col_name}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"
    return rf"""try_cast(CASE
        WHEN starts_with({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '\d{{4}}') THEN {trimmed} || '-1-1'
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d?') THEN {trimmed} || '-1'
        ELSE regexp_extract({trimmed}, '^(\d{{4}}-\d\d?-\d\d?)($|[ T])', 1) END AS DATE)"""


def features_sql(source_query: str) -> str:
    """Build a query that casts, cleans and caps the source columns and adds the derived features."""
    return f"""
    SELECT *,
        month(campaign_date)::INT AS campaign_month,
        quarter(campaign_date)::INT AS campaign_quarter,
        (dayofweek(campaign_date) + 1)::INT AS campaign_dayofweek,
        coalesce(isodow(campaign_date) >= 6, false)::INT AS campaign_is_weekend,
        sin(2 * pi() * month(campaign_date) / 12) AS campaign_month_sin,
        cos(2 * pi() * month(campaign_date) / 12) AS campaign_month_cos,
        ln(1 + annual_income) AS log_income,
        ln(1 + monthly_spend) AS log_monthly_spend,
        CASE WHEN avg_monthly_balance > -1 THEN ln(1 + avg_monthly_balance) END AS log_avg_balance,
        CASE WHEN web_visits_30d > -1 THEN ln(1 + web_visits_30d::DOUBLE) END AS log_web_visits,
        monthly_spend / (annual_income / 12 + 1) AS spend_to_income,
        avg_monthly_balance / (annual_income / 12 + 1) AS balance_to_income,
        6e-1 * digital_txn_ratio + 4e-1 * (mobile_logins_30d / 101) AS digital_engagement,
        try(mobile_logins_30d + web_visits_30d) AS channel_engagement,
        existing_products / nullif(tenure_months / 12 + 1, 0) AS product_penetration,
        delinquency_12m / 12 AS delinquency_rate,
        marketing_contacts_90d / 3 AS contact_pressure,
        coalesce(annual_income >= 120000 AND avg_monthly_balance >= 10000, false)::INT AS high_value_customer,
        coalesce(digital_txn_ratio >= 7e-1 AND mobile_logins_30d >= 15, false)::INT AS digital_customer,
        coalesce(credit_score < 600 OR credit_utilization > 8e-1 OR delinquency_12m >= 2, false)::INT
            AS credit_risk_flag,
        (annual_income / 100000) * credit_score AS income_x_credit_score,
        digital_txn_ratio * monthly_spend AS digital_x_spend,
        try(tenure_months * existing_products) AS tenure_x_products
    FROM (
        SELECT * REPLACE (
            campaign_date::DATE AS campaign_date,
            campaign_response::DOUBLE AS campaign_response,
            CASE WHEN annual_income NOTNULL THEN least(greatest(annual_income, 18000), 250000) END AS annual_income,
            CASE WHEN monthly_spend NOTNULL THEN least(greatest(monthly_spend, 100), 20000) END AS monthly_spend,
            CASE WHEN avg_monthly_balance NOTNULL THEN least(avg_monthly_balance, 100000) END AS avg_monthly_balance,
            {CLEAN_CATEGORIES})
        FROM ({source_query}))"""


def tree_traversal_sql(
    features_query: str, version: str | None = "1.0", precision: str = "DOUBLE"
) -> str:
    """Build a WITH clause that traverses the trees of one model version, or all if ``version`` is None.

    Defines the CTEs ``numbered`` (rows with IDs), ``inputs`` (unpivoted features) and ``visits`` (visited nodes).
    """
    version_filter = f"model_version = '{version}'" if version else "true"
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({features_query})),
    inputs AS MATERIALIZED (SELECT row_no, {INPUTS_AS_ROWS} FROM numbered),
    visits(row_no, model_version, tree_no, node_no) AS (
        SELECT row_no, model_version, tree_no, 1
        FROM numbered, (SELECT DISTINCT model_version, tree_no FROM model_leaves WHERE {version_filter})
        UNION ALL
        SELECT row_no, model_version, tree_no, if(value::{precision} < threshold::{precision}, left_no, right_no)
        FROM visits JOIN model_splits USING (model_version, tree_no, node_no) JOIN inputs USING (row_no, feature))"""


def decisions_sql(probabilities_query: str) -> str:
    """Build a query that adds ``prediction`` and ``score`` columns derived from ``probability``."""
    return f"""
    SELECT *, (probability >= 5e-1)::BIGINT AS prediction, round_even(100 + 899 * probability, 0)::BIGINT AS score
    FROM ({probabilities_query})"""


def scores_sql(
    features_query: str, version: str | None = "1.0", precision: str = "DOUBLE"
) -> str:
    """Build a query that returns the leaf assignments and the four model outputs per row and model version."""
    return decisions_sql(
        f"""{tree_traversal_sql(features_query, version, precision)},
    reached AS (
        SELECT row_no, model_version,
               list(node_no ORDER BY tree_no) AS leaf_nos, list(leaf_value ORDER BY tree_no) AS leaf_values
        FROM visits JOIN model_leaves USING (model_version, tree_no, node_no) GROUP BY ALL)
    SELECT numbered.* EXCLUDE (row_no), model_version, leaf_nos, leaf_values,
           ln(base_score / (1 - base_score)) AS base_margin,
           list_reduce([base_margin] || leaf_values, lambda total, leaf: total + leaf) AS prediction_margin,
           1 / (1 + exp(-prediction_margin)) AS probability
    FROM numbered JOIN reached USING (row_no) JOIN model_versions USING (model_version)"""
    )


def metrics_sql(scores_query: str, group_by: str = "") -> str:
    """Build a query that computes all metrics per group. AUC uses the positives' mid-rank sum (Mann-Whitney U)."""
    keys = f"{group_by}, " if group_by else ""
    return f"""
    SELECT {keys} row_count, score_min, score_max, score_mean, score_median,
        probability_min, probability_max, probability_mean, prediction_rate,
        tn + fp + fn + tp AS evaluation_rows,
        (tp + tn) / evaluation_rows AS accuracy,
        if(tp + fp = 0, 0, tp / (tp + fp)) AS "precision",
        if(tp + fn = 0, 0, tp / (tp + fn)) AS recall,
        if(tp + fp + fn = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
        (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
        CASE WHEN roc_auc NOTNULL THEN loss END AS log_loss,
        tn AS true_negative, fp AS false_positive, fn AS false_negative, tp AS true_positive,
        (tp + fn) / evaluation_rows AS actual_response_rate,
        if(tp NOTNULL, 'Completed', 'Target column exists but contains no non-null values.') AS evaluation_status
    FROM (
        SELECT {keys} count(*) AS row_count,
            min(score)::DOUBLE AS score_min, max(score)::DOUBLE AS score_max,
            avg(score) AS score_mean, median(score::DOUBLE) AS score_median,
            min(probability) AS probability_min, max(probability) AS probability_max,
            avg(probability) AS probability_mean, avg(prediction) AS prediction_rate,
            sum((1 - y) * (1 - prediction))::BIGINT AS tn, sum((1 - y) * prediction)::BIGINT AS fp,
            sum(y * (1 - prediction))::BIGINT AS fn, sum(y * prediction)::BIGINT AS tp,
            sum(y * mid_rank) AS rank_sum,
            avg(-ln(least(greatest(if(y = 1, probability, 1 - probability), pow(2, -52)), 1 - pow(2, -52))))
                FILTER (y NOTNULL) AS loss
        FROM (
            SELECT *, (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS mid_rank
            FROM (SELECT *, CASE WHEN campaign_response IN (0, 1) THEN campaign_response END AS y FROM ({scores_query}))
            WINDOW by_probability AS (PARTITION BY {keys} y ISNULL ORDER BY probability))
        GROUP BY ALL)"""


CURRENT_RECORDS = """
    SELECT * FROM customer_records WHERE customer_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1"""
CURRENT_SNAPSHOT_RECORDS = """
    SELECT * FROM raw_snapshots
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_date, customer_id ORDER BY updated_at DESC NULLS LAST, record_id DESC)"""
LATEST_CHANGES = """
    SELECT * FROM customer_feed WHERE customer_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1"""
TYPED_TEXT = f"""
    SELECT * REPLACE ({parse_date_sql("campaign_date")} AS campaign_date,
        {", ".join(f"{parse_number_sql(name)} AS {name}" for name in (*NUMERIC_COLS, "campaign_response"))})
    FROM text_extracts"""
CUSTOMER_FEATURES = features_sql(CURRENT_RECORDS)
SCORED_CUSTOMERS = scores_sql(CUSTOMER_FEATURES)
LOGGED_SCORES = decisions_sql("FROM score_log")
LABELLED_LOG = f"SELECT *, campaign_response::INT AS y FROM ({LOGGED_SCORES}) WHERE campaign_response IN (0, 1)"


def run_calendar_sql(table: str) -> str:
    """Build a query for a table's distinct run dates, with their run number and previous and next run dates."""
    return f"""
    SELECT run_date, row_number() OVER by_date AS run_no,
           lag(run_date) OVER by_date AS previous_run_date, lead(run_date) OVER by_date AS next_run_date
    FROM (SELECT DISTINCT run_date FROM {table}) WINDOW by_date AS (ORDER BY run_date)"""


def _record_features_sql(columns: str) -> str:
    return f"SELECT record_id, {columns} FROM ({features_sql('FROM customer_records')})"


def _customer_outputs_sql(columns: str) -> str:
    return f"SELECT customer_id, {columns} FROM ({SCORED_CUSTOMERS})"


def _pooled_metrics_sql(columns: str) -> str:
    return f"SELECT {columns} FROM ({metrics_sql(LOGGED_SCORES)})"


ALL_RECORDS = f"SELECT record_id, {REQUIRED_COLUMNS} FROM customer_records"
RECORDS_WITH_KEY = f"{ALL_RECORDS} WHERE customer_id NOTNULL"
CHECKED_RECORDS = f"SELECT {REQUIRED_COLUMNS} FROM customer_records"
RECORD_PREVIEW = f"{ALL_RECORDS} ORDER BY record_id LIMIT 10"
ALL_CUSTOMER_VERSIONS = "FROM raw_snapshots UNION ALL BY NAME FROM customer_feed"
STAGE_ROW_COUNTS = """
    SELECT count(*) AS source_rows, count(customer_id) AS raw_rows, count(DISTINCT customer_id) AS customers
    FROM customer_records"""

CLEAN_CATEGORICALS = _record_features_sql(
    "customer_segment, acquisition_channel, employment_type"
)
CALENDAR_FEATURES = _record_features_sql(
    "campaign_date, campaign_month, campaign_quarter, campaign_dayofweek, campaign_is_weekend, "
    "campaign_month_sin, campaign_month_cos"
)
CAPPED_LOG_FEATURES = _record_features_sql(
    "annual_income, monthly_spend, avg_monthly_balance, log_income, log_monthly_spend, log_avg_balance, log_web_visits"
)
RATIO_ENGAGEMENT_FEATURES = _record_features_sql(
    "spend_to_income, balance_to_income, digital_engagement, channel_engagement, product_penetration, "
    "delinquency_rate, contact_pressure"
)
FLAG_INTERACTION_FEATURES = _record_features_sql(
    "high_value_customer, digital_customer, credit_risk_flag, income_x_credit_score, digital_x_spend, tenure_x_products"
)
CAST_TARGET = _record_features_sql("campaign_response")
CAST_CAMPAIGN_DATE = _record_features_sql("campaign_date")
DATE_PARTS = _record_features_sql(
    "campaign_month, campaign_quarter, campaign_dayofweek"
)
WEEKEND_FLAG = _record_features_sql("campaign_is_weekend")
CYCLIC_MONTH = _record_features_sql("campaign_month_sin, campaign_month_cos")
CAP_TWO_SIDED = _record_features_sql("annual_income, monthly_spend")
CAP_UPPER = _record_features_sql("avg_monthly_balance")
LOG_FEATURES = _record_features_sql(
    "log_income, log_monthly_spend, log_avg_balance, log_web_visits"
)
INCOME_RATIOS = _record_features_sql("spend_to_income, balance_to_income")
DIGITAL_ENGAGEMENT = _record_features_sql("digital_engagement")
CHANNEL_ENGAGEMENT = _record_features_sql("channel_engagement")
PRODUCT_PENETRATION = _record_features_sql("product_penetration")
MONTHLY_RATES = _record_features_sql("delinquency_rate, contact_pressure")
HIGH_VALUE_FLAG = _record_features_sql("high_value_customer")
DIGITAL_CUSTOMER_FLAG = _record_features_sql("digital_customer")
CREDIT_RISK_FLAG = _record_features_sql("credit_risk_flag")
INCOME_X_CREDIT_SCORE = _record_features_sql("income_x_credit_score")
DIGITAL_X_SPEND = _record_features_sql("digital_x_spend")
TENURE_X_PRODUCTS = _record_features_sql("tenure_x_products")
FEATURE_TABLE = f"SELECT {FEATURE_COLUMNS} FROM ({CUSTOMER_FEATURES})"
COERCE_NUMERIC = f"SELECT line_id, {', '.join(NUMERIC_COLS)} FROM ({TYPED_TEXT})"

TREE_LEAF_VALUES = _customer_outputs_sql("leaf_values")
TREE_LEAF_ASSIGNMENT = _customer_outputs_sql(
    "leaf_nos, list_reduce(leaf_values, lambda a, b: a + b) AS leaf_sum"
)
ENSEMBLE_MARGIN = _customer_outputs_sql("prediction_margin")
SIGMOID_PROBABILITY = _customer_outputs_sql("probability")
THRESHOLD_PREDICTION = _customer_outputs_sql("prediction")
THREE_DIGIT_SCORE = _customer_outputs_sql("score")
SCORED_TABLE = f"SELECT {FEATURE_COLUMNS}, {OUTPUT_COLUMNS} FROM ({SCORED_CUSTOMERS})"
SCORE_FROM_PROBABILITY = f"""
    SELECT score_id, prediction, score, round_even(300 + 550 * probability, 0)::BIGINT AS rescaled_score
    FROM ({LOGGED_SCORES})"""

LABELLED_SCORES = (
    f"SELECT score_id, y AS label, prediction, probability FROM ({LABELLED_LOG})"
)
SCORE_DISTRIBUTION = _pooled_metrics_sql(
    "score_min, score_max, score_mean, score_median"
)
PROBABILITY_DISTRIBUTION = _pooled_metrics_sql(
    "probability_min, probability_max, probability_mean"
)
PREDICTION_RATE = _pooled_metrics_sql("prediction_rate")
LABEL_SUMMARY = _pooled_metrics_sql("evaluation_rows, actual_response_rate")
CONFUSION_MATRIX = _pooled_metrics_sql(
    "true_negative, false_positive, false_negative, true_positive"
)
CLASSIFICATION_METRICS = _pooled_metrics_sql('accuracy, "precision", recall, f1')
POOLED_LOG_LOSS = _pooled_metrics_sql("log_loss")
POOLED_ROC_AUC = _pooled_metrics_sql("roc_auc")
