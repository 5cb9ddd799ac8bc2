"""Independent DuckDB SQL reference implementations of the data quality queries, used in tests."""

from offerscore.functions.features import MODEL_INPUTS
from offerscore.operators.sql import (
    CURRENT_RECORDS,
    CUSTOMER_FEATURES,
    INPUTS_AS_ROWS,
    OUTPUT_COLUMNS,
    TYPED_TEXT,
    features_sql,
    scores_sql,
)
from offerscore.schema import ATTRIBUTE_COLS, NUMERIC_COLS

_FINITE_VALUES = f"""
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM (SELECT customer_id, campaign_response, {INPUTS_AS_ROWS} FROM ({CUSTOMER_FEATURES}))"""
_UNPARSEABLE_COLUMNS = ", ".join(
    f"CASE WHEN regexp_matches(line.{name}, '[^[:space:]]') AND typed.{name} ISNULL THEN '{name}' END"
    for name in ("campaign_date", *NUMERIC_COLS)
)
_MISSING_INPUT_COUNT = " + ".join(
    f"coalesce(isnan(scored.{name}), true)::INT" for name in MODEL_INPUTS
)
_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ATTRIBUTE_COLS
)

COERCE_TEXT_COLUMNS = f"""
    SELECT line_id, customer_id, campaign_date, {", ".join(NUMERIC_COLS)}, campaign_response FROM ({TYPED_TEXT})"""

SCORE_TEXT_EXTRACTS = f"""
    SELECT line_id, line.customer_id, line.annual_income, line.credit_score,
           {_MISSING_INPUT_COUNT} AS missing_inputs, {OUTPUT_COLUMNS}
    FROM text_extracts line JOIN ({scores_sql(features_sql(TYPED_TEXT))}) scored USING (line_id)"""

VALIDATE_AND_QUARANTINE = f"""
    SELECT line_id, batch_name, if(bad_columns = '', 'accepted', 'quarantined') AS status, bad_columns
    FROM (
        SELECT line_id, line.batch_name, concat_ws(',',
            CASE WHEN line.customer_id ISNULL THEN 'customer_id' END,
            {_UNPARSEABLE_COLUMNS},
            CASE WHEN regexp_matches(line.campaign_response, '[^[:space:]]')
                  AND coalesce(typed.campaign_response, -1) NOT IN (0, 1) THEN 'campaign_response' END) AS bad_columns
        FROM text_extracts line JOIN ({TYPED_TEXT}) typed USING (line_id))"""

DUPLICATE_KEY_AUDIT = f"""
    FROM (
        SELECT customer_id, count(*) AS source_rows, count(DISTINCT record_id) AS records,
               concat_ws(',', {_CONFLICTING_COLUMNS}) AS conflicting_columns
        FROM customer_records GROUP BY customer_id HAVING source_rows > 1)
    JOIN (
        SELECT customer_id, min(score) AS score_min, max(score) AS score_max,
               count(DISTINCT prediction) > 1 AS prediction_differs
        FROM ({scores_sql(features_sql("FROM customer_records"))}) GROUP BY customer_id) USING (customer_id)"""

FEATURE_PROFILE = f"""
    SELECT feature, count(value) AS present_rows, count(*) - count(value) AS missing_rows,
           CASE WHEN feature IN {NUMERIC_COLS} THEN count(DISTINCT value) END AS distinct_values,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           stddev_samp(value) AS stddev_value, median(value) AS median_value
    FROM ({_FINITE_VALUES}) GROUP BY feature"""

CAP_REVIEW = f"""
    SELECT feature, count(*) FILTER (isnan(raw)) AS nan_rows, count(value) AS finite_rows,
           count(*) FILTER (value < low) AS below_cap, count(*) FILTER (value > high) AS above_cap,
           quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.99) AS p99, avg(value) AS mean_raw,
           avg(least(greatest(value, low), high)) FILTER (value NOTNULL) AS mean_capped
    FROM (
        SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value
        FROM (
            SELECT unnest(['annual_income', 'monthly_spend', 'avg_monthly_balance']) AS feature,
                   unnest([annual_income, monthly_spend, avg_monthly_balance]) AS raw,
                   unnest([18000, 100, NULL]) AS low, unnest([250000, 20000, 100000]) AS high
            FROM ({CURRENT_RECORDS})))
    GROUP BY feature"""

FEATURE_CORRELATIONS = f"""
    WITH finite AS MATERIALIZED ({_FINITE_VALUES})
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_rows,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM finite a JOIN finite b ON a.customer_id = b.customer_id AND a.feature < b.feature
    GROUP BY ALL"""

FEATURE_INFORMATION_VALUE = f"""
    WITH binned AS (
        SELECT feature, campaign_response, if(value ISNULL, 0,
            1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY round(value, 9) NULLS LAST) - 1)
                // count(value) OVER (PARTITION BY feature))::INT AS bin
        FROM ({_FINITE_VALUES}) WHERE campaign_response IN (0, 1)),
    counts AS (
        SELECT feature, bin, count(*) FILTER (campaign_response = 1) AS responders,
               count(*) FILTER (campaign_response = 0) AS non_responders
        FROM binned GROUP BY ALL),
    shares AS (
        SELECT *, (responders + 5e-1) / (sum(responders) OVER bins + 5e-1 * count(*) OVER bins) AS a,
               (non_responders + 5e-1) / (sum(non_responders) OVER bins + 5e-1 * count(*) OVER bins) AS b
        FROM counts WINDOW bins AS (PARTITION BY feature))
    SELECT * EXCLUDE (a, b), ln(a / b) AS woe,
           sum((a - b) * ln(a / b)) OVER (PARTITION BY feature) AS information_value
    FROM shares"""
