"""Batch reference queries in DuckDB SQL for testing the final output of the streaming queries."""

from offerscore.operators.sql import (
    LOGGED_SCORES,
    LATEST_CHANGES,
    OUTPUT_COLUMNS,
    features_sql,
    metrics_sql,
    scores_sql,
)

_UPDATES = (
    "SELECT DISTINCT * FROM customer_feed WHERE customer_id NOTNULL AND NOT is_delete"
)

STREAM_RAW_INGEST = """
    SELECT loaded_at::DATE AS load_date, count(DISTINCT record_id) AS records, count(DISTINCT customer_id) AS customers,
           count(DISTINCT record_id) FILTER (loaded_at > updated_at + INTERVAL 24 HOURS) AS late_records
    FROM customer_records WHERE customer_id NOTNULL GROUP BY ALL"""

STREAM_SCORE_CHANGES = f"SELECT change_id, customer_id, {OUTPUT_COLUMNS} FROM ({scores_sql(features_sql(_UPDATES))})"

STREAM_CURRENT_SCORES = f"""
    SELECT customer_id, change_id, probability, prediction, score
    FROM ({scores_sql(features_sql(LATEST_CHANGES))}) WHERE NOT is_delete"""

STREAM_SCORE_MONITOR = f"""
    SELECT opens::DATE AS window_date, hour(opens)::INT AS window_hour, customer_segment, count(*) AS changes,
           count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
           min(score) AS score_min, max(score) AS score_max, avg(score) AS score_mean,
           avg(prediction) AS prediction_rate
    FROM (
        SELECT *, time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS opens
        FROM ({scores_sql(features_sql(_UPDATES))}))
    GROUP BY ALL"""

STREAM_RISK_ALERTS = f"""
    SELECT change_id, customer_id, lag(change_id) OVER history AS previous_change_id, risk_signs
    FROM (
        SELECT *, concat_ws(',', CASE WHEN credit_score < 600 THEN 'credit_score' END,
                            CASE WHEN credit_utilization > 8e-1 THEN 'credit_utilization' END,
                            CASE WHEN delinquency_12m >= 2 THEN 'delinquency_12m' END) AS risk_signs
        FROM ({_UPDATES}))
    WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
    QUALIFY risk_signs <> '' AND lag(risk_signs) OVER history = ''"""

STREAM_RESPONSE_JOIN = """
    SELECT DISTINCT score_id, response_id, customer_id, (responded_at::DATE - run_date)::INT AS days_to_response,
           probability, deposit_amount
    FROM score_log JOIN response_events USING (customer_id)
    WHERE responded_at >= run_date AND responded_at < run_date + 30"""

STREAM_RUNNING_METRICS = f"""
    SELECT acquisition_channel, row_count, score_mean, score_median, prediction_rate, evaluation_rows,
           true_negative, false_positive, false_negative, true_positive, f1, log_loss
    FROM ({metrics_sql(LOGGED_SCORES, "acquisition_channel")})"""
