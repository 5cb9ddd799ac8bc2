"""Independent DuckDB SQL reference implementations of the evaluation queries, used by the tests."""

from offerscore.operators.sql import (
    CURRENT_SNAPSHOT_RECORDS,
    CUSTOMER_FEATURES,
    LABELLED_LOG,
    LOGGED_SCORES,
    SCORED_CUSTOMERS,
    decisions_sql,
    features_sql,
    metrics_sql,
    scores_sql,
)

_ALL_MODEL_SCORES = scores_sql(CUSTOMER_FEATURES, version=None)
_CUBE_ROWS = f"""
    SELECT * REPLACE (
            CASE WHEN subset & 1 > 0 THEN customer_segment END AS customer_segment,
            CASE WHEN subset & 2 > 0 THEN acquisition_channel END AS acquisition_channel,
            CASE WHEN subset & 4 > 0 THEN employment_type END AS employment_type),
        concat_ws(',', CASE WHEN subset = 0 THEN 'all' END, CASE WHEN subset & 1 > 0 THEN 'customer_segment' END,
            CASE WHEN subset & 2 > 0 THEN 'acquisition_channel' END,
            CASE WHEN subset & 4 > 0 THEN 'employment_type' END) AS grouped_by
    FROM (SELECT *, unnest(range(8)) AS subset FROM ({SCORED_CUSTOMERS}))"""
_STAGED_SCORES = f"""
    SELECT trees_used, campaign_response,
           1 / (1 + exp(-list_reduce([base_margin] || leaf_values[:trees_used], lambda a, b: a + b))) AS probability
    FROM (SELECT *, generate_subscripts(leaf_values, 1)::INT AS trees_used FROM ({SCORED_CUSTOMERS}))"""

ROC_PR_CURVE = f"""
    SELECT DISTINCT probability AS threshold,
           (sum(y) OVER from_top)::BIGINT AS true_positive, (sum(1 - y) OVER from_top)::BIGINT AS false_positive,
           true_positive / greatest(sum(y) OVER (), 1) AS recall,
           false_positive / greatest(sum(1 - y) OVER (), 1) AS false_positive_rate,
           true_positive / (true_positive + false_positive) AS "precision"
    FROM ({LABELLED_LOG}) WINDOW from_top AS (ORDER BY probability DESC)"""

RANKING_METRICS = f"""
    WITH curves AS (
        SELECT *, avg(y) OVER from_top AS hit_rate,
               sum(y) OVER from_top / sum(y) OVER whole - sum(1 - y) OVER from_top / sum(1 - y) OVER whole AS gap
        FROM ({LABELLED_LOG})
        WINDOW whole AS (PARTITION BY run_date, customer_segment), from_top AS (whole ORDER BY probability DESC))
    SELECT curves.run_date, curves.customer_segment, evaluation_rows, sum(y)::BIGINT AS responders,
           roc_auc, 2 * roc_auc - 1 AS gini, max(abs(gap)) FILTER (roc_auc NOTNULL) AS ks,
           avg(hit_rate) FILTER (y = 1 AND roc_auc NOTNULL) AS average_precision
    FROM curves JOIN ({metrics_sql(LOGGED_SCORES, "run_date, customer_segment")}) metrics
        ON curves.run_date = metrics.run_date AND curves.customer_segment IS NOT DISTINCT FROM metrics.customer_segment
    GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
    WITH counts AS (
        SELECT cutoff::INT AS cutoff, count(*) FILTER (score >= cutoff) AS selected_rows,
               count(*) FILTER (score < cutoff AND campaign_response = 0) AS true_negative,
               count(*) FILTER (score >= cutoff AND campaign_response = 0) AS false_positive,
               count(*) FILTER (score < cutoff AND campaign_response = 1) AS false_negative,
               count(*) FILTER (score >= cutoff AND campaign_response = 1) AS true_positive
        FROM range(100, 1000) cutoffs(cutoff) LEFT JOIN ({LOGGED_SCORES}) ON true GROUP BY ALL),
    rates AS (
        SELECT *, (true_positive + true_negative)
                   / greatest(true_negative + false_positive + false_negative + true_positive, 1) AS accuracy,
               true_positive / greatest(true_positive + false_positive, 1) AS "precision",
               true_positive / greatest(true_positive + false_negative, 1) AS recall,
               2 * true_positive / greatest(2 * true_positive + false_positive + false_negative, 1) AS f1
        FROM counts)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, cutoff DESC) = 1 AS is_best FROM rates"""

DECILE_LIFT = f"""
    WITH placed AS (
        SELECT *, avg(y) OVER run AS run_rate, sum(y) OVER run AS run_responders,
               1 + 10 * (row_number() OVER (run ORDER BY probability DESC, customer_id) - 1) // count(*) OVER run
                   AS decile
        FROM ({LABELLED_LOG}) WINDOW run AS (PARTITION BY run_date))
    SELECT run_date, decile::INT AS decile, count(*) AS customers, sum(y)::BIGINT AS responders,
           min(probability) AS probability_min, avg(y) AS response_rate, avg(y) / nullif(run_rate, 0) AS lift,
           sum(sum(y)) OVER (PARTITION BY run_date ORDER BY decile) / nullif(run_responders, 0) AS cumulative_gain
    FROM placed GROUP BY run_date, decile, run_rate, run_responders"""

CALIBRATION_TABLE = f"""
    WITH bins AS (
        SELECT run_date, least(9, floor(10 * probability))::INT AS bin, count(*) AS evaluation_rows,
               avg(probability) AS probability_mean, avg(y) AS response_rate
        FROM ({LABELLED_LOG}) GROUP BY ALL),
    errors AS (
        SELECT run_date, weighted_avg(abs(probability_mean - response_rate), evaluation_rows) AS calibration_error
        FROM bins GROUP BY ALL),
    squares AS (SELECT run_date, avg(pow(probability - y, 2)) AS brier_score FROM ({LABELLED_LOG}) GROUP BY ALL)
    FROM bins JOIN squares USING (run_date) JOIN errors USING (run_date)"""

METRICS_BY_SEGMENT = f"""
    SELECT grouped_by, customer_segment, acquisition_channel, employment_type, row_count, score_mean, score_median,
           prediction_rate, evaluation_rows, actual_response_rate, "precision", recall, roc_auc, log_loss
    FROM ({metrics_sql(_CUBE_ROWS, "grouped_by, customer_segment, acquisition_channel, employment_type")})"""

AGE_BAND_FAIRNESS = f"""
    WITH bands AS (
        SELECT CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
                    WHEN age BETWEEN 45 AND 59 THEN '45-59' WHEN age BETWEEN 60 AND 120 THEN '60-120'
                    ELSE 'unknown' END AS age_band,
               count(*) AS customers, avg(prediction) AS selection_rate,
               avg(prediction) FILTER (campaign_response = 1) AS true_positive_rate,
               avg(prediction) FILTER (campaign_response = 0) AS false_positive_rate
        FROM ({SCORED_CUSTOMERS}) GROUP BY ALL)
    SELECT *, CASE WHEN age_band <> 'unknown' THEN selection_rate END
        / (SELECT nullif(max(selection_rate), 0) FROM bands WHERE age_band <> 'unknown') AS impact_ratio
    FROM bands"""

CHAMPION_CHALLENGER = f"""
    WITH scored AS MATERIALIZED ({_ALL_MODEL_SCORES})
    FROM ({metrics_sql("FROM scored", "model_version")})
    JOIN (
        SELECT own.model_version, avg((own.prediction = champion.prediction)::INT) AS agreement_rate
        FROM scored own JOIN scored champion USING (customer_id)
        WHERE champion.model_version = '1.0' GROUP BY ALL) USING (model_version)"""

AUC_DIFFERENCE_TEST = f"""
    WITH placed AS (
        SELECT customer_id, model_version, y,
               if(y = 1, (sum(1 - y) OVER upwards - sum(1 - y) OVER tied / 2) / sum(1 - y) OVER model,
                  (sum(y) OVER downwards - sum(y) OVER tied / 2) / sum(y) OVER model) AS placement
        FROM (SELECT *, campaign_response AS y FROM ({_ALL_MODEL_SCORES}) WHERE campaign_response IN (0, 1))
        WINDOW model AS (PARTITION BY model_version), tied AS (PARTITION BY model_version, prediction_margin),
               upwards AS (model ORDER BY prediction_margin), downwards AS (model ORDER BY prediction_margin DESC))
    SELECT own.model_version, avg(own.placement) FILTER (y = 1) AS roc_auc,
           avg(champion.placement) FILTER (y = 1) AS champion_auc,
           sqrt(var_samp(own.placement - champion.placement) FILTER (y = 1) / sum(y)
                + var_samp(own.placement - champion.placement) FILTER (y = 0) / sum(1 - y)) AS std_error,
           (roc_auc - champion_auc) / nullif(std_error, 0) AS z
    FROM placed own JOIN placed champion USING (customer_id, y)
    WHERE champion.model_version = '1.0' AND own.model_version <> '1.0' GROUP BY own.model_version"""

STAGED_TREE_METRICS = f"""
    SELECT trees_used, accuracy, roc_auc, log_loss FROM ({metrics_sql(decisions_sql(_STAGED_SCORES), "trees_used")})"""

POINT_IN_TIME_BACKTEST = f"""
    SELECT score_id, offers.run_date, offers.customer_id, known.run_date AS snapshot_date, record_id,
           known.probability, score, offers.probability AS logged_probability,
           if(offers.campaign_response IN (0, 1), offers.campaign_response, NULL) AS campaign_response
    FROM score_log offers ASOF LEFT JOIN ({scores_sql(features_sql(CURRENT_SNAPSHOT_RECORDS))}) known
        ON offers.customer_id = known.customer_id AND offers.run_date >= known.run_date"""
