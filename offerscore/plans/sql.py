"""Independent DuckDB SQL reference implementations of the pipeline queries, used by the tests."""

from offerscore.operators.sql import (
    CURRENT_SNAPSHOT_RECORDS,
    FEATURE_TABLE,
    INPUTS_AS_ROWS,
    LOGGED_SCORES,
    OUTPUT_COLUMNS,
    SCORED_CUSTOMERS,
    SCORED_TABLE,
    features_sql,
    metrics_sql,
    scores_sql,
)

EXTRACT_RAW_SNAPSHOT = """
    SELECT * EXCLUDE (consent, notes), consent.email AS consent_email, consent.phone AS consent_phone, notes
    FROM customer_records WHERE customer_id NOTNULL"""

PREPROCESS_SNAPSHOT = FEATURE_TABLE

BATCH_SCORE_RUN = (
    f"SELECT customer_id, campaign_response, {OUTPUT_COLUMNS} FROM ({SCORED_CUSTOMERS})"
)

STORED_SCORED_TABLE = SCORED_TABLE

STORED_RUN_METRICS = metrics_sql(SCORED_CUSTOMERS)

END_TO_END_RUN = f"""
    SELECT DATE '2026-10-06' AS run_date, (SELECT count(customer_id) FROM customer_records) AS raw_rows, *
    FROM ({STORED_RUN_METRICS})"""

RUN_SUMMARY = f"""
    SELECT 'scoring-2026-10-06-063000' AS run_name, DATE '2026-10-06' AS run_date,
           model_name, model_version, model_type,
           (SELECT max(tree_no) FROM model_leaves WHERE model_version = '1.0') AS number_of_trees,
           metrics.* EXCLUDE (model_version)
    FROM ({metrics_sql(SCORED_CUSTOMERS, "model_version")}) metrics JOIN model_versions USING (model_version)"""

METRICS_REPORT = metrics_sql(LOGGED_SCORES, "run_date")

RERUN_REPLACES_DATE = """
    SELECT run_date, count(*) AS row_count, count(DISTINCT record_id) AS records,
           count(DISTINCT customer_id) AS customers, max(record_id) AS max_record_id
    FROM (
        SELECT run_date, record_id, customer_id FROM raw_snapshots WHERE run_date <> '2026-09-06'
        UNION ALL
        SELECT DATE '2026-09-06', record_id, customer_id FROM customer_records WHERE customer_id NOTNULL)
    GROUP BY run_date"""

BACKFILL_RUN_DATES = f"""
    FROM (SELECT run_date, count(*) AS raw_rows FROM raw_snapshots GROUP BY run_date)
    JOIN ({metrics_sql(scores_sql(features_sql(CURRENT_SNAPSHOT_RECORDS)), "run_date")}) USING (run_date)"""

PUBLISH_CHECKED_SCORES = f"""
    WITH runs AS MATERIALIZED ({scores_sql(features_sql(CURRENT_SNAPSHOT_RECORDS))}),
    gaps AS (
        SELECT run_date, feature, 5 * count(*) FILTER (value IS NULL OR isnan(value)) > count(*) AS fails
        FROM (SELECT run_date, {INPUTS_AS_ROWS} FROM runs) GROUP BY ALL),
    checked AS (
        SELECT run_date, coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (fails), '') AS failed_inputs
        FROM gaps GROUP BY run_date),
    releases AS (
        SELECT run_date AS released_run_date, row_count AS released_rows, released_score_sum,
               row_count, score_mean, roc_auc
        FROM ({metrics_sql("FROM runs", "run_date")})
        JOIN (SELECT run_date, sum(score)::BIGINT AS released_score_sum FROM runs GROUP BY ALL) USING (run_date))
    FROM (SELECT run_date, if(failed_inputs = '', 'published', 'withheld') AS status, failed_inputs,
                 max(run_date) FILTER (failed_inputs = '') OVER (ORDER BY run_date) AS released_run_date FROM checked)
    LEFT JOIN releases USING (released_run_date)"""
