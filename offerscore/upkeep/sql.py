"""Independent DuckDB SQL reference implementations of the maintenance queries, used by the tests."""

from offerscore.operators.sql import (
    CLEAN_CATEGORIES,
    CURRENT_RECORDS,
    CURRENT_SNAPSHOT_RECORDS,
    LATEST_CHANGES,
    SCORED_CUSTOMERS,
    features_sql,
    run_calendar_sql,
    scores_sql,
)
from offerscore.schema import ATTRIBUTE_COLS

_DIFFERENCES = ", ".join(
    f"CASE WHEN now.{name} IS DISTINCT FROM past.{name} THEN '{name}' END"
    for name in ATTRIBUTE_COLS
)

MERGE_CUSTOMER_FEED = f"""
    WITH records AS ({CURRENT_RECORDS}),
    winners AS (
        SELECT changes.* FROM ({LATEST_CHANGES}) changes LEFT JOIN records USING (customer_id)
        WHERE updated_at ISNULL OR updated_at <= changed_at)
    SELECT customer_id, record_id, NULL::BIGINT AS change_id, {", ".join(ATTRIBUTE_COLS)}
    FROM records ANTI JOIN winners USING (customer_id)
    UNION ALL
    SELECT customer_id, NULL, change_id, {", ".join(ATTRIBUTE_COLS)} FROM winners WHERE NOT is_delete"""

INCREMENTAL_RESCORE = f"""
    SELECT customer_id,
           CASE WHEN past.score ISNULL THEN 'inserted' WHEN change_id NOTNULL THEN 'rescored' ELSE 'kept' END AS action,
           past.score AS previous_score, now.prediction_margin, now.probability, now.prediction, now.score
    FROM ({scores_sql(features_sql(MERGE_CUSTOMER_FEED))}) now LEFT JOIN ({SCORED_CUSTOMERS}) past USING (customer_id)"""

SNAPSHOT_DIFF = f"""
    WITH calendar AS ({run_calendar_sql("raw_snapshots")}),
    records AS (
        SELECT * REPLACE (campaign_date::DATE AS campaign_date, {CLEAN_CATEGORIES})
        FROM ({CURRENT_SNAPSHOT_RECORDS}) JOIN calendar USING (run_date)),
    compared AS (
        SELECT coalesce(now.run_date, past.next_run_date) AS run_date,
               coalesce(now.customer_id, past.customer_id) AS customer_id,
               CASE WHEN past.run_date ISNULL THEN 'added' WHEN now.run_date ISNULL THEN 'removed' ELSE 'changed' END
                   AS change_type,
               CASE WHEN change_type = 'changed' THEN concat_ws(',', {_DIFFERENCES}) END AS changed_columns
        FROM records now FULL JOIN records past
            ON now.customer_id = past.customer_id AND now.run_date = past.next_run_date)
    SELECT run_date, customer_id, previous_run_date, change_type, changed_columns
    FROM compared JOIN calendar USING (run_date)
    WHERE previous_run_date NOTNULL AND changed_columns IS DISTINCT FROM ''"""

SEGMENT_HISTORY = f"""
    WITH marked AS (
        SELECT *, (run_no - 1, customer_segment, credit_risk_flag) IS DISTINCT FROM
            lag((run_no, customer_segment, credit_risk_flag)) OVER (PARTITION BY customer_id ORDER BY run_no) AS starts
        FROM ({features_sql(CURRENT_SNAPSHOT_RECORDS)}) JOIN ({run_calendar_sql("raw_snapshots")}) USING (run_date))
    SELECT customer_id, min(run_date) AS valid_from, last(next_run_date ORDER BY run_no) AS valid_to,
           customer_segment, credit_risk_flag, count(*) AS snapshots
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY run_no) AS stretch FROM marked)
    GROUP BY customer_id, stretch, customer_segment, credit_risk_flag"""

LATE_LABEL_MERGE = """
    SELECT score_id, run_date, customer_id, responses,
           CASE source WHEN 'logged' THEN logged WHEN 'response' THEN 1 WHEN 'silence' THEN 0 END AS campaign_response,
           source AS label_source
    FROM (
        SELECT score_id, run_date, scores.customer_id, campaign_response AS logged,
               count(DISTINCT response_id) AS responses,
               CASE WHEN logged IN (0, 1) THEN 'logged' WHEN responses > 0 THEN 'response'
                    WHEN run_date + 30 <= DATE '2026-10-06' THEN 'silence' ELSE 'pending' END AS source
        FROM score_log scores LEFT JOIN response_events events
            ON scores.customer_id = events.customer_id AND responded_at >= run_date AND responded_at < run_date + 30
        GROUP BY 1, 2, 3, 4)"""

ERASE_DELETED_CUSTOMERS = f"""
    SELECT store, run_date, count(*) AS rows_before, count(erased) AS rows_erased,
           count(*) - count(erased) AS rows_after, count(DISTINCT erased) AS customers_erased
    FROM (
        SELECT 'raw_snapshots' AS store, run_date, customer_id FROM raw_snapshots
        UNION ALL
        SELECT 'score_log', run_date, customer_id FROM score_log)
    LEFT JOIN (SELECT customer_id AS erased FROM ({LATEST_CHANGES}) WHERE is_delete) ON customer_id = erased
    GROUP BY ALL"""
