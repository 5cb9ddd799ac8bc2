"""Independent DuckDB SQL reference implementations of the monitoring queries, used by the tests."""

from offerscore.operators.sql import (
    CURRENT_SNAPSHOT_RECORDS,
    INPUTS_AS_ROWS,
    LOGGED_SCORES,
    features_sql,
    run_calendar_sql,
)

FEATURE_DRIFT = f"""
    WITH finite AS (
        SELECT run_date, feature, CASE WHEN isfinite(value) THEN round(value, 9) END AS value,
               run_date = (SELECT min(run_date) FROM raw_snapshots) AS is_baseline
        FROM (SELECT run_date, {INPUTS_AS_ROWS} FROM ({features_sql(CURRENT_SNAPSHOT_RECORDS)}))),
    placed AS (
        SELECT *, count(value) FILTER (is_baseline) OVER (PARTITION BY feature) AS n,
               count(value) FILTER (is_baseline) OVER (PARTITION BY feature ORDER BY value DESC) AS not_smaller
        FROM finite),
    shares AS (
        SELECT run_date, is_baseline, feature,
               CASE WHEN value ISNULL THEN -1 WHEN n = 0 THEN 0 ELSE least(9, 10 * (n - not_smaller) // n) END AS bin,
               count(*) / sum(count(*)) OVER (PARTITION BY run_date, feature) AS share
        FROM placed GROUP BY 1, 2, 3, 4),
    compared AS (
        SELECT run_date, feature, bin, coalesce(share, 0) AS now, coalesce(baseline, 0) AS past,
               greatest(now, 1e-4) AS a, greatest(past, 1e-4) AS b
        FROM (SELECT DISTINCT run_date, feature, unnest(range(-1, 10)) AS bin FROM shares WHERE NOT is_baseline)
        LEFT JOIN shares USING (run_date, feature, bin)
        LEFT JOIN (SELECT feature, bin, share AS baseline FROM shares WHERE is_baseline) USING (feature, bin))
    SELECT run_date, feature, sum((a - b) * ln(a / b)) AS psi, sum(now) FILTER (bin = -1) AS missing_rate,
           sum(past) FILTER (bin = -1) AS baseline_missing_rate
    FROM compared GROUP BY ALL"""

SCORE_DRIFT = f"""
    WITH sides AS (
        SELECT calendar.run_date, previous_run_date, probability, scores.run_date = calendar.run_date AS is_later
        FROM ({run_calendar_sql("score_log")}) calendar
        JOIN score_log scores ON scores.run_date IN (calendar.run_date, previous_run_date)
        WHERE previous_run_date NOTNULL),
    weighed AS (SELECT *, 1 / count(*) OVER (PARTITION BY run_date, is_later) AS share FROM sides),
    gaps AS (
        SELECT *, sum(if(is_later, share, -share)) OVER (PARTITION BY run_date ORDER BY probability) AS gap
        FROM weighed),
    bins AS (
        SELECT run_date, greatest(sum(share) FILTER (is_later), 1e-4) AS a,
               greatest(sum(share) FILTER (NOT is_later), 1e-4) AS b
        FROM weighed GROUP BY run_date, least(9, floor(10 * probability)))
    SELECT run_date, previous_run_date, count(*) FILTER (is_later) AS row_count,
           avg(probability) FILTER (is_later) - avg(probability) FILTER (NOT is_later) AS mean_shift,
           psi, max(abs(gap)) AS ks
    FROM gaps JOIN (SELECT run_date, sum((a - b) * ln(a / b)) AS psi FROM bins GROUP BY ALL) USING (run_date)
    GROUP BY ALL"""

SCORE_BAND_MIGRATION = f"""
    WITH scores AS (FROM ({LOGGED_SCORES}) JOIN ({run_calendar_sql("score_log")}) USING (run_date)),
    moves AS (
        SELECT coalesce(now.run_date, past.next_run_date) AS run_date,
               coalesce(past.score // 100, 0)::INT AS from_band, coalesce(now.score // 100, 0)::INT AS to_band,
               now.score - past.score AS change
        FROM scores now FULL JOIN scores past
            ON now.customer_id = past.customer_id AND now.run_date = past.next_run_date)
    SELECT run_date, from_band, to_band, count(*) AS customers,
           count(*) / sum(count(*)) OVER (PARTITION BY run_date, from_band) AS share, avg(change) AS mean_score_change
    FROM moves WHERE run_date > (SELECT min(run_date) FROM score_log) GROUP BY 1, 2, 3"""

CUSTOMER_SCORE_TREND = f"""
    SELECT customer_id, run_date, score, score - lag(score) OVER history AS score_change,
           (run_date - lag(run_date) OVER history)::INT AS days_since_previous,
           avg(score) OVER (history ROWS 2 PRECEDING) AS mean_last_three,
           length(regexp_extract(string_agg(prediction, '') OVER history, '1*$'))::INT AS positive_streak
    FROM ({LOGGED_SCORES}) WINDOW history AS (PARTITION BY customer_id ORDER BY run_date)"""
