"""Independent DuckDB SQL reference implementations of the campaign queries, used in tests."""

from offerscore.operators.sql import (
    CUSTOMER_FEATURES,
    LOGGED_SCORES,
    SCORED_CUSTOMERS,
    scores_sql,
)

CAMPAIGN_TARGET_LIST = f"""
    SELECT customer_id, row_number() OVER (ORDER BY prediction_margin DESC, customer_id) AS list_position,
           if(consent.email, 'email', 'phone') AS contact_channel, probability, score
    FROM ({SCORED_CUSTOMERS}) WHERE consent.email OR consent.phone
    QUALIFY list_position <= ceil(count(*) OVER () / 10)"""

TOP_CUSTOMERS_PER_BRANCH = f"""
    SELECT customer_id, branch_code,
           (row_number() OVER (branch ORDER BY prediction_margin DESC, customer_id))::INT AS lead_rank,
           count(*) OVER branch AS branch_customers, probability, score
    FROM ({SCORED_CUSTOMERS}) WINDOW branch AS (PARTITION BY branch_code) QUALIFY lead_rank <= 20"""

SCORE_PERCENTILE_RANK = f"""
    SELECT customer_id, customer_segment,
           rank() OVER (ORDER BY prediction_margin DESC) AS overall_rank,
           cume_dist() OVER (ORDER BY prediction_margin) AS overall_percentile,
           rank() OVER (PARTITION BY customer_segment ORDER BY prediction_margin DESC) AS segment_rank,
           cume_dist() OVER (PARTITION BY customer_segment ORDER BY prediction_margin) AS segment_percentile
    FROM ({SCORED_CUSTOMERS})"""

MODEL_SWAP_SETS = f"""
    WITH choices AS (
        SELECT *, row_number() OVER (model ORDER BY prediction_margin DESC, customer_id)
                   <= ceil(count(*) OVER model / 10) AS chosen
        FROM ({scores_sql(CUSTOMER_FEATURES, version=None)}) WINDOW model AS (PARTITION BY model_version)),
    both_models AS (
        SELECT customer_id, customer_segment, campaign_response,
               bool_or(chosen AND model_version = '1.0') AS champion,
               bool_or(chosen AND model_version = '2.0') AS challenger
        FROM choices GROUP BY ALL)
    SELECT if(champion, if(challenger, 'both', 'swap_out'), if(challenger, 'swap_in', 'neither')) AS swap_set,
           customer_segment, count(*) AS customers, count(campaign_response) AS labelled,
           count(*) FILTER (campaign_response = 1) AS responders, avg(campaign_response) AS response_rate
    FROM both_models GROUP BY ALL"""

ATTRIBUTED_RESPONSES = f"""
    SELECT events.*, score_id, run_date, score
    FROM (SELECT DISTINCT * FROM response_events) events LEFT JOIN ({LOGGED_SCORES}) scores
        ON scores.customer_id = events.customer_id AND responded_at >= run_date AND responded_at < run_date + 30
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY run_date DESC) = 1"""

RESPONSE_ATTRIBUTION = f"""
    SELECT run_date, (score // 100)::INT AS score_band, lower(trim(response_channel, ' ')) AS response_channel,
           count(*) AS responses, count(DISTINCT customer_id) AS customers,
           coalesce(sum(deposit_amount), 0)::DECIMAL(24, 2) AS deposit_total,
           avg(epoch(responded_at - run_date::TIMESTAMP) / 86400) AS mean_days_to_response
    FROM ({ATTRIBUTED_RESPONSES}) GROUP BY ALL"""

CAMPAIGN_VALUE_CURVE = f"""
    SELECT *, row_number() OVER (ORDER BY net_value DESC, cutoff DESC) = 1 AS is_best
    FROM (SELECT *, (deposits::DECIMAL(30, 2) * 0.01 - offers * 4)::DOUBLE AS net_value FROM (
        SELECT cutoff::INT AS cutoff, (sum(count(DISTINCT score_id)) OVER downwards)::BIGINT AS offers,
               (sum(count(response_id)) OVER downwards)::BIGINT AS responses,
               coalesce(sum(sum(deposit_amount)) OVER downwards, 0) AS deposits
        FROM ({LOGGED_SCORES}) LEFT JOIN ({ATTRIBUTED_RESPONSES}) USING (score_id, run_date, score)
        RIGHT JOIN range(100, 1000) cutoffs(cutoff) ON score = cutoff AND run_date + 30 <= '2026-10-06'
        GROUP BY cutoff WINDOW downwards AS (ORDER BY cutoff DESC)))"""

RESPONSE_DELAY_CURVE = f"""
    WITH offers AS (
        SELECT *, least(lead(run_date) OVER (PARTITION BY customer_id ORDER BY run_date), '2026-10-06') AS closes
        FROM ({LOGGED_SCORES})
        LEFT JOIN (SELECT score_id, min(responded_at)::DATE AS answered FROM ({ATTRIBUTED_RESPONSES}) GROUP BY ALL)
            USING (score_id)),
    days AS (
        SELECT (score // 100)::INT AS score_band, waited AS days_since_offer, count(*) FILTER (is_open) AS open_offers,
               count(*) FILTER (is_open AND answered = run_date + waited) AS responses
        FROM (SELECT *, run_date + waited < least(closes, answered + 1) AS is_open
              FROM (SELECT *, unnest(range(30))::INT AS waited FROM offers WHERE run_date < closes)) GROUP BY ALL)
    SELECT *, 1 - product(1 - responses / greatest(open_offers, 1)) OVER so_far AS answered_share
    FROM days WINDOW so_far AS (PARTITION BY score_band ORDER BY days_since_offer)"""

CAMPAIGN_HOLDOUT_EFFECT = f"""
    WITH covered AS (
        SELECT run.run_date, customer_id, bool_or(scores.run_date = run.run_date) AS is_offered,
               (arg_max(score, (scores.run_date, score_id)) FILTER (scores.run_date < run.run_date) // 100)::INT AS band
        FROM (SELECT DISTINCT run_date FROM score_log) run, ({LOGGED_SCORES}) scores GROUP BY ALL HAVING band NOTNULL),
    outcomes AS (
        SELECT covered.*, count(response_id) > 0 AS responded, coalesce(sum(deposit_amount), 0)::DOUBLE AS paid
        FROM covered LEFT JOIN (SELECT DISTINCT * FROM response_events) events
            ON events.customer_id = covered.customer_id AND responded_at >= run_date AND responded_at < run_date + 30
        GROUP BY ALL),
    bands AS (
        SELECT run_date, band AS score_band, count(*) FILTER (is_offered) AS offered, count(*) - offered AS held_out,
               count(*) FILTER (is_offered AND responded) AS offered_responders,
               count(*) FILTER (responded) - offered_responders AS held_out_responders,
               avg(responded::INT) FILTER (is_offered) AS r, avg(responded::INT) FILTER (NOT is_offered) AS c,
               r - c AS uplift, sqrt(r * (1 - r) / offered + c * (1 - c) / held_out) AS std_error,
               avg(paid) FILTER (is_offered) - avg(paid) FILTER (NOT is_offered) AS deposit_uplift
        FROM outcomes GROUP BY run_date, band)
    SELECT * EXCLUDE (r, c),
           sum(uplift * offered) OVER run / sum(offered) FILTER (uplift NOTNULL) OVER run AS run_uplift
    FROM bands WINDOW run AS (PARTITION BY run_date)"""
