"""Independent DuckDB SQL reference implementations of the explainability queries, used by the tests."""

from offerscore.operators.sql import (
    CURRENT_RECORDS,
    CUSTOMER_FEATURES,
    SCORED_CUSTOMERS,
    features_sql,
    scores_sql,
    tree_traversal_sql,
)
from offerscore.schema import DATE, NUMERIC_COLS

_WITH_OUTAGES = f"""
    SELECT * REPLACE ({", ".join(f"if(source_column = '{name}', NULL, {name}) AS {name}" for name in (DATE, *NUMERIC_COLS))})
    FROM (SELECT *, unnest({[DATE, *NUMERIC_COLS]}) AS source_column FROM ({CURRENT_RECORDS}))"""
_WITH_EXTRA_CONTACTS = f"""
    SELECT * REPLACE (try(marketing_contacts_90d + extra) AS marketing_contacts_90d)
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS extra FROM ({CURRENT_RECORDS}))"""

TREE_NODE_TRAFFIC = f"""{tree_traversal_sql(CUSTOMER_FEATURES)},
    nodes AS (FROM model_splits UNION ALL BY NAME FROM model_leaves)
    SELECT tree_no, node_no, feature, count(row_no) AS customers, count(campaign_response) AS labelled,
           count(*) FILTER (campaign_response = 1) AS responders,
           count(row_no) FILTER (feature NOTNULL AND coalesce(isnan(value), true)) AS missing_routed
    FROM nodes LEFT JOIN visits USING (model_version, tree_no, node_no)
    LEFT JOIN numbered USING (row_no) LEFT JOIN inputs USING (row_no, feature)
    WHERE model_version = '1.0' GROUP BY ALL"""

REASON_CODES = f"""{tree_traversal_sql(CUSTOMER_FEATURES)},
    ends AS (SELECT row_no, tree_no, leaf_value FROM visits JOIN model_leaves USING (model_version, tree_no, node_no)),
    worth AS (
        SELECT tree_no, node_no, favg(leaf_value) AS worth FROM visits JOIN ends USING (row_no, tree_no) GROUP BY ALL),
    steps AS (
        SELECT tree_no, feature, worth AS parent_worth, unnest([left_no, right_no]) AS node_no
        FROM model_splits JOIN worth USING (tree_no, node_no) WHERE model_version = '1.0'),
    credits AS (
        SELECT row_no, feature, fsum(worth - parent_worth) AS contribution
        FROM visits JOIN steps USING (tree_no, node_no) JOIN worth USING (tree_no, node_no)
        GROUP BY ALL HAVING abs(contribution) >= 1e-9)
    SELECT customer_id,
           (row_number() OVER (PARTITION BY row_no ORDER BY abs(contribution) DESC, feature))::INT AS reason_rank,
           feature, contribution
    FROM credits JOIN numbered USING (row_no) QUALIFY reason_rank <= 3"""

INPUT_OUTAGE_IMPACT = f"""
    SELECT source_column, avg(outage.score - base.score) AS mean_score_change,
           avg(abs(outage.score - base.score)) AS mean_abs_score_change,
           count(*) FILTER (outage.prediction = 1 AND base.prediction = 0) AS flipped_to_one,
           count(*) FILTER (outage.prediction = 0 AND base.prediction = 1) AS flipped_to_zero
    FROM ({scores_sql(features_sql(_WITH_OUTAGES))}) outage JOIN ({SCORED_CUSTOMERS}) base USING (customer_id)
    GROUP BY ALL"""

WHAT_IF_RESCORE = f"""
    SELECT customer_id, first(options.probability) OVER (customer ORDER BY extra) AS probability,
           extra AS best_extra_contacts, options.probability AS best_probability, score AS best_score
    FROM ({scores_sql(features_sql(_WITH_EXTRA_CONTACTS))}) options WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (customer ORDER BY prediction_margin DESC, extra) = 1"""

SINGLE_PRECISION_AUDIT = f"""
    SELECT customer_id,
           len(list_filter(list_zip(wide.leaf_nos, narrow.leaf_nos), lambda pair: pair[1] <> pair[2]))::INT
               AS trees_differing,
           wide.score, narrow.score AS score_single, wide.probability, narrow.probability AS probability_single,
           wide.prediction <> narrow.prediction AS prediction_flips
    FROM ({SCORED_CUSTOMERS}) wide JOIN ({scores_sql(CUSTOMER_FEATURES, precision="FLOAT")}) narrow USING (customer_id)
    WHERE wide.leaf_nos <> narrow.leaf_nos"""
