"""Tests comparing model explanations that SQL cannot express with row-by-row reference implementations."""

import math
from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from offerscore.explain import permutation, queries
from offerscore.explain.dependence import compute_partial_dependence
from offerscore.explain.reasons import compute_reason_codes
from offerscore.explain.scenarios import find_best_increments, compute_scenario_margins
from offerscore.explain.shapley import compute_global_importance, compute_shapley_values
from offerscore.functions.features import MODEL_INPUTS, build_input_overrides
from offerscore.model import Leaf, Split, iter_nodes
from offerscore.monitoring.score_shift import compute_margin_shifts
from offerscore.operators.features import build_features, derive_features
from offerscore.operators.scoring import score_table
from offerscore.sources.tables import read_table
from tests.support import (
    INPUTS_SCHEMA,
    TWO_TREE_MODEL,
    assert_same_rows,
    collect_by_key,
    logistic,
    predict_margin,
    random_customers,
    find_leaf,
    table,
    filter_labelled,
)

INCOME_SPLIT = Split(5, "log_income", 11.0, Leaf(10, -0.2), Leaf(11, 0.6))
# Covers a feature used twice on one path, a branch that no row reaches, and a single-leaf tree.
EDGE_CASE_TREES = (
    Split(
        1, "age", 50.0, Split(2, "age", 30.0, Leaf(4, 0.3), INCOME_SPLIT), Leaf(3, 0.1)
    ),
    Split(
        1,
        "digital_customer",
        0.5,
        Split(2, "credit_score", 600.0, Leaf(4, 2.0), Leaf(5, -3.0)),
        Leaf(3, 0.05),
    ),
    Leaf(1, 0.25),
)
MODEL = replace(TWO_TREE_MODEL, trees=TWO_TREE_MODEL.trees + EDGE_CASE_TREES)
CUSTOMERS = random_customers(60)


@pytest.fixture(scope="module")
def customers(spark):
    return table(spark, INPUTS_SCHEMA, CUSTOMERS)


def coalition_value(node, covers, row, coalition):
    if isinstance(node, Leaf):
        return node.value
    children = node.left, node.right
    if node.feature in coalition:
        weights = [find_leaf(node, row) in iter_nodes(child) for child in children]
    else:
        weights = [
            covers[child.node_no] if covers[node.node_no] else 1 for child in children
        ]
    return sum(
        weight * coalition_value(child, covers, row, coalition)
        for weight, child in zip(weights, children)
    ) / sum(weights)


def reference_shapley_values(row, covers):
    """Return each feature's mean marginal contribution over all feature orderings."""
    orders = list(permutations(MODEL.features()))
    coalitions = {
        frozenset(order[:size]) for order in orders for size in range(len(order) + 1)
    }
    values = {
        coalition: sum(
            coalition_value(*tree, row, coalition) for tree in zip(MODEL.trees, covers)
        )
        for coalition in coalitions
    }
    contributions = dict.fromkeys(MODEL_INPUTS, 0.0)
    for order in orders:
        for i, name in enumerate(order):
            contributions[name] += (
                values[frozenset(order[: i + 1])] - values[frozenset(order[:i])]
            ) / len(orders)
    return contributions


def test_shapley_values_match_reference_implementation(customers):
    covers = [
        {
            node.node_no: sum(
                find_leaf(root, row) in iter_nodes(node) for row in CUSTOMERS
            )
            for node in iter_nodes(root)
        }
        for root in MODEL.trees
    ]
    expected = [reference_shapley_values(row, covers) for row in CUSTOMERS]
    shapley_df = compute_shapley_values(customers, MODEL)
    for customer_id, row in collect_by_key(shapley_df, "customer_id").items():
        assert {name: row[name] for name in MODEL_INPUTS} == pytest.approx(
            expected[customer_id], abs=1e-12
        )
    for name, summary in collect_by_key(
        compute_global_importance(shapley_df), "feature"
    ).items():
        values = np.array([contributions[name] for contributions in expected])
        assert summary[1:] == pytest.approx(
            (np.abs(values).mean(), values.min(), values.max()), abs=1e-12
        )


def test_production_model_shapley_values_sum_to_margin_minus_mean(
    spark, data_dir, features, model
):
    margins = {
        row.customer_id: predict_margin(model, row.asDict())
        for row in features.collect()
    }
    mean = np.mean(list(margins.values()))
    sums = {
        row.customer_id: sum(row[1:])
        for row in compute_shapley_values(features, model).collect()
    }
    assert sums == pytest.approx(
        {customer_id: margin - mean for customer_id, margin in margins.items()},
        abs=1e-10,
    )
    importance = collect_by_key(
        queries.shapley_contributions(spark, data_dir), "feature"
    )
    assert set(importance) == set(MODEL_INPUTS)
    assert {
        name for name, row in importance.items() if row.mean_abs_contribution
    } <= model.features()


def test_partial_dependence_matches_rescoring_all_rows(customers):
    def compute_mean_margin(name, value):
        return np.mean(
            [predict_margin(MODEL, row | {name: value}) for row in CUSTOMERS]
        )

    curves = collect_by_key(
        compute_partial_dependence(customers, MODEL), "feature", "threshold"
    )
    assert set(curves) == {
        (node.feature, node.threshold)
        for _, node in MODEL.nodes()
        if isinstance(node, Split)
    }
    for (name, threshold), point in curves.items():
        assert point.margin_from == pytest.approx(compute_mean_margin(name, threshold))
        assert point.margin_below == pytest.approx(
            compute_mean_margin(name, math.nextafter(threshold, -math.inf))
        )


def test_permutation_importance_approximates_mean_over_all_row_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(permutation, "BLOCK_ROWS", 100)
    rows = random_customers(300)
    labelled_rows = filter_labelled(rows)

    def log_loss(row):
        probability = logistic(predict_margin(TWO_TREE_MODEL, row))
        return -math.log(probability if row["campaign_response"] else 1 - probability)

    losses_df = permutation.compute_permutation_losses(
        table(spark, INPUTS_SCHEMA, rows), TWO_TREE_MODEL
    )
    for name, actual in collect_by_key(losses_df, "feature").items():
        assert actual.baseline_log_loss == pytest.approx(
            np.mean([log_loss(row) for row in labelled_rows])
        )
        if name in TWO_TREE_MODEL.features():
            deltas = [
                log_loss(row | {name: donor[name]}) - log_loss(row)
                for row in labelled_rows
                for donor in labelled_rows
            ]
            tolerance = 4 * np.std(deltas) / math.sqrt(len(labelled_rows))
            assert actual.log_loss_increase == pytest.approx(
                np.mean(deltas), abs=tolerance
            )
        else:
            assert actual.log_loss_increase == 0
    assert_same_rows(
        permutation.compute_permutation_losses(
            table(spark, INPUTS_SCHEMA, rows[::-1]), TWO_TREE_MODEL
        ),
        losses_df,
    )


def test_permutation_importance_is_null_for_single_class(customers):
    losses_df = permutation.compute_permutation_losses(
        customers.where("campaign_response = 1"), MODEL
    )
    assert [row[1:] for row in losses_df.collect()] == [(None, None)] * len(
        MODEL_INPUTS
    )


def test_scenario_margins_exactly_match_full_recomputation(features, model):
    changes = {
        "annual_income": "annual_income * 3",
        "tenure_months": "-12",
        "campaign_date": "campaign_date + 40",
    }
    actual = dict(
        compute_scenario_margins(
            features,
            model,
            [build_input_overrides(*change) for change in changes.items()],
        ).collect()
    )
    for i, (name, expression) in enumerate(changes.items()):
        rescored_df = score_table(
            derive_features(features.withColumn(name, expr(expression))), model
        )
        expected = dict(
            rescored_df.select("customer_id", "prediction_margin").collect()
        )
        assert {
            customer_id: margins[i] for customer_id, margins in actual.items()
        } == expected


def test_scenarios_accept_any_numeric_attribute_and_prefer_smallest_increment(features):
    increments = [0, 30, 60]
    best = collect_by_key(
        find_best_increments(features, TWO_TREE_MODEL, "credit_score", increments),
        "customer_id",
    )
    for customer_id, credit_score in features.select(
        "customer_id", "credit_score"
    ).collect():
        sufficient_increments = [
            step
            for step in increments
            if credit_score is not None and credit_score + step >= 700
        ]
        assert best[customer_id].best_increment == min(sufficient_increments, default=0)
    with pytest.raises(ValueError, match="not a numeric attribute"):
        find_best_increments(features, TWO_TREE_MODEL, "customer_segment", increments)


def test_margin_shifts_equal_mean_path_contributions_and_sum_to_total_shift(
    spark, data_dir, model
):
    snapshots_df = read_table(spark, data_dir, "raw_snapshots")
    rows = [
        row.asDict()
        for row in build_features(snapshots_df, within=["run_date"]).collect()
    ]
    indexed_df = table(
        spark, INPUTS_SCHEMA, [row | {"customer_id": i} for i, row in enumerate(rows)]
    )
    row_counts = Counter(row["run_date"] for row in rows)
    mean_contributions = Counter()
    for i, _, name, contribution in compute_reason_codes(
        indexed_df, model, len(MODEL_INPUTS)
    ).collect():
        run_date = rows[i]["run_date"]
        mean_contributions[run_date, name] += contribution / row_counts[run_date]

    shifts = {
        (run_date, name): shift
        for run_date, name, shift in compute_margin_shifts(
            snapshots_df, model
        ).collect()
    }
    expected = {
        (run_date, name): mean_contributions[run_date, name]
        for run_date in row_counts
        for name in MODEL_INPUTS
    }
    assert shifts == pytest.approx(expected, abs=1e-9)
    margins = np.array([predict_margin(model, row) for row in rows])
    for run_date in row_counts:
        total_shift = (
            margins[[row["run_date"] == run_date for row in rows]].mean()
            - margins.mean()
        )
        assert sum(
            shift for key, shift in shifts.items() if key[0] == run_date
        ) == pytest.approx(total_shift)
