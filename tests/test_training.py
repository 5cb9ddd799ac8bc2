"""Validate fitted models against NumPy reference implementations or on holdout data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from offerscore.functions.features import MODEL_INPUTS
from offerscore.model import get_leaves, iter_leaf_paths
from offerscore.operators.metrics import labelled
from offerscore.sources.model_store import load_model
from offerscore.training import clusters
from offerscore.training.boosting import BoostingParams, fit_boosted_trees
from offerscore.training.clusters import BEHAVIOUR, cluster_customers, describe_clusters
from offerscore.training.logistic import baseline_coefficients
from offerscore.training.refit import refit_leaves
from offerscore.training.scaling import Scaling, fit_scaling, standardize_columns
from offerscore.training.scorecard import fit_scorecard
from offerscore.training.selection import cross_validate, rank_settings, retrain
from tests.support import (
    INPUTS_SCHEMA,
    TWO_TREE_MODEL,
    collect_by_key,
    logistic,
    predict_margin,
    pairwise_auc,
    random_customers,
    find_leaf,
    table,
    filter_labelled,
)

TEST_FROM = date(2026, 9, 1)
CUSTOMERS = [
    row
    | {
        "campaign_date": (
            date(2026, int(row["campaign_month"]), 1)
            if row["customer_id"] % 97
            else None
        )
    }
    for row in random_customers(4000)
]
DATED_CUSTOMERS = [row for row in filter_labelled(CUSTOMERS) if row["campaign_date"]]
HOLDOUT_CUSTOMERS = [
    row for row in DATED_CUSTOMERS if row["campaign_date"] >= TEST_FROM
]


def customers(spark, rows=CUSTOMERS):
    return table(spark, f"{INPUTS_SCHEMA}, campaign_date date", rows)


def column(rows, name):
    return np.array([row.get(name) for row in rows], float)


def compute_model_auc(model, rows):
    return pairwise_auc(
        column(rows, "campaign_response"), [predict_margin(model, row) for row in rows]
    )


def standardize(values):
    finite = values[np.isfinite(values)]
    if len(finite) == 0 or finite.std() == 0:
        return np.zeros(len(values))
    return np.where(np.isfinite(values), (values - finite.mean()) / finite.std(), 0)


def test_retrain_improves_holdout_auc_without_label_leakage(spark, tmp_path):
    params = BoostingParams("new", trees=30)
    scores = collect_by_key(
        retrain(customers(spark), TWO_TREE_MODEL, params, TEST_FROM, f"{tmp_path}/a"),
        "customer_id",
    )
    model = load_model(spark, f"{tmp_path}/a", "new")
    assert (
        len(model.trees) == 30
        and max(len(path) for root in model.trees for _, path in iter_leaf_paths(root))
        == 3
    )
    assert [
        scores[row["customer_id"]].probability for row in CUSTOMERS
    ] == pytest.approx([logistic(predict_margin(model, row)) for row in CUSTOMERS])
    assert {key for key, row in scores.items() if row.data_role == "test"} == {
        row["customer_id"] for row in HOLDOUT_CUSTOMERS
    }
    auc_by_version = dict(
        spark.read.parquet(f"{tmp_path}/a/test_metrics")
        .select("model_version", "roc_auc")
        .collect()
    )
    assert auc_by_version == pytest.approx(
        {
            "new": compute_model_auc(model, HOLDOUT_CUSTOMERS),
            "two": compute_model_auc(TWO_TREE_MODEL, HOLDOUT_CUSTOMERS),
        }
    )
    assert auc_by_version["new"] > auc_by_version["two"]

    holdout_ids = {row["customer_id"] for row in HOLDOUT_CUSTOMERS}
    relabelled = [
        row | {"campaign_response": 1.0} if row["customer_id"] in holdout_ids else row
        for row in CUSTOMERS
    ]
    retrain(
        customers(spark, relabelled[::-1]).repartition(3),
        TWO_TREE_MODEL,
        params,
        TEST_FROM,
        f"{tmp_path}/b",
    )
    assert load_model(spark, f"{tmp_path}/b", "new") == model


def test_cross_validation_evaluates_each_fold_with_model_trained_on_other_folds(spark):
    results_df = cross_validate(customers(spark), depths=(1, 2), sizes=(5, 10))
    fold_metrics = collect_by_key(results_df, "max_depth", "trees", "fold")
    validation_rows, train_rows = (
        [row for row in DATED_CUSTOMERS if (row["campaign_month"] % 3 == 1) == in_fold]
        for in_fold in (True, False)
    )
    [reference_model] = fit_boosted_trees(
        labelled(customers(spark, train_rows)).selectExpr("*", "0 AS fold"),
        [BoostingParams("x", 10, 2)],
    )
    assert fold_metrics[2, 10, 1].fold_rows == len(validation_rows)
    assert fold_metrics[2, 10, 1].roc_auc == pytest.approx(
        compute_model_auc(reference_model, validation_rows), abs=1e-12
    )

    ranked_params = rank_settings(results_df).collect()
    assert len(ranked_params) == 4 and {
        row.evaluation_rows for row in ranked_params
    } == {len(DATED_CUSTOMERS)}
    assert [row for row in ranked_params if row.is_best] == [
        max(ranked_params, key=lambda row: row.mean_auc)
    ]


def test_held_out_fold_does_not_leak_into_model(spark):
    labelled_df = labelled(customers(spark)).selectExpr(
        "*", "int(campaign_month % 3) AS fold"
    )
    fold_models = fit_boosted_trees(
        labelled_df, [BoostingParams("x", 5, 2, held_out_fold=fold) for fold in (0, 1)]
    )
    assert fold_models[1:] == fit_boosted_trees(
        labelled_df.where("fold != 1"), [BoostingParams("x", 5, 2)]
    )


@pytest.mark.parametrize(
    "fit",
    [
        baseline_coefficients,
        cross_validate,
        lambda df: fit_boosted_trees(
            labelled(df).selectExpr("*", "0 AS fold"), [BoostingParams("new")]
        ),
    ],
)
def test_fit_requires_both_classes(spark, fit):
    with pytest.raises(ValueError, match="both responders and non-responders"):
        fit(customers(spark, CUSTOMERS[:50]).where("campaign_response = 1"))


@pytest.mark.parametrize("learning_rate", [0.05, 1.0])
def test_refit_equals_one_newton_step_per_tree(features, model, learning_rate):
    model = replace(model, trees=model.trees[:12])
    rows = filter_labelled(row.asDict() for row in features.collect())
    refitted_model, report_df = refit_leaves(
        features, model, "refreshed", learning_rate
    )
    leaf_stats = collect_by_key(report_df, "tree_no", "node_no")
    margins = np.full(len(rows), model.base_margin)
    for tree_no, root in enumerate(model.trees, 1):
        probabilities = logistic(margins)
        leaf_ids = np.array([find_leaf(root, row).node_no for row in rows])
        residuals = column(rows, "campaign_response") - probabilities
        hessians = probabilities * (1 - probabilities)
        for leaf in get_leaves(root):
            in_leaf = leaf_ids == leaf.node_no
            value = (
                learning_rate * residuals[in_leaf].sum() / (hessians[in_leaf].sum() + 1)
            )
            assert leaf_stats[tree_no, leaf.node_no][2:] == pytest.approx(
                (in_leaf.sum(), leaf.value, value), abs=1e-12
            )
            margins[in_leaf] += value
    assert [predict_margin(refitted_model, row) for row in rows] == pytest.approx(
        margins
    )


def test_logistic_baseline_converges_to_zero_gradient(spark):
    terms = collect_by_key(baseline_coefficients(customers(spark)), "feature")
    rows = filter_labelled(CUSTOMERS)
    design_matrix = np.array([standardize(column(rows, name)) for name in MODEL_INPUTS])
    coefficients = np.array([terms[name].coefficient for name in MODEL_INPUTS])
    residuals = logistic(
        terms["intercept"].coefficient + coefficients @ design_matrix
    ) - column(rows, "campaign_response")
    assert residuals.mean() == pytest.approx(0, abs=1e-7)
    assert design_matrix @ residuals / len(rows) + 0.01 * coefficients == pytest.approx(
        0, abs=1e-7
    )
    assert terms["digital_customer"][1:] == (1, 0, 0) and terms["monthly_spend"][
        1:
    ] == (None, None, 0)


@pytest.mark.parametrize("constant", [0.23, 0.45, 0.9])
def test_constant_column_with_nulls_is_scaled_to_zero(spark, constant):
    names = [f"input_{modulus}" for modulus in range(3, 23)]
    columns = (
        f"if(hash(id) % {modulus} = 0, NULL, {constant}D) AS {name}"
        for modulus, name in enumerate(names, 3)
    )
    df = spark.range(7000, numPartitions=7).selectExpr(*columns)
    scalings = fit_scaling(df, names)
    assert set(scalings.values()) == {Scaling(constant, 0.0)}
    assert df.select(standardize_columns(scalings)).distinct().collect() == [
        (0.0,) * len(names)
    ]


def test_scorecard_matches_points_table_and_ranks_holdout_customers(spark):
    scorecard = fit_scorecard(
        labelled(customers(spark)).where(f"campaign_date < DATE'{TEST_FROM}'")
    )
    rules = scorecard.points_table(spark).collect()

    def matches_rule(rule, row):
        value = row.get(rule.feature)
        if value is None or not np.isfinite(value):
            return rule.kind != "range"
        meets_lower_bound = rule.value_from is None or value >= rule.value_from
        return (
            rule.kind == "range"
            and meets_lower_bound
            and (rule.value_below is None or value < rule.value_below)
        )

    predictions = collect_by_key(
        scorecard.apply(customers(spark, HOLDOUT_CUSTOMERS)), "customer_id"
    )
    scores = [
        predictions[row["customer_id"]].scorecard_score for row in HOLDOUT_CUSTOMERS
    ]
    assert scores == [
        np.clip(sum(rule.points for rule in rules if matches_rule(rule, row)), 100, 999)
        for row in HOLDOUT_CUSTOMERS
    ]
    assert pairwise_auc(
        column(HOLDOUT_CUSTOMERS, "campaign_response"), scores
    ) > compute_model_auc(TWO_TREE_MODEL, HOLDOUT_CUSTOMERS)
    mean_probability = np.mean(
        [row.scorecard_probability for row in predictions.values()]
    )
    assert mean_probability == pytest.approx(
        column(HOLDOUT_CUSTOMERS, "campaign_response").mean(), abs=0.04
    )


def test_clustering_recovers_well_separated_imbalanced_clusters(spark):
    rng = np.random.default_rng(5)
    true_labels = rng.choice(8, 1500, p=[0.5, 0.2, 0.1, 0.1, 0.04, 0.03, 0.02, 0.01])
    points = (
        10 * rng.normal(size=(8, len(BEHAVIOUR)))[true_labels]
        + rng.normal(size=(1500, len(BEHAVIOUR))) / 4
    )
    rows = [
        {"customer_id": customer_id, **dict(zip(BEHAVIOUR, point))}
        for customer_id, point in enumerate(points)
    ]
    assignments_df = cluster_customers(customers(spark, rows))
    assignments_pdf = assignments_df.toPandas().sort_values("customer_id")
    assert len(set(zip(true_labels, assignments_pdf.cluster))) == 8 and set(
        assignments_pdf.cluster
    ) == set(range(1, 9))

    scaled = np.column_stack(
        [standardize(feature_values) for feature_values in points.T]
    )
    centroids = np.array(
        [scaled[true_labels == label].mean(axis=0) for label in range(8)]
    )
    assert assignments_pdf.distance.tolist() == pytest.approx(
        np.linalg.norm(scaled - centroids[true_labels], axis=1)
    )
    assert sorted(
        row.customers for row in describe_clusters(assignments_df).collect()
    ) == sorted(np.bincount(true_labels))


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        cluster_customers(customers(spark), clusters=3)


@pytest.mark.parametrize("distinct", [0, 3, 8])
def test_few_distinct_points_each_get_a_cluster(spark, distinct):
    incomes = [1000.0, *(step / 10 for step in range(7))][:distinct] * 3
    rows = [
        {"customer_id": n, "log_income": income, "log_web_visits": np.nan}
        for n, income in enumerate(incomes)
    ]
    assignments = cluster_customers(customers(spark, rows)).collect()
    assert len({row.cluster for row in assignments}) == distinct
    assert [row.distance for row in assignments] == pytest.approx(
        [0] * len(rows), abs=1e-12
    )
