"""Tests for model validation, persistence and scoring."""

from dataclasses import replace
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.scores import ScoreScale, sigmoid
from offerscore.functions.walk import TreeTraversal
from offerscore.model import Leaf, Split, build_trees
from offerscore.operators.batches import batch_to_arrays, select_as_doubles
from offerscore.operators.columns import MissingColumnsError
from offerscore.operators.scoring import score_table, with_decisions
from offerscore.schema import SCORE_OUTPUT_COLS
from offerscore.sources import model_store
from offerscore.sources.model_store import load_model, load_models, save_model
from tests.support import (
    INPUTS_SCHEMA,
    TWO_TREE_MODEL,
    collect_by_key,
    predict_margin,
    physical_plan,
    table,
)


def node(node_no, tree_no=1, **overrides):
    return {
        "tree_no": tree_no,
        "node_no": node_no,
        "feature": None,
        "leaf_value": 0.1,
        **overrides,
    }


def split(node_no, left_no, right_no):
    return node(
        node_no, feature="age", threshold=1.0, left_no=left_no, right_no=right_no
    )


def test_scores_match_hand_computed_values(spark):
    cases = [
        ((750, 0.2, 30), (1.0, 0.731059, 1, 757)),
        ((650, 0.2, 30), (0.0, 0.5, 1, 550)),
        ((700, 0.5, 39), (0.25, 0.562177, 1, 605)),
        ((650, 0.9, 50), (-1.5, 0.182426, 0, 264)),
        ((None, nan, None), (-0.5, 0.377541, 0, 439)),
        ((700 - 1e-13, 0.2, 30), (0.0, 0.5, 1, 550)),
    ]
    input_cols = ("credit_score", "credit_utilization", "age")
    rows = [
        {"customer_id": i, **dict(zip(input_cols, inputs))}
        for i, (inputs, _) in enumerate(cases)
    ]
    scored_by_id = collect_by_key(
        score_table(table(spark, INPUTS_SCHEMA, rows), TWO_TREE_MODEL), "customer_id"
    )
    for i, (_, expected) in enumerate(cases):
        assert [scored_by_id[i][name] for name in SCORE_OUTPUT_COLS] == pytest.approx(
            expected, abs=1e-6
        )


def test_margins_exactly_match_row_by_row_traversal(features, model):
    scored = score_table(features, model).toArrow()
    expected = [predict_margin(model, row) for row in scored.to_pylist()]
    assert scored["prediction_margin"].to_pylist() == expected
    assert (
        TreeTraversal(
            batch_to_arrays(select_as_doubles(features, MODEL_INPUTS).toArrow())
        )
        .margin(model)
        .tolist()
        == expected
    )


def test_traversal_supports_more_than_256_leaves():
    def build_subtree(low, high):
        mid = (low + high) // 2
        return (
            Leaf(low, low)
            if high - low == 1
            else Split(0, "age", mid, build_subtree(low, mid), build_subtree(mid, high))
        )

    ages = np.arange(300.0)
    assert (
        TreeTraversal({"age": ages}).values(build_subtree(0, 300)).tolist()
        == ages.tolist()
    )


def test_unparseable_strings_are_scored_as_missing_and_preserved(spark):
    df = table(spark, INPUTS_SCHEMA, [{"credit_score": 750, "credit_utilization": 0.9}])
    scored_df = score_table(
        df.withColumn("age", explode(lit(["n/a", " 30 ", "1d"]))), TWO_TREE_MODEL
    )
    assert dict(scored_df.select("age", "prediction_margin").collect()) == {
        "n/a": -0.5,
        " 30 ": 0.25,
        "1d": -0.5,
    }


def test_existing_output_columns_are_replaced(spark):
    df = table(spark, INPUTS_SCHEMA, [{}]).withColumn("score", lit("stale"))
    scored_df = score_table(df, TWO_TREE_MODEL)
    assert sorted(scored_df.columns) == sorted({*df.columns, *SCORE_OUTPUT_COLS})
    assert scored_df.first().score == 439


def test_missing_columns_error_includes_inputs_unused_by_trees(spark):
    with pytest.raises(MissingColumnsError, match="age, digital_customer"):
        score_table(
            table(spark, INPUTS_SCHEMA, []).drop("age", "digital_customer"),
            TWO_TREE_MODEL,
        )


def test_scoring_plan_has_no_shuffle_or_python_udf(features, model, capsys):
    plan = physical_plan(score_table(features, model), capsys)
    assert not any(operator in plan for operator in ("Exchange", "Python", "InArrow"))


def test_extreme_margins_do_not_overflow(spark):
    margins_df = table(spark, "margin double", [{"margin": -1e4}, {"margin": 1e4}])
    assert [
        value for (value,) in margins_df.select(sigmoid(col("margin"))).collect()
    ] == [0.0, 1.0]


def test_scale_rounds_half_to_even_and_uses_custom_threshold(spark):
    df = table(
        spark,
        "probability double",
        [{"probability": value} for value in (0.0, 0.125, 0.375, 1.0)],
    )
    decisions_df = with_decisions(df, ScoreScale(0, 4, threshold=0.375)).select(
        "score", "prediction"
    )
    assert [tuple(row) for row in decisions_df.collect()] == [
        (0, 0),
        (0, 0),
        (2, 1),
        (4, 1),
    ]
    with pytest.raises(ValueError, match="low < high"):
        ScoreScale(5, 5)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([split(1, 2, 3), node(2)], "node 3 is absent"),
        ([split(1, 2, 2), node(2)], "two parents"),
        ([split(1, 1, 2), node(2)], "two parents"),
        ([node(1), node(5)], "No root leads"),
        ([node(1), node(1, leaf_value=0.2)], "twice"),
        ([node(1, tree_no=2)], "Tree 1 is incomplete"),
        ([node(1, leaf_value=nan)], "no finite number"),
    ],
)
def test_malformed_trees_are_rejected(rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_trees(rows)


def test_unknown_inputs_and_invalid_base_scores_are_rejected():
    with pytest.raises(ValueError, match="unknown inputs: height"):
        replace(
            TWO_TREE_MODEL, trees=(Split(1, "height", 1.0, Leaf(2, 0.0), Leaf(3, 0.0)),)
        )
    with pytest.raises(ValueError, match="base_score"):
        replace(TWO_TREE_MODEL, base_score=1.0)


def test_saved_models_round_trip_and_cannot_be_overwritten(spark, model, tmp_path):
    for model_to_save in (model, TWO_TREE_MODEL):
        save_model(spark, str(tmp_path), model_to_save)
    assert load_models(spark, str(tmp_path)) == {
        model.version: model,
        TWO_TREE_MODEL.version: TWO_TREE_MODEL,
    }
    with pytest.raises(ValueError, match="already holds"):
        save_model(spark, str(tmp_path), TWO_TREE_MODEL)
    with pytest.raises(ValueError, match="no model version 7"):
        load_model(spark, str(tmp_path), "7")


def test_oversized_models_are_rejected_not_truncated(spark, data_dir, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_MODEL_ROWS", 100)
    with pytest.raises(ValueError, match="over 100 nodes"):
        load_model(spark, data_dir)
