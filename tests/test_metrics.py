"""Tests for the evaluation metrics of a scoring run."""

from math import nan

import numpy as np
import pytest

from offerscore.evaluation.margins import evaluate_scorers
from offerscore.functions.metrics import CONFUSION_COUNTS
from offerscore.operators.metrics import (
    METRICS,
    STATUS_COMPLETED,
    STATUS_NO_LABELS,
    STATUS_NO_TARGET,
    evaluate,
)
from offerscore.operators.scoring import with_decisions
from tests.support import (
    collect_by_key,
    logistic,
    pairwise_auc,
    random_scores,
    table,
    filter_labelled,
)

RUNS = {
    "ties": ([0, 0, 1, 1], [0.2, 0.6, 0.6, 0.9]),
    "unknown labels": ([0, 1, None, nan], [0.1, 0.4, 0.9, 0.9]),
    "one class": ([1, 1], [0.7, 0.3]),
    "certain and wrong": ([0, 1], [1.0, 0.0]),
    None: ([None, nan], [0.0, 1.0]),
}
SUPERVISED_METRICS = (
    *CONFUSION_COUNTS,
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "log_loss",
)


def scores(spark, runs):
    rows = [
        {"run": run, "campaign_response": label, "probability": probability}
        for run, (labels, probabilities) in runs.items()
        for label, probability in zip(labels, probabilities)
    ]
    return with_decisions(
        table(spark, "run string, campaign_response double, probability double", rows)
    )


@pytest.fixture(scope="module")
def report(spark):
    return collect_by_key(evaluate(scores(spark, RUNS), ["run"]), "run")


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        ("ties", [1, 1, 0, 2, 0.75, 2 / 3, 1, 0.8, 0.875, 0.438905]),
        ("unknown labels", [1, 0, 1, 0, 0.5, 0, 0, 0, 1, 0.510826]),
        ("one class", [0, 0, 1, 1, 0.5, 1, 0.5, 2 / 3, None, None]),
        ("certain and wrong", [0, 1, 1, 0, 0, 0, 0, 0, 0, 52 * np.log(2)]),
    ],
)
def test_supervised_metrics_match_hand_computed_values(report, run, expected):
    assert [report[run][name] for name in SUPERVISED_METRICS] == pytest.approx(
        expected, abs=1e-6
    )
    assert report[run].evaluation_status == STATUS_COMPLETED


def test_unlabelled_rows_only_affect_distribution_metrics(report):
    row = report["unknown labels"]
    assert (row.row_count, row.evaluation_rows, row.prediction_rate) == (4, 2, 0.5)
    assert (row.score_min, row.score_max, row.score_median) == (
        190,
        909,
        (460 + 909) / 2,
    )


def test_run_without_labels_has_null_supervised_metrics(report):
    assert report[None].evaluation_status == STATUS_NO_LABELS
    assert {
        report[None][name]
        for name in (*SUPERVISED_METRICS, "evaluation_rows", "actual_response_rate")
    } == {None}


def test_skips_metrics_for_missing_columns(spark):
    row = evaluate(scores(spark, RUNS).select("probability")).first()
    assert row.evaluation_status == STATUS_NO_TARGET
    assert (
        row.row_count,
        row.probability_max,
        row.score_mean,
        row.prediction_rate,
    ) == (14, 1, None, None)


def test_target_column_is_configurable(spark):
    renamed_df = scores(spark, {"ties": RUNS["ties"]}).withColumnRenamed(
        "campaign_response", "bought"
    )
    assert evaluate(renamed_df, target="bought").first().roc_auc == 0.875


def test_empty_input_returns_one_row_of_null_metrics(spark):
    row = evaluate(scores(spark, {})).first().asDict()
    assert row == dict.fromkeys(METRICS) | {
        "row_count": 0,
        "evaluation_status": STATUS_NO_LABELS,
    }


def test_rejects_non_binary_labels(spark):
    with pytest.raises(Exception, match="Labels must be 0 or 1, found 2"):
        evaluate(scores(spark, {"bad": ([0, 2], [0.1, 0.2])})).collect()


@pytest.mark.usefixtures("many_tasks")
def test_range_partitioned_auc_matches_pairwise_auc(spark):
    rng = np.random.default_rng(1)
    probabilities = np.where(
        rng.random(3000) < 1 / 3, 0.5, 0.5 + rng.normal(size=3000) * 1e-9
    )
    labels = (rng.random(3000) < 0.4).astype(float)
    runs = {
        "large": (labels[50:], probabilities[50:]),
        None: (labels[:50], probabilities[:50]),
    }
    actual = collect_by_key(evaluate(scores(spark, runs), ["run"]), "run")
    assert {run: actual[run].roc_auc for run in runs} == pytest.approx(
        {run: pairwise_auc(*runs[run]) for run in runs}
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("rows_per_range", [7, 10_000])
def test_evaluate_scorers_is_exact_regardless_of_range_size(spark, rows_per_range):
    rows = filter_labelled(random_scores(500))
    labels, probabilities = np.array(
        [(row["campaign_response"], row["probability"]) for row in rows]
    ).T
    margin_fns = [lambda p: p - 0.5, lambda p: -np.round(p, 1), lambda p: p * 0]

    def score_chunk(chunk):
        return [
            (margin_fn(chunk["probability"]), chunk["campaign_response"])
            for margin_fn in margin_fns
        ]

    actual = collect_by_key(
        evaluate_scorers(table(spark, "score_log", rows), score_chunk, rows_per_range),
        "scorer",
    )
    for scorer_index, margins in enumerate(
        margin_fn(probabilities) for margin_fn in margin_fns
    ):
        log_loss = -np.log(logistic(np.where(labels == 1, margins, -margins))).mean()
        expected = (
            len(rows),
            np.mean((margins >= 0) == labels),
            pairwise_auc(labels, margins),
            log_loss,
        )
        assert actual[scorer_index][1:] == pytest.approx(expected)
