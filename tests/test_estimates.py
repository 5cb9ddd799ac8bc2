"""Tests comparing sketch-based and bootstrap estimates with exact values."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from offerscore.evaluation.auc_bounds import BINS, auc_summaries, compute_auc_bounds
from offerscore.evaluation.bootstrap import bootstrap_intervals, poisson_draws
from offerscore.monitoring.reach import estimate_reach, build_reach_sketches
from offerscore.operators.scoring import with_decisions
from tests.support import (
    assert_same_rows,
    collect_by_key,
    pairwise_auc,
    random_scores,
    table,
    filter_labelled,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

FIRST, SECOND, ONE_CLASS, UNLABELLED = (date(2026, 3, day) for day in (1, 2, 3, 4))
SCORES = [
    *random_scores(3000),
    {"run_date": ONE_CLASS, "probability": 0.4, "campaign_response": 1.0},
    {"run_date": UNLABELLED, "probability": 0.4, "campaign_response": math.nan},
]


def make_scored_df(spark, rows):
    return with_decisions(table(spark, "score_log", rows))


def labels_and_probabilities(*run_dates):
    rows = [row for row in filter_labelled(SCORES) if row["run_date"] in run_dates]
    return np.array([(row["campaign_response"], row["probability"]) for row in rows]).T


def test_auc_bounds_are_tight_and_contain_exact_auc(spark):
    bounds = collect_by_key(
        compute_auc_bounds(auc_summaries(make_scored_df(spark, SCORES))),
        "run_date",
        "scope",
    )
    run_dates_by_key = {
        (SECOND, "run"): [SECOND],
        (SECOND, "to_date"): [FIRST, SECOND],
        (UNLABELLED, "to_date"): [FIRST, SECOND, ONE_CLASS],
    }
    for key, run_dates in run_dates_by_key.items():
        labels, probabilities = labels_and_probabilities(*run_dates)
        near_tie_rate = np.mean(
            np.abs(probabilities[labels == 1][:, None] - probabilities[labels == 0])
            <= 1 / BINS
        )
        assert bounds[key].evaluation_rows == len(labels)
        assert (
            bounds[key].auc_lower
            <= pairwise_auc(labels, probabilities)
            <= bounds[key].auc_upper
        )
        assert bounds[key].auc_upper - bounds[key].auc_lower <= near_tie_rate
    assert bounds[ONE_CLASS, "run"][2:] == (1, None, None, None)
    assert bounds[UNLABELLED, "run"][2:] == (0, None, None, None)


def test_bootstrap_matches_analytic_standard_errors(spark):
    intervals_df = bootstrap_intervals(make_scored_df(spark, SCORES))
    intervals = collect_by_key(intervals_df, "run_date", "metric")
    assert {run_date for run_date, _ in intervals} == {FIRST, SECOND}

    labels, probabilities = labels_and_probabilities(SECOND)
    predictions = probabilities >= 0.5
    indicators = {
        "accuracy": predictions == labels,
        "precision": labels[predictions],
        "recall": predictions[labels == 1],
    }
    expected = {
        name: (values.mean(), values.std() / math.sqrt(len(values)))
        for name, values in indicators.items()
    }
    concordance = (
        np.sign(probabilities[labels == 1][:, None] - probabilities[labels == 0]) + 1
    ) / 2
    placements = concordance.mean(axis=0), concordance.mean(axis=1)
    expected["roc_auc"] = concordance.mean(), math.sqrt(
        sum(values.var() / len(values) for values in placements)
    )
    for name, (estimate, std_error) in expected.items():
        actual = intervals[SECOND, name]
        assert actual.estimate == pytest.approx(
            estimate
        ) and actual.std_error == pytest.approx(std_error, rel=0.2)
        assert actual.ci_lower == pytest.approx(
            estimate - 1.96 * std_error, abs=std_error
        )
        assert actual.ci_upper == pytest.approx(
            estimate + 1.96 * std_error, abs=std_error
        )
    assert_same_rows(
        bootstrap_intervals(make_scored_df(spark, SCORES[::-1]).repartition(3)),
        intervals_df,
    )


@pytest.mark.parametrize("mean", [0, 1, 7, 10**6])
def test_poisson_draws_have_expected_mean_and_variance(mean):
    draws = poisson_draws(
        np.full(200, mean), np.random.default_rng(0).integers(-(2**63), 2**63, 200), 500
    )
    assert (draws.mean(), draws.var()) == pytest.approx((mean, mean), rel=0.03)


def test_reach_approximates_distinct_counts_and_ignores_duplicates(spark):
    customers_by_month = {1: range(0, 6000), 2: range(4000, 9000), 4: range(0, 2)}
    rows = [
        {
            "customer_id": customer_id,
            "campaign_date": datetime(2026, month, 28, 23),
            "customer_segment": " Mass",
        }
        for month, customer_ids in customers_by_month.items()
        for customer_id in customer_ids
    ]
    null_rows = [
        rows[0] | {"customer_segment": None},
        rows[0] | {"customer_id": None},
        rows[0] | {"campaign_date": None},
    ]
    sketches_df = build_reach_sketches(
        table(spark, "customer_records", rows + null_rows)
    )
    reach = collect_by_key(
        estimate_reach(sketches_df), "customer_segment", "month_start"
    )
    assert len(reach) == 4 and reach[None, date(2026, 1, 1)][2:] == (1, 1, 1)
    for month, expected in {
        1: (6000, 6000, 6000),
        2: (5000, 5000, 9000),
        4: (2, 2, 9000),
    }.items():
        assert reach["mass", date(2026, month, 1)][2:] == pytest.approx(
            expected, rel=0.03
        )

    reordered_df = build_reach_sketches(
        table(spark, "customer_records", null_rows + rows[::-1] * 2).repartition(3)
    )
    for variant_df in (reordered_df, reordered_df.union(sketches_df)):
        actual = collect_by_key(
            estimate_reach(variant_df), "customer_segment", "month_start"
        )
        assert {key: row[3:] for key, row in actual.items()} == {
            key: row[3:] for key, row in reach.items()
        }
