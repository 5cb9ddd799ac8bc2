"""Test Platt scaling and isotonic calibration against their optimality conditions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offerscore.operators import joins
from offerscore.training import isotonic
from offerscore.training.isotonic import apply_isotonic, fit_isotonic
from offerscore.training.platt import apply_platt, fit_platt
from tests.support import (
    collect_by_key,
    logistic,
    random_scores,
    table,
    filter_labelled,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

# Segments as (probability, label) pairs: perfectly separated, single-class, constant-probability and unlabelled.
EDGE_CASE_SEGMENTS = {
    "separated": [(0.0, 0.0), (0.1, 0.0), (0.9, 1.0), (1.0, 1.0)],
    "one class": [(0.2, 1.0), (0.7, 1.0)],
    "constant": [(0.3, 0.0), (0.3, 1.0)],
    "unlabelled": [(0.6, None)],
}
EDGE_CASE_SCORES = [
    {
        "customer_segment": segment,
        "probability": probability,
        "campaign_response": label,
    }
    for segment, pairs in EDGE_CASE_SEGMENTS.items()
    for probability, label in pairs
]
SCORES = [
    row | {"score_id": score_id}
    for score_id, row in enumerate(random_scores(600) + EDGE_CASE_SCORES)
]


def log_odds(probability):
    clipped = np.clip(probability, 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


def test_platt_converges_to_zero_gradient_and_calibrates_per_segment(spark):
    scores_df = table(spark, "score_log", SCORES)
    fits_df = fit_platt(scores_df)
    fits = collect_by_key(fits_df, "customer_segment")
    assert fits.pop("constant")[1:] == (1, 1, None, None) and "unlabelled" not in fits
    for segment, fit in fits.items():
        rows = [
            row for row in filter_labelled(SCORES) if row["customer_segment"] == segment
        ]
        logits, labels = np.array(
            [(log_odds(row["probability"]), row["campaign_response"]) for row in rows]
        ).T
        assert (fit.responders, fit.non_responders) == (
            labels.sum(),
            (1 - labels).sum(),
        )
        targets = np.where(
            labels == 1,
            (fit.responders + 1) / (fit.responders + 2),
            1 / (fit.non_responders + 2),
        )
        residuals = targets - logistic(fit.slope * logits + fit.intercept)
        assert (residuals.mean(), (residuals * logits).mean()) == pytest.approx(
            (0, 0), abs=1e-9
        )

    calibrated = apply_platt(scores_df, fits_df).collect()
    assert len(calibrated) == len(SCORES)
    for row in calibrated:
        fit = fits.get(row.customer_segment)
        expected = (
            logistic(fit.slope * log_odds(row.probability) + fit.intercept)
            if fit
            else row.probability
        )
        assert row.calibrated_probability == pytest.approx(expected)


def reference_isotonic_fit(rows):
    """Return the distinct probabilities and their fitted values, using the max-min formula for isotonic regression."""
    counts = Counter(row["probability"] for row in rows)
    responses = Counter(row["probability"] for row in rows if row["campaign_response"])
    points = sorted(counts)
    cum_counts, cum_responses = (
        np.cumsum([0, *(counter[point] for point in points)])
        for counter in (counts, responses)
    )
    rate_matrices = (
        (cum_responses[i:] - cum_responses[:i, None])
        / (cum_counts[i:] - cum_counts[:i, None])
        for i in range(1, len(cum_counts))
    )
    return points, [rates.min(axis=1).max() for rates in rate_matrices]


@pytest.mark.parametrize(
    ("broadcast_rows", "cells"), [(0, 3), (joins.BROADCAST_ROWS, isotonic.LOOKUP_CELLS)]
)
def test_multilevel_isotonic_fit_matches_reference(
    spark, monkeypatch, broadcast_rows, cells
):
    monkeypatch.setattr(isotonic, "LOOKUP_CELLS", cells)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        row | {"campaign_response": None} if row["probability"] < 0.1 else row
        for row in SCORES
    ]
    scores_df = table(spark, "score_log", rows)
    points, fitted_values = reference_isotonic_fit(filter_labelled(rows))
    calibrated = collect_by_key(
        apply_isotonic(scores_df, fit_isotonic(scores_df, blocks_per_task=5)),
        "score_id",
    )
    assert len(calibrated) == len(rows)
    for row in calibrated.values():
        step_index = max(np.searchsorted(points, row.probability, "right") - 1, 0)
        assert row.calibrated_probability == pytest.approx(fitted_values[step_index])


def test_vectorized_pooling_reduces_block_count_and_preserves_fit():
    probabilities = np.linspace(0, 1, 10_000)
    responders = (np.random.default_rng(0).random(10_000) < probabilities).astype(
        np.int64
    )
    batch = pa.record_batch(
        {
            "from": probabilities,
            "responders": responders,
            "non_responders": 1 - responders,
        }
    )
    assert len(isotonic._pool_vectorized(batch)[0]) < 100
    single_row_batches = (batch.slice(i, 1) for i in range(len(batch)))
    assert list(isotonic._pool_adjacent_violators([batch])) == list(
        isotonic._pool_adjacent_violators(single_row_batches)
    )


def test_isotonic_calibration_without_labels_is_null(spark):
    scores_df = table(spark, "score_log", SCORES[-1:])
    assert [
        row.calibrated_probability
        for row in apply_isotonic(scores_df, fit_isotonic(scores_df)).collect()
    ] == [None]
