"""Tests for value counts, quantile summaries and exact order statistics, checked against a full sort."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.tally import ValueCounts
from offerscore.operators import quantiles
from offerscore.operators.batches import store_chunks, sum_over_chunks
from offerscore.quality.profile import MONITORED_PERCENTILES, estimate_quantiles
from offerscore.sources.scratch import materialize
from tests.support import collect_by_key

NUM_ROWS = 200_000
FLOAT_ARRAYS = st.lists(st.one_of(st.floats(), st.sampled_from([0.0, -0.0, 1.0]))).map(
    np.array
)


@pytest.fixture(scope="module")
def columns():
    """Continuous, heavily tied, sorted, sparse and all-NaN columns, each larger than a summary or chunk."""
    rng = np.random.default_rng(3)
    return {
        "smooth": rng.lognormal(size=NUM_ROWS),
        "tied": np.where(rng.random(NUM_ROWS) < 1 / 3, 0.0, rng.normal(size=NUM_ROWS)),
        "ascending": np.arange(NUM_ROWS, dtype=float),
        "sparse": np.where(
            np.arange(NUM_ROWS) < 7,
            np.arange(NUM_ROWS),
            rng.choice([np.nan, np.inf, -np.inf], NUM_ROWS),
        ),
        "empty": np.full(NUM_ROWS, np.nan),
    }


@pytest.fixture(scope="module")
def stored(spark, columns):
    return materialize(
        spark.createDataFrame(
            pa.table({**columns, "half": np.arange(NUM_ROWS) % 2})
        ).coalesce(3)
    )


def ascending(values):
    return np.sort(values[np.isfinite(values)])


@given(FLOAT_ARRAYS, FLOAT_ARRAYS)
def test_merged_value_counts_match_counts_of_concatenated_input(first, second):
    merged = ValueCounts.merge(ValueCounts.of(part).pack() for part in (first, second))
    expected = ValueCounts.of(np.append(first, second))
    assert (
        merged.values.tolist() == expected.values.tolist()
        and merged.counts.tolist() == expected.counts.tolist()
    )


@given(FLOAT_ARRAYS, st.integers(1, 10))
def test_compression_preserves_row_count_and_bounds_rank_error(values, size):
    summary = ValueCounts.of(values).thinned(size)
    finite = ascending(values)
    assert len(summary.values) <= size and summary.rows == len(finite)
    for value in finite:
        assert (
            0
            <= (finite <= value).sum() - summary.counts[summary.values <= value].sum()
            < len(finite) / size
        )


def test_summaries_stay_within_rank_error_bound(stored, columns, monkeypatch):
    monkeypatch.setattr(quantiles, "TASKS_PER_BLOCK", 2)
    summaries = quantiles.build_quantile_summaries(stored.drop("half"))
    assert sorted(summaries) == [0, 1, 2, 3]
    for summary, values in zip(
        map(summaries.get, range(4)), map(ascending, columns.values())
    ):
        ranks = np.arange(1, len(values) + 1)
        estimates = summary.at_ranks(ranks)
        assert (
            summary.rows == len(values)
            and len(summary.values) <= quantiles.SUMMARY_SIZE
        )
        assert np.isin(estimates, values).all() and (estimates >= values).all()
        assert (
            np.searchsorted(values, estimates)
            < ranks + quantiles.RANK_ERROR * len(values)
        ).all()


@pytest.mark.usefixtures("many_tasks")
def test_percentiles_are_exact(stored, columns):
    probabilities = [0, 0.0001, 0.01, 0.3333, 0.5, 0.5001, 0.99, 1]
    actual = dict(
        quantiles.compute_exact_percentiles(
            stored, list(columns), probabilities
        ).collect()
    )
    assert "empty" not in actual
    for name, percentiles in actual.items():
        assert percentiles == pytest.approx(
            np.quantile(ascending(columns[name]), probabilities).tolist(), rel=1e-12
        )


def test_bins_are_assigned_by_percentile_rank(stored, columns):
    edges = quantiles.compute_quantile_edges(stored, list(columns), 10)
    actual = collect_by_key(
        quantiles.count_in_bins(stored, edges, "half"), "feature", "half", "bin"
    )
    expected = {}
    for name, values in columns.items():
        finite = ascending(values.round(9))
        num_smaller = np.searchsorted(finite, values.round(9))
        bins = np.where(
            np.isfinite(values), 1 + 10 * num_smaller // max(len(finite), 1), 0
        )
        expected |= {
            (name, half, k): n
            for half in (0, 1)
            for k, n in enumerate(np.bincount(bins[half::2]))
            if n
        }
    assert {key: row.rows for key, row in actual.items()} == expected


def test_stored_chunks_contain_every_row(stored):
    chunks = store_chunks(stored, lambda chunk: {"doubled": 2 * chunk["ascending"]})
    assert 3 <= chunks.count() < 10
    totals = sum_over_chunks(
        chunks,
        lambda chunk: np.array([len(chunk["doubled"]), chunk["doubled"].sum()]),
        2,
    )
    assert totals.tolist() == [NUM_ROWS, NUM_ROWS * (NUM_ROWS - 1)]


def test_estimated_model_input_quantiles_are_within_tolerance(stored, columns):
    source_cols = dict(zip(MODEL_INPUTS, list(columns) * 8))
    inputs_df = stored.selectExpr(
        *(f"{source_col} AS {name}" for name, source_col in source_cols.items())
    )
    actual = collect_by_key(estimate_quantiles(inputs_df), "feature", "pct")
    assert len(actual) == len(MODEL_INPUTS) * len(MONITORED_PERCENTILES)
    for (name, percentile), row in actual.items():
        values = ascending(columns[source_cols[name]])
        assert row.present_rows == len(values) and (row.value is None) == (
            len(values) == 0
        )
        if len(values):
            assert (values < row.value).sum() <= (percentile / 100 + 0.001) * len(
                values
            )
            assert (values <= row.value).sum() >= percentile / 100 * len(values)
