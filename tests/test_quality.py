"""Tests for raw text batches, the duplicate audit and numerically stable correlations."""

from datetime import date

import numpy as np
import pytest

from offerscore.operators import joins
from offerscore.operators.columns import MissingColumnsError
from offerscore.operators.scoring import score_table
from offerscore.quality import duplicates
from offerscore.quality.correlations import correlate_inputs
from offerscore.quality.text_batches import quarantine_bad_lines, score_raw_lines
from offerscore.schema import ATTRIBUTE_COLS
from tests.support import TWO_TREE_MODEL, assert_same_rows, collect_by_key, table

TEXT_SCHEMA = ", ".join(
    [
        "batch_name string",
        "customer_id bigint",
        *(f"{name} string" for name in ATTRIBUTE_COLS),
    ]
)
# The malformed values are synthetic test data.
RAW_ROWS = [
    {
        "batch_name": "north",
        "customer_id": 1,
        "age": " 41\t",
        "campaign_date": "2026-3",
        "campaign_response": "1.0",
    },
    {"batch_name": "north", "customer_id": 2, "age": " ", "campaign_response": ""},
    {
        "batch_name": "north",
        "customer_id": 3,
        "age": "41y",
        "credit_score": "700",
        "campaign_response": "2",
    },
    {"batch_name": "south", "campaign_date": "2026-02-30"},
]


@pytest.fixture(scope="module")
def lines(spark):
    return table(spark, TEXT_SCHEMA, RAW_ROWS)


def test_valid_lines_are_cast_and_invalid_lines_are_quarantined_unchanged(
    spark, lines, tmp_path
):
    quarantine_bad_lines(lines, str(tmp_path))
    accepted_df, quarantined_df, counts_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("accepted", "quarantined", "batch_counts")
    )
    typed_df = accepted_df.select(
        "customer_id", "age", "campaign_date", "campaign_response"
    )
    assert sorted(typed_df.collect()) == [
        (1, 41.0, date(2026, 3, 1), 1.0),
        (2, None, None, None),
    ]
    assert_same_rows(
        quarantined_df.drop("bad_columns"), table(spark, TEXT_SCHEMA, RAW_ROWS[2:])
    )
    assert {row.bad_columns for row in quarantined_df.collect()} == {
        "age,campaign_response",
        "customer_id,campaign_date",
    }
    assert sorted(counts_df.collect()) == [("north", 2, 1), ("south", 0, 1)]


def test_missing_columns_raise_before_any_write(lines, tmp_path):
    with pytest.raises(MissingColumnsError, match="age, employment_type"):
        quarantine_bad_lines(lines.drop("age", "employment_type"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_scoring_preserves_raw_text_columns(lines):
    assert_same_rows(
        score_raw_lines(lines, TWO_TREE_MODEL).select(lines.columns), lines
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_duplicate_audit_scores_only_customers_with_multiple_rows(
    spark, monkeypatch, broadcast_rows
):
    records = [
        (1, 1, 600),
        (1, 2, 800),
        (1, 2, 800),
        (2, 3, 600),
        (None, 4, 600),
        (None, 5, 800),
    ]
    rows = [
        dict(zip(("customer_id", "record_id", "credit_score"), record))
        for record in records
    ]
    scored_ids = []

    def score_table_spy(features, model):
        scored_ids.extend(
            row.customer_id for row in features.select("customer_id").collect()
        )
        return score_table(features, model)

    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(duplicates, "score_table", score_table_spy)
    [result] = duplicates.audit_duplicates(
        table(spark, "customer_records", rows), TWO_TREE_MODEL
    ).collect()
    assert (
        result[:4] == (1, 3, 2, "credit_score") and result.score_min < result.score_max
    )
    assert scored_ids == [1, 1, 1]


def test_correlations_are_stable_with_large_offset_and_null_for_constants(spark):
    x, noise = np.random.default_rng(4).normal(size=(2, 400))
    rows = [
        {"far": 1e9 + a, "near": a + b, "flat": 0.1, "lone": None}
        for a, b in zip(x, noise)
    ]
    rows.append({"far": np.inf, "near": np.nan, "flat": 7.0, "lone": 1.0})
    df = table(spark, "far double, flat double, lone double, near double", rows)
    pairs = collect_by_key(correlate_inputs(df, df.columns), "feature_a", "feature_b")
    assert pairs["far", "near"][2:] == pytest.approx(
        (400, np.corrcoef(x, x + noise)[0, 1])
    )
    assert pairs["flat", "near"][2:] == (400, None)
    assert (pairs["flat", "lone"][2:], pairs["far", "lone"][2:]) == (
        (1, None),
        (0, None),
    )
