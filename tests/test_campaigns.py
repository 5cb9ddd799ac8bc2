"""Tests for target lists, swap sets and control groups, using synthetic scores with many ties."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from offerscore.campaigns.control_group import assign_control_group
from offerscore.campaigns.holdout import compute_holdout_uplift
from offerscore.campaigns.returns import (
    estimate_response_delays,
    compute_value_by_cutoff,
)
from offerscore.campaigns.targeting import (
    export_target_lists,
    compute_swap_sets,
    build_target_list,
)
from offerscore.model import TreeModel
from offerscore.operators.scoring import with_outcomes
from tests.support import (
    INPUTS_SCHEMA,
    TWO_TREE_MODEL,
    collect_by_key,
    predict_margin,
    random_customers,
    table,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = (
    "customer_id bigint, customer_segment string, prediction_margin double, "
    "consent struct<email: boolean, phone: boolean>"
)
CONSENTS = [
    {"email": True},
    {"email": True, "phone": True},
    {"email": False, "phone": True},
    {"phone": True},
    None,
]
CUSTOMERS = [
    {
        "customer_id": i,
        "customer_segment": ["mass", "mass", None, "private"][i % 4],
        "prediction_margin": (
            1.0 if i % 3 == 0 else margin * (50 if i % 100 == 1 else 1)
        ),
        "consent": CONSENTS[i % 5],
    }
    for i, margin in enumerate(np.random.default_rng(3).normal(size=2000))
]


@pytest.fixture(scope="module")
def scored(spark):
    return with_outcomes(table(spark, SCHEMA, CUSTOMERS))


@pytest.mark.parametrize(
    ("share", "listed"), [(0, 0), (0.0001, 1), (0.07, 112), (0.25, 400), (1, 1600)]
)
def test_target_list_selects_top_share_of_contactable_customers(scored, share, listed):
    contactable = sorted(
        (-row["prediction_margin"], row["customer_id"])
        for row in CUSTOMERS
        if row["consent"]
    )
    actual = sorted(
        build_target_list(scored, share)
        .select("list_position", "customer_id")
        .collect()
    )
    assert actual == [
        (position, customer_id)
        for position, (_, customer_id) in enumerate(contactable[:listed], 1)
    ]


def test_target_list_rejects_share_above_one(scored):
    with pytest.raises(ValueError, match="between 0 and 1"):
        build_target_list(scored, 10)


def test_export_overwrites_all_lists_for_same_date(scored, tmp_path):
    run_date = date(2026, 10, 6)
    export_target_lists(build_target_list(scored), str(tmp_path), run_date)
    exported_df = export_target_lists(
        build_target_list(scored.where("consent.email")), str(tmp_path), run_date
    )
    assert [folder.name for folder in tmp_path.glob("*/contact_channel=*")] == [
        "contact_channel=email"
    ]
    assert exported_df.count() == 80


def test_swap_sets_break_cutoff_ties_by_customer_id(spark):
    rows = random_customers(200)
    challenger = TreeModel(
        "other", "by hand", "boosted_trees", 0.5, TWO_TREE_MODEL.trees[1:]
    )
    old, new = (
        {
            row["customer_id"]
            for row in sorted(rows, key=lambda row: -predict_margin(model, row))[:20]
        }
        for model in (TWO_TREE_MODEL, challenger)
    )
    swaps_df = compute_swap_sets(
        table(spark, f"{INPUTS_SCHEMA}, customer_segment string", rows),
        TWO_TREE_MODEL,
        challenger,
    )
    expected = {
        "both": old & new,
        "swap_in": new - old,
        "swap_out": old - new,
        "neither": set(range(200)) - old - new,
    }
    assert dict(swaps_df.select("swap_set", "customers").collect()) == {
        name: len(ids) for name, ids in expected.items()
    }


def test_control_group_uniformly_samples_ten_percent_of_each_stratum(scored):
    assignments = assign_control_group(scored).collect()
    assert len(assignments) == sum(row["prediction_margin"] >= 0 for row in CUSTOMERS)
    stratum_sizes = Counter(
        (row.customer_segment, row.score_band) for row in assignments
    )
    control_sizes = Counter(
        (row.customer_segment, row.score_band) for row in assignments if row.in_control
    )
    assert control_sizes == Counter(
        {stratum: (size + 5) // 10 for stratum, size in stratum_sizes.items()}
    )

    control_ids = [row.customer_id for row in assignments if row.in_control]
    assert np.mean(control_ids) / len(CUSTOMERS) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(control_ids))
    )


def test_control_group_depends_on_seed_not_row_order(scored):
    def get_control_ids(df, seed):
        return {
            row.customer_id
            for row in assign_control_group(df, seed=seed).where("in_control").collect()
        }

    assert (
        get_control_ids(scored.orderBy("prediction_margin"), 42)
        == get_control_ids(scored, 42)
        != get_control_ids(scored, 43)
    )


@pytest.fixture(scope="module")
def past_offers(spark):
    """Return responses and scores for four offers on 1 May (two answered within 30 days) and one on 28 June."""
    offers = [
        (1, date(2026, 5, 1), 820),
        (2, date(2026, 5, 1), 810),
        (3, date(2026, 5, 1), 800),
    ]
    offers += [(4, date(2026, 5, 1), 300), (5, date(2026, 6, 28), 850)]
    responses = [
        (1, datetime(2026, 5, 2, 9), "1000"),
        (3, datetime(2026, 5, 11), "900"),
        (4, datetime(2026, 6, 5), "50"),
    ]
    scores = [
        {"customer_id": customer_id, "run_date": day, "score": score}
        for customer_id, day, score in offers
    ]
    events = [
        {
            "response_id": customer_id,
            "customer_id": customer_id,
            "responded_at": ts,
            "deposit_amount": Decimal(amount),
        }
        for customer_id, ts, amount in responses
    ]
    schema = "customer_id bigint, run_date date, score bigint"
    return table(spark, "response_events", events * 2), table(spark, schema, scores)


def test_value_by_cutoff_matches_hand_computed_values(past_offers):
    curve = collect_by_key(
        compute_value_by_cutoff(
            *past_offers, date(2026, 7, 1), Decimal(4), Decimal("0.01")
        ),
        "cutoff",
    )
    assert sorted(curve) == list(range(100, 1000))
    expected = {
        999: (0, 0, 0),
        821: (0, 0, 0),
        820: (1, 1, 6),
        805: (2, 1, 2),
        301: (3, 2, 7),
        100: (4, 2, 3),
    }
    assert {
        cutoff: (curve[cutoff].offers, curve[cutoff].responses, curve[cutoff].net_value)
        for cutoff in expected
    } == expected
    assert [cutoff for cutoff, row in curve.items() if row.is_best] == [800]


def test_response_delays_match_hand_computed_values(past_offers):
    curve = collect_by_key(
        estimate_response_delays(*past_offers, date(2026, 7, 1)),
        "score_band",
        "days_since_offer",
    )
    assert sorted(curve) == [(band, day) for band in (3, 8) for day in range(30)]
    # The 28 June offer is censored after three days. One of the two offers still at risk later gets a response.
    expected = {
        0: (4, 0, 0),
        1: (4, 1, 0.25),
        2: (3, 0, 0.25),
        3: (2, 0, 0.25),
        10: (2, 1, 0.625),
        29: (1, 0, 0.625),
    }
    assert {day: curve[8, day][2:] for day in expected} == expected
    assert {curve[3, day][2:] for day in range(30)} == {(1, 0, 0)}


def test_holdout_uplift_matches_hand_computed_values(spark, past_offers):
    assignments = [
        (1, 8, False),
        (2, 8, False),
        (3, 8, True),
        *((n, 8, True) for n in (4, 5, 6)),
        (7, 9, False),
    ]
    assignments_df = spark.createDataFrame(
        assignments, "customer_id bigint, score_band int, in_control boolean"
    )
    uplift = collect_by_key(
        compute_holdout_uplift(assignments_df, past_offers[0], [date(2026, 5, 1)]),
        "score_band",
    )
    assert uplift[8][2:] == pytest.approx(
        (2, 4, 1, 1, 1 / 4, math.sqrt(1 / 8 + 3 / 64), 500 - 225, 1 / 4)
    )
    assert uplift[9][2:] == (1, 0, 0, 0, None, None, None, 1 / 4)
