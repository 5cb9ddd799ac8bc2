"""Tests for the operators that spread hot keys and skewed groups across tasks, checked against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from offerscore.operators import joins
from offerscore.operators.ordered import (
    with_rank_totals,
    partition_by_range_id,
    with_running_totals,
    with_row_numbers,
    with_previous_row,
)
from offerscore.operators.records import deduplicate_with_counts
from tests.support import assert_same_rows, collect_by_key, physical_plan, table

pytestmark = pytest.mark.usefixtures("many_tasks")

NUM_ROWS = 1500


@pytest.fixture(scope="module")
def frame():
    """Skewed data: half of the rows share a group key, a third share a value, and some group keys are null."""
    rng = np.random.default_rng(2)
    groups = rng.choice(["hot", "hot", "hot", None, "warm", "rare"], NUM_ROWS)
    return pd.DataFrame(
        {
            "id": np.arange(NUM_ROWS),
            "part": [
                f"rare {i % 90}" if group == "rare" else group
                for i, group in enumerate(groups)
            ],
            "value": np.where(
                rng.random(NUM_ROWS) < 1 / 3, 50, rng.integers(0, 100, NUM_ROWS)
            ),
            "amount": rng.integers(0, 5, NUM_ROWS),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return table(
        spark,
        "id bigint, part string, value bigint, amount bigint",
        frame.to_dict("records"),
    )


def sort_and_group(frame):
    return frame.sort_values(["value", "id"]).groupby("part", dropna=False)


def to_pandas_by_id(df):
    return df.toPandas().set_index("id").sort_index()


def test_range_partitioning_balances_skewed_keys(rows):
    sizes = (
        partition_by_range_id(rows, ["part", "value", "id"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert len(sizes) == 8 and max(size for _, size in sizes) < NUM_ROWS / 5


def test_running_totals(rows, frame):
    actual = to_pandas_by_id(
        with_running_totals(rows, ["amount"], ["value", "id"], ["part"])
    )
    assert (
        actual.amount_running.tolist()
        == sort_and_group(frame).amount.cumsum().sort_index().tolist()
    )
    assert (
        actual.amount_total.tolist()
        == sort_and_group(frame).amount.transform("sum").sort_index().tolist()
    )


def test_row_numbers_without_groups(rows, frame):
    actual = to_pandas_by_id(with_row_numbers(rows, [desc("value"), "id"]))
    assert (
        actual.position.tolist()
        == frame.value.rank(method="first", ascending=False).tolist()
    )
    assert set(actual.group_rows) == {NUM_ROWS}


def test_rank_totals_with_ties_across_range_partitions(rows, frame):
    actual = to_pandas_by_id(
        with_rank_totals(rows, ["amount"], "value", "id", ["part"])
    )
    for _, group in frame.groupby("part", dropna=False):
        values = group.value.to_numpy()
        amounts = group.amount.to_numpy()
        assert (
            actual.amount_below[group.id].tolist()
            == ((values < values[:, None]) @ amounts).tolist()
        )
        assert (
            actual.amount_tied[group.id].tolist()
            == ((values == values[:, None]) @ amounts).tolist()
        )
        assert set(actual.amount_total[group.id]) == {amounts.sum()}


def test_previous_row_across_range_partitions(rows, frame):
    lagged_df = with_previous_row(rows, ["id"], ["value", "id"], ["part"]).selectExpr(
        "id", "nvl(previous.id, -1) AS before"
    )
    assert (
        to_pandas_by_id(lagged_df).before.tolist()
        == sort_and_group(frame).id.shift(fill_value=-1).sort_index().tolist()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_broadcast_join(spark, rows, how, capsys):
    lookup_df = table(
        spark,
        "part string, note int",
        [{"part": "hot", "note": 1}, {"note": 2}, {"part": "absent"}],
    )
    broadcast_df, salted_df = (
        joins.lookup_join(
            rows, lookup_df, ["part"], lookup_rows=size, spread_by=["id"], how=how
        )
        for size in (3, joins.BROADCAST_ROWS + 1)
    )
    assert "_salt" in physical_plan(salted_df, capsys) and "_salt" not in physical_plan(
        broadcast_df, capsys
    )
    assert (
        broadcast_df.where("part IS NULL AND note = 2").count()
        == rows.where("part IS NULL").count()
    )
    assert_same_rows(salted_df, broadcast_df)


def test_deduplication_keeps_rows_intact_and_counts_source_rows(rows, frame):
    deduped = collect_by_key(deduplicate_with_counts(rows, ["part"]), "part")
    assert {
        part: row.source_rows for part, row in deduped.items()
    } == frame.part.value_counts(dropna=False).to_dict()
    for row in deduped.values():
        assert [row.id, row.part, row.value, row.amount] == frame.loc[row.id].tolist()
