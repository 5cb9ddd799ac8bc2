"""Maintenance jobs are idempotent and produce the same result regardless of how the input is batched."""

from datetime import date, datetime
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offerscore.operators import joins
from offerscore.sources.dated_store import DatedStore
from offerscore.upkeep import customer_feed
from offerscore.upkeep.erasure import get_deleted_customers, erase_customers
from offerscore.upkeep.late_labels import merge_late_labels
from tests.support import TWO_TREE_MODEL, collect_by_key, table

EARLIER, SAVED, LATER, LATEST = (datetime(2026, 9, day) for day in (1, 2, 3, 4))
MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)

RECORDS = [
    {"record_id": 10 + n, "customer_id": n, "updated_at": SAVED, "credit_score": 600}
    for n in range(1, 6)
]
# Change events in arrival order: (customer_id, changed_at, is_delete).
EVENTS = [
    (1, EARLIER, False),
    (2, SAVED, False),
    (3, LATEST, True),
    (4, LATER, True),
    (None, LATER, False),
    (3, LATER, False),
    (4, LATEST, False),
    (6, EARLIER, False),
    (7, LATER, True),
]
CHANGES = [
    {
        "change_id": n,
        "customer_id": customer_id,
        "changed_at": changed_at,
        "is_delete": is_delete,
        "credit_score": 800,
    }
    for n, (customer_id, changed_at, is_delete) in enumerate(EVENTS)
]


def list_parquet_files(folder):
    return sorted(Path(folder).glob("*.parquet"))


@pytest.mark.parametrize(
    "batches",
    [[CHANGES, CHANGES], [CHANGES[:4], CHANGES[4:]], [CHANGES[5:], CHANGES[:5] * 2]],
)
def test_merge_result_is_independent_of_batching(spark, tmp_path, batches):
    customers = customer_feed.customer_keyed_table(spark, str(tmp_path))
    customer_feed.load_customers(customers, table(spark, "customer_records", RECORDS))
    for batch in batches:
        customer_feed.merge_changes(customers, table(spark, "customer_feed", batch))
    source_ids = {
        row.customer_id: (row.record_id, row.change_id)
        for row in customers.read().collect()
    }
    assert source_ids == {
        1: (11, None),
        2: (None, 1),
        4: (None, 6),
        5: (15, None),
        6: (None, 7),
    }


def test_rescoring_is_idempotent(spark, tmp_path):
    scores = customer_feed.customer_keyed_table(spark, str(tmp_path))
    feed_df = table(spark, "customer_feed", CHANGES)
    customer_feed.load_scores(
        scores, table(spark, "customer_records", RECORDS), TWO_TREE_MODEL
    )
    customer_feed.rescore_changes(scores, feed_df, TWO_TREE_MODEL)
    first_result = collect_by_key(scores.read(), "customer_id")
    customer_feed.rescore_changes(scores, feed_df, TWO_TREE_MODEL)
    assert collect_by_key(scores.read(), "customer_id") == first_result
    assert [row.action for _, row in sorted(first_result.items())] == [
        "kept",
        "rescored",
        "rescored",
        "kept",
        "inserted",
    ]


def test_late_events_update_labels_and_rewrite_only_changed_partitions(spark, tmp_path):
    store = DatedStore(spark, str(tmp_path))
    log_rows = [(MAY, 1, 0.0), (MAY, 2, nan), (MAY, 3, None), (JUNE, 2, nan)]
    columns = ("run_date", "customer_id", "campaign_response")
    store.write_dates(
        table(
            spark,
            "score_log",
            [dict(zip(columns, row), probability=0.25) for row in log_rows],
        )
    )

    def merge_responses(*customer_ids):
        events = [
            {
                "response_id": n,
                "customer_id": n,
                "responded_at": datetime(2026, 5, 30, 23),
            }
            for n in customer_ids
        ]
        rewritten_dates = merge_late_labels(
            store, table(spark, "response_events", events), as_of=date(2026, 6, 15)
        )
        rows = (
            store.read_all()
            .where("probability = 0.25")
            .orderBy("run_date", "customer_id")
            .collect()
        )
        return rewritten_dates, [
            (row.campaign_response, row.label_source) for row in rows
        ]

    labels = [(0, "logged"), (1, "response"), (0, "silence"), (None, "pending")]
    assert merge_responses(1, 2) == ([MAY, JUNE], labels)
    assert merge_responses(1, 2, 2) == ([], labels)
    assert merge_responses(1, 2, 3) == (
        [MAY],
        [*labels[:2], (1, "response"), labels[3]],
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_erasure_rewrites_only_partitions_with_deleted_customers(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    store = DatedStore(spark, str(tmp_path))
    rows = [{"run_date": MAY, "customer_id": 3}] * 40 + [
        {"run_date": JUNE, "customer_id": n} for n in (4, None)
    ]
    store.write_dates(table(spark, "run_date date, customer_id bigint", rows))
    june_files = list_parquet_files(store.path(JUNE))
    deleted_df = get_deleted_customers(table(spark, "customer_feed", CHANGES))

    assert sorted(erase_customers(store, deleted_df).collect()) == [
        (MAY, 40, 40, 0, 1),
        (JUNE, 2, 0, 2, 0),
    ]
    assert erase_customers(store, deleted_df).where("rows_erased > 0").isEmpty()
    assert list_parquet_files(store.path(JUNE)) == june_files
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(store.root).count() == 2
    )


def test_erasure_preserves_schema_of_each_partition(spark, tmp_path):
    store = DatedStore(spark, str(tmp_path))
    store.write(
        spark.range(5).selectExpr("id AS ` Customer_ID `", "id AS credit_score"), MAY
    )
    store.write(
        spark.range(9).selectExpr(
            "string(id) AS customer_id", "id / 2 AS credit_score"
        ),
        JUNE,
    )
    original_schemas = [store.read(run_date).schema for run_date in (MAY, JUNE)]
    report_df = erase_customers(
        store, get_deleted_customers(table(spark, "customer_feed", CHANGES))
    )
    assert sorted(report_df.collect()) == [(MAY, 5, 1, 4, 1), (JUNE, 9, 2, 7, 2)]
    assert [store.read(run_date).schema for run_date in (MAY, JUNE)] == original_schemas


def test_rerun_after_interrupted_erasure_removes_customers_from_all_files(
    spark, tmp_path, monkeypatch
):
    store = DatedStore(spark, str(tmp_path))
    store.write(spark.range(5).toDF("customer_id"), MAY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DatedStore, "_overwrite_dates", lambda *_: 1 / 0)
        erase_customers(store, spark.range(1).toDF("customer_id"))
    assert store.leftovers()
    erase_customers(store, spark.range(2).toDF("customer_id"))
    remaining_ids = [
        row["customer_id"]
        for file in tmp_path.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    assert sorted(remaining_ids) == [2, 3, 4] and not store.leftovers()


def test_maintenance_is_noop_on_empty_store(spark, tmp_path):
    store = DatedStore(
        spark, str(tmp_path / "absent"), table(spark, "score_log", []).schema
    )
    assert (
        merge_late_labels(store, table(spark, "response_events", []), as_of=JUNE) == []
    )
    assert erase_customers(
        store, get_deleted_customers(table(spark, "customer_feed", CHANGES))
    ).isEmpty()
