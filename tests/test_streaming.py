"""Streaming results are unaffected by out-of-order rows, duplicates and crash recovery."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from offerscore.operators.columns import MissingColumnsError
from offerscore.session import default_settings
from offerscore.sources.keyed_table import KeyedTable
from offerscore.sources.tables import read_table
from offerscore.streaming import sql
from offerscore.streaming.alerts import alert_table, raise_risk_alerts
from offerscore.streaming.feedback import match_responses, publish_running_metrics
from offerscore.streaming.ingest import ingest_records, summarize_loads
from offerscore.streaming.runner import (
    STATE_SETTINGS,
    read_folder,
    replay_table,
    run_until_caught_up,
)
from offerscore.streaming.scores import (
    log_scores,
    maintain_current_scores,
    monitor_scores,
    window_table,
)
from offerscore.upkeep.customer_feed import customer_keyed_table
from tests.support import assert_same_rows, table


class UnreliableDelivery:
    """Delivers tables in two random, possibly overlapping batches and simulates a crash after the first."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.overlaps = {}

    def stream(self, table_name, delivered_twice=0.2):
        self.overlaps[table_name] = delivered_twice
        (self.folder / table_name).mkdir()
        return read_folder(self.spark, str(self.folder / table_name), table_name)

    def run(self, job):
        checkpoint = self.folder / "checkpoint"
        self._deliver("first")
        run_until_caught_up(self.spark, job, str(checkpoint))
        # Delete the commit log to simulate a crash between writing the output and committing the batch.
        for commit_file in Path(checkpoint, "commits").iterdir():
            commit_file.unlink()
        self._deliver("second")
        run_until_caught_up(self.spark, job, str(checkpoint))

    def _deliver(self, batch_name):
        for table_name, overlap in self.overlaps.items():
            rows = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
            random_values = np.random.default_rng(0).random(len(rows))
            mask = (
                random_values < 0.6
                if batch_name == "first"
                else random_values >= 0.6 - overlap
            )
            pq.write_table(
                rows.filter(mask), self.folder / table_name / f"{batch_name}.parquet"
            )


@pytest.fixture
def delivery(spark, data_dir, tmp_path):
    return UnreliableDelivery(spark, data_dir, tmp_path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def assert_matches_sql(actual_df, duck, query):
    expected = duck.sql(query).to_arrow_table()
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_ingest_writes_each_record_exactly_once_and_unchanged(
    spark, data_dir, duck, delivery, output
):
    delivery.run(ingest_records(delivery.stream("customer_records"), output))
    ingested_df = spark.read.parquet(output)
    assert_matches_sql(summarize_loads(ingested_df), duck, sql.STREAM_RAW_INGEST)
    source_df = read_table(spark, data_dir, "customer_records").where(
        "customer_id IS NOT NULL"
    )
    assert_same_rows(
        ingested_df.drop("load_date"), source_df.dropDuplicates(["record_id"])
    )


def test_ingest_validates_required_columns_before_starting(delivery, output):
    with pytest.raises(MissingColumnsError, match="loaded_at, age"):
        ingest_records(
            delivery.stream("customer_records").drop("age", "loaded_at"), output
        )


def test_score_log(spark, duck, model, delivery, output):
    delivery.run(log_scores(delivery.stream("customer_feed"), model, output))
    assert_matches_sql(spark.read.parquet(output), duck, sql.STREAM_SCORE_CHANGES)


def test_current_scores(spark, duck, model, delivery, output):
    scores = customer_keyed_table(spark, output)
    delivery.run(
        maintain_current_scores(delivery.stream("customer_feed"), model, scores)
    )
    assert_matches_sql(scores.read(), duck, sql.STREAM_CURRENT_SCORES)


def test_score_monitor(spark, duck, model, delivery, output):
    windows = window_table(spark, output)
    delivery.run(monitor_scores(delivery.stream("customer_feed"), model, windows))
    assert_matches_sql(windows.read(), duck, sql.STREAM_SCORE_MONITOR)


def test_risk_alerts(spark, duck, delivery, output):
    alerts = alert_table(spark, f"{output}/alerts")
    delivery.run(
        raise_risk_alerts(delivery.stream("customer_feed"), alerts, f"{output}/history")
    )
    assert_matches_sql(alerts.read(), duck, sql.STREAM_RISK_ALERTS)


def test_alert_batch_reads_only_affected_history_buckets(spark, tmp_path):
    alerts = alert_table(spark, f"{tmp_path}/alerts")

    def process_change(change_id, customer_id, credit_score):
        change = {
            "change_id": change_id,
            "customer_id": customer_id,
            "credit_score": credit_score,
            "is_delete": False,
        }
        change_df = table(
            spark,
            "customer_feed",
            [change | {"changed_at": datetime(2026, 10, change_id)}],
        )
        change_df.write.mode("append").parquet(f"{tmp_path}/feed")
        job = raise_risk_alerts(
            read_folder(spark, f"{tmp_path}/feed", "customer_feed"),
            alerts,
            f"{tmp_path}/history",
        )
        run_until_caught_up(spark, job, f"{tmp_path}/checkpoint")

    process_change(1, customer_id=1, credit_score=700)
    # Corrupt the history files so that any later read of this customer's bucket fails.
    for file in (tmp_path / "history").rglob("*.parquet"):
        file.write_text("unreadable")
    process_change(2, customer_id=2, credit_score=700)
    process_change(3, customer_id=2, credit_score=500)
    assert alerts.read().select("change_id", "previous_change_id").collect() == [(3, 2)]


def test_response_join(spark, duck, delivery, output):
    streams = delivery.stream("score_log", delivered_twice=0), delivery.stream(
        "response_events"
    )
    delivery.run(match_responses(*streams, output))
    assert_matches_sql(spark.read.parquet(output), duck, sql.STREAM_RESPONSE_JOIN)


def test_response_join_distributes_undeclared_hot_key_across_partitions(
    spark, delivery, output
):
    job = match_responses(
        delivery.stream("score_log"), delivery.stream("response_events"), output
    )
    skewed_events = [
        {
            "response_id": n,
            "customer_id": 5,
            "responded_at": datetime(2026, 1 + n % 3, 9),
        }
        for n in range(600)
    ]
    table(spark, "response_events", skewed_events).write.mode("append").parquet(
        str(delivery.folder / "response_events")
    )
    run_until_caught_up(spark, job, f"{output}-checkpoint")
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(f"{output}-checkpoint")
    )
    with default_settings(spark, STATE_SETTINGS):
        partition_sizes = [
            size for _, size in state_df.groupBy("partition_id").count().collect()
        ]
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 300


def test_running_metrics(spark, duck, delivery, output):
    metrics = KeyedTable(spark, output, ["acquisition_channel"], ["batch_id"])
    delivery.run(
        publish_running_metrics(
            delivery.stream("score_log", delivered_twice=0), metrics
        )
    )
    assert_matches_sql(metrics.read(), duck, sql.STREAM_RUNNING_METRICS)


def test_replay_runs_multiple_batches_and_restores_session_config(
    spark, data_dir, output
):
    batch_sizes = []
    replay_df = replay_table(spark, data_dir, "score_log", "run_date")
    run_until_caught_up(
        spark,
        replay_df.writeStream.foreachBatch(
            lambda df, _: batch_sizes.append(df.count())
        ),
        output,
    )
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == read_table(spark, data_dir, "score_log").count()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
