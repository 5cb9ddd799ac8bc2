"""Run the streaming jobs on tables replayed from a data directory and return their final output."""

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.metrics import CONFUSION_COUNTS
from offerscore.schema import KEY, TABLE_SCHEMAS
from offerscore.sources.keyed_table import KeyedTable
from offerscore.sources.model_store import load_model
from offerscore.sources.scratch import new_scratch_path
from offerscore.streaming.alerts import alert_table, raise_risk_alerts
from offerscore.streaming.feedback import match_responses, publish_running_metrics
from offerscore.streaming.ingest import ingest_records, summarize_loads
from offerscore.streaming.runner import replay_table, run_until_caught_up
from offerscore.streaming.scores import (
    log_scores,
    maintain_current_scores,
    monitor_scores,
    window_table,
)
from offerscore.upkeep.customer_feed import customer_keyed_table

RUNNING_METRICS = (
    "row_count",
    "score_mean",
    "score_median",
    "prediction_rate",
    "evaluation_rows",
    *CONFUSION_COUNTS,
    "f1",
    "log_loss",
)


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the warehouse records as a stream and return a summary per load date."""
    root = new_scratch_path(spark, "ingest")
    records_df = replay_table(spark, data_dir, "customer_records", "loaded_at")
    run_until_caught_up(
        spark, ingest_records(records_df, f"{root}/raw"), f"{root}/checkpoint"
    )
    ingested_df = spark.read.schema(
        f"{TABLE_SCHEMAS['customer_records']}, load_date date"
    ).parquet(f"{root}/raw")
    return summarize_loads(ingested_df)


def stream_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score log, with one row per update in the change feed."""
    root = new_scratch_path(spark, "change-scores")
    writer = log_scores(
        _replay_customer_feed(spark, data_dir),
        load_model(spark, data_dir),
        f"{root}/scores",
    )
    run_until_caught_up(spark, writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/scores")


def stream_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score for each changed customer, handling deletes and out-of-order changes."""
    root = new_scratch_path(spark, "current-scores")
    target = customer_keyed_table(spark, f"{root}/scores")
    writer = maintain_current_scores(
        _replay_customer_feed(spark, data_dir), load_model(spark, data_dir), target
    )
    run_until_caught_up(spark, writer, f"{root}/checkpoint")
    return target.read().select(KEY, "change_id", "probability", "prediction", "score")


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change volume, lateness and score statistics per segment over sliding 24-hour windows."""
    root = new_scratch_path(spark, "monitor")
    target = window_table(spark, f"{root}/windows")
    writer = monitor_scores(
        _replay_customer_feed(spark, data_dir), load_model(spark, data_dir), target
    )
    run_until_caught_up(spark, writer, f"{root}/checkpoint")
    return target.read().drop("batch_id")


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes at which a customer became a credit risk."""
    root = new_scratch_path(spark, "alerts")
    target = alert_table(spark, f"{root}/alerts")
    writer = raise_risk_alerts(
        _replay_customer_feed(spark, data_dir), target, f"{root}/history"
    )
    run_until_caught_up(spark, writer, f"{root}/checkpoint")
    return target.read().drop("batch_id")


def stream_response_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response to the customer's scores whose response window contains it."""
    root = new_scratch_path(spark, "feedback")
    scores_df = replay_table(spark, data_dir, "score_log", "run_date")
    responses_df = replay_table(spark, data_dir, "response_events", "received_at")
    run_until_caught_up(
        spark,
        match_responses(scores_df, responses_df, f"{root}/pairs"),
        f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/pairs")


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published metrics for each acquisition channel."""
    root = new_scratch_path(spark, "running-metrics")
    target = KeyedTable(spark, f"{root}/metrics", ["acquisition_channel"], ["batch_id"])
    writer = publish_running_metrics(
        replay_table(spark, data_dir, "score_log", "run_date"), target
    )
    run_until_caught_up(spark, writer, f"{root}/checkpoint")
    return target.read().select("acquisition_channel", *RUNNING_METRICS)


def _replay_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "customer_feed", "arrived_at")
