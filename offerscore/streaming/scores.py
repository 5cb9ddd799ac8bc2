"""Score the change feed as it arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit, window
from pyspark.sql.streaming import DataStreamWriter

from offerscore.functions.common import is_late
from offerscore.model import TreeModel
from offerscore.operators.features import derive_features
from offerscore.operators.records import get_latest_changes, drop_null_keys
from offerscore.operators.scoring import score_table
from offerscore.schema import CHANGE_VERSION_COLS, KEY, SCORE_OUTPUT_COLS
from offerscore.sources.keyed_table import KeyedTable
from offerscore.streaming.redelivery import deduplicate_stream


def deduplicate_updates(feed_df: DataFrame) -> DataFrame:
    """Drop deletes, null customer keys and duplicates. State is keyed by ``change_id`` to avoid customer skew."""
    return deduplicate_stream(
        drop_null_keys(feed_df).where("NOT is_delete"), "change_id"
    )


def log_scores(
    feed_df: DataFrame, model: TreeModel, output_path: str
) -> DataStreamWriter:
    """Append the score of every update to a Parquet table, including late and superseded updates."""
    return (
        _score_updates(feed_df, model, SCORE_OUTPUT_COLS)
        .writeStream.format("parquet")
        .option("path", output_path)
    )


def maintain_current_scores(
    feed_df: DataFrame, model: TreeModel, target: KeyedTable
) -> DataStreamWriter:
    """Upsert each customer's latest score into a table versioned by change time and ID.

    The target table handles deletes, late changes and replayed batches, so the job is stateless.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        scored_df = score_table(derive_features(get_latest_changes(batch_df)), model)
        target.upsert(
            scored_df.select(KEY, *CHANGE_VERSION_COLS, "is_delete", *SCORE_OUTPUT_COLS)
        )

    return feed_df.writeStream.foreachBatch(process_batch)


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for ``monitor_scores``."""
    return KeyedTable(
        spark, path, ["window_date", "window_hour", "customer_segment"], ["batch_id"]
    )


def monitor_scores(
    feed_df: DataFrame,
    model: TreeModel,
    target: KeyedTable,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataStreamWriter:
    """Maintain volume, lateness and score statistics per segment over sliding event-time windows.

    Windows never expire: a late change updates its windows, and only updated windows are written.
    """
    window_stats_df = (
        _score_updates(
            feed_df,
            model,
            ["changed_at", "arrived_at", "customer_segment", "score", "prediction"],
        )
        .groupBy(
            window("changed_at", window_duration, slide_duration), "customer_segment"
        )
        .agg(
            count("*").alias("changes"),
            count_if(is_late("changed_at", "arrived_at")).alias("late_changes"),
            F.min("score").alias("score_min"),
            F.max("score").alias("score_max"),
            avg("score").alias("score_mean"),
            avg("prediction").alias("prediction_rate"),
        )
        .selectExpr(
            "date(window.start) AS window_date",
            "hour(window.start) AS window_hour",
            "* EXCEPT (window)",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    return window_stats_df.writeStream.outputMode("update").foreachBatch(process_batch)


def _score_updates(
    feed_df: DataFrame, model: TreeModel, columns: Sequence[str]
) -> DataFrame:
    """Score the feed, then apply ``deduplicate_updates``. In this order, only the selected columns are shuffled."""
    scored_df = score_table(derive_features(feed_df), model).select(
        "change_id", KEY, "is_delete", *columns
    )
    return deduplicate_updates(scored_df).drop("is_delete")
