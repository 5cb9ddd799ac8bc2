"""Raise an alert when a customer becomes a credit risk, so that offers can be withheld."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from offerscore.functions.common import concat_matching_names
from offerscore.functions.features import RISK_INDICATORS
from offerscore.operators.joins import lookup_join, salt
from offerscore.operators.ordered import with_previous_row
from offerscore.operators.records import get_latest_rows
from offerscore.schema import CHANGE_VERSION_COLS, KEY
from offerscore.sources.keyed_table import KeyedTable
from offerscore.sources.scratch import materialize
from offerscore.streaming.scores import deduplicate_updates


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for ``raise_risk_alerts``."""
    return KeyedTable(spark, path, ["change_id"], ["batch_id"])


def raise_risk_alerts(
    feed_df: DataFrame, target: KeyedTable, history_path: str, num_buckets: int = 16
) -> DataStreamWriter:
    """Maintain an alert for every change that moves a customer from non-risky to risky.

    A late change can fall anywhere in a customer's history and add, correct or retract the alert that follows it.
    Handling this requires the full history, which for a hot key would not fit in a single state store entry.
    The history is therefore stored as a narrow table at ``history_path``, hash-partitioned by customer into
    ``num_buckets`` buckets. Each micro-batch reads only the affected buckets and reprocesses only its own customers,
    starting from their earliest new change. More buckets relative to the customers in a batch means less data read.
    ``num_buckets`` must not change for an existing history table.
    """
    risk_signs = concat_matching_names(
        {name: expr(condition) for name, condition in RISK_INDICATORS.items()}
    )
    updates_df = deduplicate_updates(
        feed_df.select(
            KEY, *CHANGE_VERSION_COLS, "is_delete", risk_signs.alias("risk_signs")
        )
    ).drop("is_delete")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            batch_df.withColumns(
                {"bucket": salt([KEY], num_buckets), "batch": lit(batch_id)}
            )
        )
        bucket_counts = dict(incoming_df.groupBy("bucket").count().collect())
        if not bucket_counts:
            return
        writer = incoming_df.hint("rebalance", "bucket").write.partitionBy(
            "bucket", "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            history_path
        )
        reader = target.spark.read.schema(batch_df.schema).option(
            "recursiveFileLookup", True
        )
        history_df = reader.parquet(
            *(f"{history_path}/bucket={bucket}" for bucket in bucket_counts)
        )
        alerts_df = _evaluate_alerts(
            _get_affected_changes(history_df, incoming_df, sum(bucket_counts.values()))
        )
        target.upsert(alerts_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    return updates_df.writeStream.foreachBatch(process_batch)


def _get_affected_changes(
    history_df: DataFrame, incoming_df: DataFrame, incoming_count: int
) -> DataFrame:
    """Return each affected customer's history from their earliest incoming change on, plus the preceding change."""
    earliest_df = incoming_df.groupBy(KEY).agg(F.min("changed_at").alias("since"))
    affected_df = materialize(
        lookup_join(
            history_df,
            earliest_df,
            [KEY],
            lookup_rows=incoming_count,
            spread_by=["change_id"],
        )
    )
    preceding_df = get_latest_rows(
        affected_df.where("changed_at < since"), [KEY], CHANGE_VERSION_COLS
    )
    return affected_df.where("changed_at >= since").unionByName(preceding_df)


def _evaluate_alerts(changes_df: DataFrame) -> DataFrame:
    """Return an alert for each risky change with a predecessor, or a tombstone if the predecessor is also risky."""
    return (
        with_previous_row(
            changes_df, ["change_id", "risk_signs"], CHANGE_VERSION_COLS, [KEY]
        )
        .where("risk_signs <> '' AND previous IS NOT NULL")
        .selectExpr(
            "change_id",
            KEY,
            "previous.change_id AS previous_change_id",
            "risk_signs",
            "previous.risk_signs <> '' AS is_delete",
        )
    )
