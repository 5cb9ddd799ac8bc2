"""Apply a change feed incrementally to the customer or score table, avoiding a full reload.

Both tables version a customer's rows by ``changed_at``, then ``change_id``. Warehouse records are loaded with
their ``updated_at`` and a null change id, so a change with the same timestamp takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from offerscore.model import TreeModel
from offerscore.operators.features import build_features, derive_features
from offerscore.operators.records import get_current_records, get_latest_changes
from offerscore.operators.scoring import score_table
from offerscore.schema import (
    ATTRIBUTE_COLS,
    CHANGE_VERSION_COLS,
    KEY,
    SCORE_OUTPUT_COLS,
)
from offerscore.sources.keyed_table import KeyedTable
from offerscore.sources.scratch import materialize

_METADATA_COLUMNS = (KEY, *CHANGE_VERSION_COLS, "is_delete")
_CUSTOMER_COLUMNS = (*_METADATA_COLUMNS, "record_id", *ATTRIBUTE_COLS)
_SCORE_COLUMNS = (*_METADATA_COLUMNS, "action", "previous_score", *SCORE_OUTPUT_COLS)


def customer_keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by customer that keeps the latest version of each row."""
    return KeyedTable(spark, path, [KEY], CHANGE_VERSION_COLS)


def load_customers(table: KeyedTable, records: DataFrame) -> None:
    """Initialize the customer table from each customer's current warehouse record."""
    table.replace(_as_changes(get_current_records(records)).select(*_CUSTOMER_COLUMNS))


def merge_changes(table: KeyedTable, feed: DataFrame) -> None:
    """Merge inserts, updates and deletes. The merge is idempotent and independent of arrival order and batching."""
    changes = get_latest_changes(feed).withColumn("record_id", lit(None).cast("bigint"))
    table.upsert(changes.select(*_CUSTOMER_COLUMNS))


def load_scores(table: KeyedTable, records: DataFrame, model: TreeModel) -> None:
    """Initialize the score table by scoring each customer's current warehouse record."""
    scored = _as_changes(score_table(build_features(records), model))
    initial_scores = scored.withColumns(
        {"action": lit("kept"), "previous_score": col("score")}
    )
    table.replace(initial_scores.select(*_SCORE_COLUMNS))


def rescore_changes(table: KeyedTable, feed: DataFrame, model: TreeModel) -> None:
    """Apply only the changes newer than the stored version: score inserts and updates, and remove deleted customers.

    ``action`` records whether a customer was ``inserted`` or ``rescored``, and ``previous_score`` is the
    score that was replaced. The join key is unique on both sides, so the join is not skewed.
    """
    stored = table.read(with_deleted=True).select(
        KEY,
        struct(*CHANGE_VERSION_COLS).alias("stored_version"),
        col("score").alias("previous_score"),
    )
    is_newer = col("stored_version").isNull() | (
        struct(*CHANGE_VERSION_COLS) > col("stored_version")
    )
    newer_changes = materialize(
        get_latest_changes(feed).join(stored, KEY, "left").where(is_newer)
    )
    action = when(col("previous_score").isNull(), "inserted").otherwise("rescored")
    scored = score_table(
        derive_features(newer_changes.where("NOT is_delete")), model
    ).withColumn("action", action)
    deleted = newer_changes.where("is_delete").select(*_METADATA_COLUMNS)
    table.upsert(
        scored.select(*_SCORE_COLUMNS).unionByName(deleted, allowMissingColumns=True)
    )


def _as_changes(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "changed_at": col("updated_at"),
            "change_id": lit(None).cast("bigint"),
            "is_delete": lit(False),
        }
    )
