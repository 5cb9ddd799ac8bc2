"""Maintenance jobs over the tables in a data directory. Each keeps its own stores in the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerscore.datasets import RUN_DATE
from offerscore.operators.columns import union_by_name
from offerscore.schema import ATTRIBUTE_COLS, KEY, SCORE_OUTPUT_COLS, TARGET
from offerscore.sources.dated_store import DatedStore
from offerscore.sources.model_store import load_model
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import read_table, write_table
from offerscore.upkeep import customer_feed
from offerscore.upkeep.erasure import get_deleted_customers, erase_customers
from offerscore.upkeep.history import diff_snapshots, build_validity_periods
from offerscore.upkeep.late_labels import merge_late_labels, read_labels


def merge_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the customer table, and return each row with its source record or change id."""
    table = customer_feed.customer_keyed_table(
        spark, new_scratch_path(spark, "customers")
    )
    customer_feed.load_customers(table, read_table(spark, data_dir, "customer_records"))
    customer_feed.merge_changes(table, read_table(spark, data_dir, "customer_feed"))
    return table.read().select(KEY, "record_id", "change_id", *ATTRIBUTE_COLS)


def incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore only the customers affected by the change feed, and return the updated score table."""
    table = customer_feed.customer_keyed_table(spark, new_scratch_path(spark, "scores"))
    model = load_model(spark, data_dir)
    customer_feed.load_scores(
        table, read_table(spark, data_dir, "customer_records"), model
    )
    customer_feed.rescore_changes(
        table, read_table(spark, data_dir, "customer_feed"), model
    )
    return table.read().select(KEY, "action", "previous_score", *SCORE_OUTPUT_COLS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed between consecutive raw snapshots."""
    return diff_snapshots(read_table(spark, data_dir, "raw_snapshots"))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each customer's segment and credit-risk flag."""
    return write_table(
        build_validity_periods(read_table(spark, data_dir, "raw_snapshots")),
        new_scratch_path(spark, "history"),
    )


def late_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored scoring runs from late-arriving responses, and return their labels."""
    store = _store_by_date(spark, data_dir, "score_log")
    merge_late_labels(
        store, read_table(spark, data_dir, "response_events"), as_of=RUN_DATE
    )
    return read_labels(store).select(
        "score_id", "run_date", KEY, "responses", TARGET, "label_source"
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers, and report the row counts for each stored snapshot and scoring run."""
    deleted = get_deleted_customers(read_table(spark, data_dir, "customer_feed"))
    reports = [
        erase_customers(_store_by_date(spark, data_dir, name), deleted).select(
            lit(name).alias("store"), "*"
        )
        for name in ("raw_snapshots", "score_log")
    ]
    return union_by_name(reports)


def _store_by_date(spark: SparkSession, data_dir: str, table_name: str) -> DatedStore:
    df = read_table(spark, data_dir, table_name)
    store = DatedStore(spark, new_scratch_path(spark, table_name), df.schema)
    store.write_partitions(df)
    return store
