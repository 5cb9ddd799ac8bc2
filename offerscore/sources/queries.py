"""Queries that run each source and sink in isolation against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.common import quoted
from offerscore.schema import REQUIRED_COLS
from offerscore.sources.dated_store import DatedStore, spread_over_files
from offerscore.sources.parquet_folder import scan_parquet_folder
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import read_table, table_path
from offerscore.sources.warehouse import WarehouseQuery


def source_query_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer records with a non-null ``customer_id`` using a warehouse query."""
    table = f"parquet.{quoted(table_path(data_dir, 'customer_records'))}"
    query = WarehouseQuery(f"SELECT * FROM {table} WHERE customer_id IS NOT NULL")
    return query.read(spark).select("record_id", *REQUIRED_COLS)


def sink_dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical raw snapshots partitioned by run date and read them back."""
    return _build_snapshot_store(spark, data_dir).read_all()


def scan_dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot partition without scanning the others."""
    store = _build_snapshot_store(spark, data_dir)
    return store.read(store.dates()[-1])


def scan_parquet_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively read every Parquet file in a snapshot store."""
    return scan_parquet_folder(spark, _build_snapshot_store(spark, data_dir).root).rows


def repartition_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the customer records evenly into the fixed number of partitions used for snapshot writes."""
    return spread_over_files(
        read_table(spark, data_dir, "customer_records").select(
            "record_id", *REQUIRED_COLS
        )
    )


def _build_snapshot_store(spark: SparkSession, data_dir: str) -> DatedStore:
    snapshots = read_table(spark, data_dir, "raw_snapshots")
    store = DatedStore(spark, new_scratch_path(spark, "snapshots"), snapshots.schema)
    store.write_dates(snapshots)
    return store
