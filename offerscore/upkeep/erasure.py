"""Erase deleted customers from date-partitioned stores, since every run keeps a full copy of their data."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from offerscore.functions.common import quoted
from offerscore.operators.joins import lookup_join
from offerscore.operators.records import key_column, get_latest_changes
from offerscore.schema import KEY
from offerscore.sources.dated_store import DatedStore
from offerscore.sources.scratch import materialize
from offerscore.sources.tables import local_table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "run_date date, rows_before bigint, rows_erased bigint, rows_after bigint, customers_erased bigint"


def get_deleted_customers(feed: DataFrame) -> DataFrame:
    """Return the customers whose latest change is a delete, materialized for reuse across stores."""
    return materialize(get_latest_changes(feed).where("is_delete").select(KEY))


def erase_customers(store: DatedStore, customers: DataFrame) -> DataFrame:
    """Delete all rows for ``customers``, which must be distinct, and return the counts per date partition.

    Only affected partitions are rewritten, each with its original column names and types. An interrupted
    erasure is safe to rerun. A warning is logged for each staging directory left by an interrupted job.
    """
    store.finish_rewrites()
    schema_groups = store.read_by_schema(store.dates())
    report_rows = [
        row
        for dates, df in schema_groups
        for row in _erase_dates(store, dates, df, customers)
    ]
    for staging_dir in store.leftovers():
        log.warning(
            "A stopped job left %s, which may hold erased customers; have it removed",
            staging_dir,
        )
    return local_table(store.spark, report_rows, _REPORT_SCHEMA)


def _erase_dates(
    store: DatedStore, dates: list[date], df: DataFrame, customers: DataFrame
) -> list[tuple]:
    """Erase customers from partitions that share a schema, and return one report row per date."""
    join_key = key_column(df).try_cast(customers.schema[KEY].dataType)
    flagged = lookup_join(
        df.withColumns({"_key": join_key, "_place": col("_metadata.row_index")}),
        customers.select(col(KEY).alias("_key"), col(KEY).alias("_erased")),
        ["_key"],
        lookup_rows=customers.count(),
        spread_by=["_place"],
        how="left",
    )
    counts_df = flagged.groupBy("run_date").agg(
        count("*"), count("_erased"), count_distinct("_erased")
    )
    counts = dict.fromkeys(dates, (0, 0, 0)) | {
        row[0]: row[1:] for row in counts_df.collect()
    }
    affected_dates = [day for day, (_, erased, _) in counts.items() if erased]
    store.rewrite(
        flagged.where("_erased IS NULL").select(*map(quoted, df.columns)),
        affected_dates,
    )

    after = dict(
        store.read_all(df.schema)
        .where(col("run_date").isin(dates))
        .groupBy("run_date")
        .count()
        .collect()
    )
    return [
        (day, before, erased, after.get(day, 0), n_customers)
        for day, (before, erased, n_customers) in counts.items()
    ]
