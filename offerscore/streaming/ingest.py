"""Continuously ingest warehouse records into date-partitioned raw storage, exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import DataStreamWriter

from offerscore.functions.common import is_late, integer_divide
from offerscore.operators.columns import normalize_column_names, require_columns
from offerscore.operators.records import get_latest_rows, drop_null_keys
from offerscore.schema import KEY, REQUIRED_COLS
from offerscore.sources.files import list_names

RECORDS_PER_FILE = 1_000_000


def ingest_records(records_df: DataFrame, output_path: str) -> DataStreamWriter:
    """Append records with a customer key to their ``load_date`` partition, dropping duplicates however late.

    The job is stateless, because deduplication state would grow with every record loaded. A duplicate has the same
    load date as its original, so each micro-batch is checked only against the IDs in its own date partitions. This
    also makes retries idempotent: a replayed batch appends only what its first attempt did not commit.
    """
    validated_df = require_columns(
        normalize_column_names(records_df), ["record_id", "loaded_at", *REQUIRED_COLS]
    )
    dated_df = drop_null_keys(validated_df).withColumn(
        "load_date", col("loaded_at").cast("date")
    )
    # Record IDs are assigned in load order, so each ID range within a date produces one well-sized file.
    id_range = integer_divide(col("record_id"), RECORDS_PER_FILE)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        num_partitions = batch_df.sparkSession.sparkContext.defaultParallelism
        new_records_df = _get_new_records(batch_df, output_path).repartition(
            num_partitions, "load_date", id_range
        )
        new_records_df.write.mode("append").partitionBy("load_date").parquet(
            output_path
        )

    return dated_df.writeStream.foreachBatch(process_batch)


def summarize_loads(ingested_df: DataFrame) -> DataFrame:
    """Count records, distinct customers and late records (loaded over a day after their update) per load date."""
    return ingested_df.groupBy("load_date").agg(
        count("*").alias("records"),
        count_distinct(KEY).alias("customers"),
        count_if(is_late("updated_at", "loaded_at")).alias("late_records"),
    )


def _get_new_records(batch_df: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate the batch by ``record_id`` and exclude records that are already stored."""
    spark = batch_df.sparkSession
    deduplicated_df = get_latest_rows(batch_df, ["record_id"], ["loaded_at"])
    batch_partitions = {
        f"load_date={day}"
        for (day,) in batch_df.select("load_date").distinct().collect()
    }
    partition_paths = [
        f"{output_path}/{name}"
        for name in list_names(spark, output_path)
        if name in batch_partitions
    ]
    if not partition_paths:
        return deduplicated_df
    existing_ids_df = spark.read.schema(batch_df.select("record_id").schema).parquet(
        *partition_paths
    )
    return deduplicated_df.join(existing_ids_df, "record_id", "left_anti")
