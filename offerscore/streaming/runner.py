"""Start streaming jobs and read Parquet directories as streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from offerscore.operators.columns import normalize_column_names, require_columns
from offerscore.schema import TABLE_SCHEMAS
from offerscore.session import SHUFFLE_PARTITIONS, default_settings, is_local
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import table_path

# Late data must never be dropped, so no job sets a watermark and state grows with the number of distinct keys.
# RocksDB keeps state off-heap, changelog checkpointing uploads only each batch's changes, and disabling row count
# tracking avoids a read before every write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream, using the declared schema of ``table``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table]).options(**options).parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival_col: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``num_batches`` micro-batches.

    A table with enough files and a matching schema is read in place. Otherwise it is first split into files, sorted
    by ``arrival_col`` within each partition. Columns are validated up front because an explicit schema would read
    a missing column as nulls.
    """
    folder = table_path(data_dir, table)
    source_df = spark.read.parquet(folder)
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    validated_df = require_columns(normalize_column_names(source_df), schema.names)
    if _count_files(source_df) < num_batches or source_df.schema != schema:
        folder = new_scratch_path(spark, f"{table}-replay")
        rows_per_file = max(1, math.ceil(validated_df.count() / num_batches))
        validated_df.to(schema).sortWithinPartitions(arrival_col).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(folder)
        source_df = spark.read.schema(schema).parquet(folder)
    return read_folder(
        spark, folder, table, math.ceil(_count_files(source_df) / num_batches)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint, using ``STATE_SETTINGS`` unless the session overrides them.

    A query copies the configuration on startup, so the session's settings are restored afterwards. Every state
    partition is committed in every micro-batch, even when empty, so local mode defaults to one partition per core.
    """
    local_settings = (
        {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    with default_settings(spark, STATE_SETTINGS | local_settings):
        return writer.option("checkpointLocation", checkpoint_path).start()


def run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all available data in micro-batches, then stop."""
    start(spark, writer.trigger(availableNow=True), checkpoint_path).awaitTermination()


def _count_files(df: DataFrame) -> int:
    """Count input files in the JVM, since ``DataFrame.inputFiles`` would copy every path into Python."""
    return len(df._jdf.inputFiles())
