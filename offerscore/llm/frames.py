"""Spark helpers for the corpus operators: bounded Arrow batches, materialized intermediates and safe lookup joins."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from offerscore.session import (
    MAX_PARTITIONS,
    default_settings,
    scaled_shuffle_partitions,
)
from offerscore.sources.scratch import new_scratch_path, working_folder
from offerscore.sources.tables import write_table

# Hashing a text batch uses about 20 times its size in memory, so Spark's 64 MB default is too high for small executors.
BATCH_BYTES = "2m"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Once a step is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]
OutputBuilder = Callable[[Column], Mapping[str, Column]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` plus one row for the rest of the session, unless a limit is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF.

    The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it for every use of its result.
    """
    limit_arrow_batch_size(spark)
    return arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()


@contextmanager
def workspace(rows: DataFrame) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate tables for a multi-step job over ``rows``.

    The tables stay in the shared checkpoint directory until the context exits, so losing an executor costs at most
    part of one step. Joining materialized tables also lets adaptive query execution (AQE) split skewed partitions.
    """
    spark = rows.sparkSession
    with working_folder(spark, "corpus") as folder, scaled_shuffle_partitions(
        rows
    ), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        yield lambda df: write_table(df, f"{folder}/{uuid.uuid4().hex}")


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory for as long as the caller may read it."""
    return write_table(df, new_scratch_path(df.sparkSession, "corpus-result"))


def splittable(aggregated: DataFrame) -> DataFrame:
    """Make an aggregate eligible for skew join optimization without materializing it first.

    AQE splits a skewed partition only if both sides are shuffled for the join. Coalescing moves no rows, but
    makes the planner discard this side's existing partitioning on the join key.
    """
    return aggregated.coalesce(MAX_PARTITIONS)


def hash_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hashes. The result does not depend on partitioning.

    The rows are counted and pre-filtered, or every task would send its own ``max_rows`` rows to the final task.
    """
    row_hash = xxhash64(*rows.columns)
    return (
        rows.where(row_hash / 2.0**64 + 0.5 <= 2 * max_rows / max(rows.count(), 1))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest to shuffle in place of the text."""
    return struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))


def with_outputs(
    rows: DataFrame, value: Column, build_outputs: OutputBuilder
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``build_outputs`` derives from it."""
    temp_col = unique_column_name(rows)
    return (
        rows.withColumn(temp_col, value)
        .withColumns(dict(build_outputs(col(temp_col))))
        .drop(temp_col)
    )


def with_lookup(
    rows: DataFrame, join_key: Column, lookup_df: DataFrame, output: str
) -> DataFrame:
    """Left join a materialized lookup table on its first column, adding the match (or null) as the struct ``output``.

    The lookup table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    temp_col = f"{unique_column_name(rows)}{output}"
    packed = lookup_df.select(struct(*lookup_df.columns).alias(temp_col)).hint(
        "shuffle_hash"
    )
    joined = rows.join(packed, join_key == col(temp_col)[lookup_df.columns[0]], "left")
    return joined.withColumn(output, col(temp_col)).drop(temp_col)


def unique_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that is longer than any existing one, so it cannot collide."""
    return "working".ljust(max(map(len, rows.columns)) + 1, "_")
