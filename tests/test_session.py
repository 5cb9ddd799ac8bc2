"""Tests that jobs scale shuffle partitions without overriding explicit session config or leaking changes."""

import pytest
from pyspark.sql.functions import spark_partition_id

from offerscore import session
from offerscore.operators.ordered import partition_by_range_id

# AQE coalescing stays enabled, but no partition is small enough to be coalesced.
NO_COALESCE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def large(spark, monkeypatch):
    """A DataFrame whose estimated size is 20 times the patched target partition size."""
    df = spark.range(2000)
    monkeypatch.setattr(
        session, "BYTES_PER_PARTITION", session.estimate_size_bytes(df) // 20
    )
    return df


def count_window_partitions(df):
    return (
        partition_by_range_id(df, ["id"])
        .select(spark_partition_id())
        .distinct()
        .count()
    )


def test_shuffle_partitions_scale_up_temporarily_for_large_inputs(spark, large):
    with session.default_settings(spark, NO_COALESCE_CONF):
        with session.scaled_shuffle_partitions(large):
            assert (
                count_window_partitions(large)
                == session.get_shuffle_partitions(spark)
                == 20
            )
        assert count_window_partitions(large) == 8


@pytest.mark.usefixtures("many_tasks")
def test_fixed_partition_count_is_respected(spark, large):
    with session.scaled_shuffle_partitions(large):
        assert (
            count_window_partitions(large) == session.get_shuffle_partitions(spark) == 8
        )


def test_shuffle_partitions_are_unchanged_for_small_or_unknown_sizes(spark, large):
    for df in (
        large.limit(10),
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int"),
    ):
        with session.scaled_shuffle_partitions(df):
            assert session.get_shuffle_partitions(spark) == 8
