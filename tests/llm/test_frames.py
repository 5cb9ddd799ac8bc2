"""Tests for materialized intermediates, batch and sample size limits, and skewed lookup joins."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from offerscore.llm.frames import (
    make_arrow_udf,
    hash_sample,
    splittable,
    with_lookup,
    workspace,
)
from offerscore.session import default_settings
from tests.support import physical_plan

# Trigger AQE skew handling at kilobytes instead of the default hundreds of megabytes.
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_workspace_uses_checkpoint_dir_and_cleans_up_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(ZeroDivisionError), workspace(spark.range(1)) as store:
        file = Path(store(spark.range(5)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and checkpoint_dir in file.parents
        raise ZeroDivisionError
    assert checkpoint_dir.exists() and not file.exists()


@pytest.mark.parametrize("stored", [True, False])
def test_lookup_join_splits_skewed_partition(spark, capsys, stored):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    with workspace(df) as store, default_settings(spark, LOW_SKEW_THRESHOLDS):
        counts = (store if stored else splittable)(df.groupBy("key").count())
        joined = with_lookup(df, col("key"), counts, "found")
        assert {row.found["count"] for row in joined.collect()} == {1, 10_000}
        assert "skew=true" in physical_plan(joined, capsys)


def test_arrow_udf_batch_size_is_bounded(spark):
    batch_bytes = make_arrow_udf(
        spark, lambda texts: pa.array([texts.nbytes] * len(texts)), "bigint"
    )
    texts = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    assert (
        max(size for (size,) in texts.select(batch_bytes("text")).collect()) < 3 * 2**20
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        hash_sample(spark.range(5000, numPartitions=count), 100).collect()
        for count in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]
    assert hash_sample(spark.range(50), 100).count() == 50
