"""Tests that peak memory per task does not grow with the number of input rows."""

import gc
import tracemalloc
import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from offerscore.evaluation import breakdowns
from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal
from offerscore.model import Leaf, Split
from offerscore.operators import batches, quantiles
from offerscore.operators.batches import CHUNK_ROWS, store_chunks, sum_over_chunks
from offerscore.operators.metrics import auc_of_cells, labelled
from offerscore.operators.scoring import with_decisions
from offerscore.session import overridden_setting
from offerscore.training import boosting, refit
from tests.support import INPUTS_SCHEMA, TWO_TREE_MODEL, random_customers, table

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def no_collector():
    """Disable GC so only reference counting frees objects, as in a worker whose few large arrays never trigger GC."""
    gc.disable()
    yield
    gc.enable()


def with_single_chunk_check(in_chunks):
    """Wrap ``in_chunks`` to fail the task if a batch contains multiple stored chunks."""

    def assert_single_chunk(batch):
        assert (
            batch.num_columns > 1 or len(batch) == 1
        ), f"{len(batch)} stored chunks in one batch"
        return batch

    return lambda batch_iter: in_chunks(map(assert_single_chunk, batch_iter))


@pytest.mark.usefixtures("no_collector")
def test_chunk_is_freed_immediately_after_tree_traversal():
    chunk = {name: np.zeros(3) for name in MODEL_INPUTS}
    age_ref = weakref.ref(chunk["age"])
    assert TreeTraversal(chunk).margin(TWO_TREE_MODEL).tolist() == [0.0] * 3
    del chunk
    assert age_ref() is None


def test_stored_chunks_are_summed_one_at_a_time_regardless_of_batch_size(
    spark, monkeypatch
):
    chunks = store_chunks(spark.range(5 * CHUNK_ROWS, numPartitions=1))
    monkeypatch.setattr(
        batches, "in_chunks", with_single_chunk_check(batches.in_chunks)
    )
    with overridden_setting(spark, MAX_BATCH_BYTES_KEY, "100000000"):
        assert sum_over_chunks(
            chunks, lambda chunk: np.array([len(chunk["id"])]), 1
        ).tolist() == [5 * CHUNK_ROWS]
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "100000000"


def test_order_statistics_are_exact_when_task_emits_multiple_summaries(spark):
    num_rows = (2 * quantiles.CHUNKS_PER_STRETCH + 1) * CHUNK_ROWS
    ranks = quantiles.quantile_ranks(num_rows, 7)
    actual = quantiles.compute_order_statistics(
        spark.range(1, num_rows + 1, numPartitions=1), ["id"], lambda count: ranks
    )
    assert actual == {"id": (num_rows, ranks)}


def test_refit_holds_split_decisions_for_one_tree_at_a_time(spark, monkeypatch):
    stumps = tuple(
        Split(1, "age", float(age), Leaf(2, 0.0), Leaf(3, 0.0)) for age in range(30)
    )
    chunk = dict.fromkeys(["label", "age"], np.zeros(CHUNK_ROWS))
    peak_bytes = []

    def store_chunks_spy(df, prepare):
        tracemalloc.start()
        prepare(chunk)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return store_chunks(df, prepare)

    monkeypatch.setattr(refit, "store_chunks", store_chunks_spy)
    customers_df = table(spark, INPUTS_SCHEMA, random_customers(20)).coalesce(1)
    refit.refit_leaves(customers_df, replace(TWO_TREE_MODEL, trees=stumps), "new")
    assert peak_bytes[0] < 1.5 * len(stumps) * CHUNK_ROWS


def test_cube_ranks_bounded_number_of_cells_per_task(spark, monkeypatch):
    partition_sizes = []

    def auc_of_cells_spy(cells_df, by, value):
        partition_sizes.extend(
            size for _, size in cells_df.groupBy(spark_partition_id()).count().collect()
        )
        return auc_of_cells(cells_df, by, value)

    monkeypatch.setattr(breakdowns, "auc_of_cells", auc_of_cells_spy)
    df = spark.range(1000).selectExpr(
        "id DIV 500 AS half", "id / 1000 AS probability", "id % 2 AS campaign_response"
    )
    cube_df = breakdowns.evaluate_cube(
        with_decisions(df), ["half"], cells_per_range=100
    )
    assert dict(cube_df.select("half", "roc_auc").collect()) == pytest.approx(
        {None: 0.501, 0: 0.502, 1: 0.502}
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 150


def test_wide_schema_reduces_rows_per_chunk():
    wide_batch = pa.record_batch(
        {f"input_{i}": np.zeros(10_000) for i in range(3 * len(MODEL_INPUTS))}
    )
    assert [
        len(chunk["input_0"]) for chunk in batches.in_chunks(iter([wide_batch] * 7))
    ] == [30_000, 30_000, 10_000]


def test_boosting_reads_stored_chunks_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(boosting, "use_all_cores", lambda df: df.coalesce(1))
    monkeypatch.setattr(
        boosting, "in_chunks", with_single_chunk_check(batches.in_chunks)
    )
    input_exprs = [
        f"id % 2 AS {name}" for name in ("campaign_response", "fold", *MODEL_INPUTS)
    ]
    train_df = labelled(
        spark.range(2 * CHUNK_ROWS, numPartitions=1).selectExpr(*input_exprs)
    )
    [model] = boosting.fit_boosted_trees(
        train_df, [boosting.BoostingParams("new", trees=1, max_depth=1)]
    )
    assert model.trees[0].left.value < 0 < model.trees[0].right.value
