"""NumPy processing of Arrow batches, for computations that would need thousands of column expressions.

Each task processes one bounded chunk of rows at a time and keeps only bounded partial sums, which Spark merges.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.session import overridden_setting
from offerscore.sources.scratch import materialize

# Large enough to amortize Python overhead over NumPy operations; about 20 MB of model inputs.
CHUNK_ROWS = 60_000
# Size limit that reduces the row count per chunk when rows are wide.
CHUNK_BYTES = 20 * 2**20

Arrays = dict[str, np.ndarray]

_PACKED = "packed_chunk"
# Spark closes an Arrow batch once it reaches this size, so a single serialized chunk fills a batch.
_BATCH_BYTES = 2**18


def select_as_doubles(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns unchanged and the numeric ``columns`` cast to double."""
    return rows.selectExpr(*keep, *(f"double({name}) AS {name}" for name in columns))


def use_all_cores(df: DataFrame) -> DataFrame:
    """Ensure a materialized DataFrame has at least one partition per core, for CPU-heavy work on small inputs."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def batch_to_arrays(batch: pa.RecordBatch | pa.Table) -> Arrays:
    """Convert a batch to NumPy arrays keyed by column name. Null doubles become NaN."""
    return {
        name: batch.column(name).to_numpy(zero_copy_only=False)
        for name in batch.column_names
    }


def store_chunks(
    rows: DataFrame, preprocess: Callable[[Arrays], Arrays] = dict
) -> DataFrame:
    """Apply ``preprocess`` to each chunk and checkpoint one serialized row per chunk, readable by ``in_chunks``.

    This lets iterative jobs convert rows to arrays only once. Run each pass inside a
    ``single_chunk_batches`` context.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_serialize_chunk, map(preprocess, in_chunks(batches)))

    return materialize(rows.mapInArrow(serialize_partition, f"{_PACKED} binary"))


def single_chunk_batches(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to one serialized chunk. Spark's default batch size assumes narrow rows."""
    if rows.columns != [_PACKED]:
        return nullcontext()
    return overridden_setting(
        rows.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BATCH_BYTES),
    )


def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    """Iterate over plain batches or ``store_chunks`` output in chunks of about ``CHUNK_ROWS`` or ``CHUNK_BYTES``."""
    deserialized = chain.from_iterable(map(_deserialize_chunks, batches))
    return iter(lambda: _read_next_chunk(deserialized), None)


def sum_over_chunks(
    rows: DataFrame,
    aggregate_chunk: Callable[[Arrays], np.ndarray],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate_chunk`` to every chunk and sum the resulting arrays, which must have the given ``shape``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(map(aggregate_chunk, in_chunks(batches)), np.zeros(shape))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"slot": indices, "amount": total.ravel()[indices]})

    sums_df = (
        rows.mapInArrow(compute_partial_sums, "slot bigint, amount double")
        .groupBy("slot")
        .agg(F.sum("amount"))
    )
    with single_chunk_batches(rows):
        indices, values = sums_df.toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total


def _read_next_chunk(batches: Iterator[pa.RecordBatch]) -> Arrays | None:
    """Return the next chunk, or None if no rows remain. Its source batches are freed before the copy is used."""
    buffered_batches, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffered_batches.append(batch)
        num_rows += len(batch)
        num_bytes += batch.nbytes
        if num_rows >= CHUNK_ROWS or num_bytes >= CHUNK_BYTES:
            break
    return (
        batch_to_arrays(pa.Table.from_batches(buffered_batches)) if num_rows else None
    )


def _serialize_chunk(chunk: Arrays) -> pa.RecordBatch:
    batch, sink = pa.record_batch(chunk), io.BytesIO()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    buffers = [
        None,
        pa.py_buffer(np.array([0, sink.tell()], np.int32)),
        pa.py_buffer(sink.getvalue()),
    ]
    return pa.record_batch({_PACKED: pa.Array.from_buffers(pa.binary(), 1, buffers)})


def _deserialize_chunks(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    if batch.column_names != [_PACKED]:
        return [batch]
    return [
        pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        for payload in batch[_PACKED]
    ]
