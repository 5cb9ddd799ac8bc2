"""Deduplicate redelivered rows in a stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by ``id_col``, regardless of how late the duplicates arrive.

    Spark's streaming deduplication has no map-side step, so a burst of duplicates of one row would all be shuffled
    to one task. Each Arrow batch is therefore deduplicated before the shuffle. That step prevents column
    pruning, so select the required columns first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )
