"""Compute quantiles and quantile bins for many columns at once, without a full sort of any column.

Non-finite values are ignored. The first pass builds a bounded-size summary per column, which is enough for
approximate quantiles. For exact results, the summary provides lower and upper bounds for each target rank.
A second pass clamps values outside these intervals to an adjacent bound, which preserves the requested
statistics and lets tasks pre-aggregate nearly all values. Only the few values within the bounds are
range-partitioned and ranked.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from offerscore.functions.common import integer_divide
from offerscore.functions.tally import ValueCounts
from offerscore.operators.batches import Arrays, select_as_doubles, in_chunks
from offerscore.operators.ordered import with_running_totals
from offerscore.sources.tables import local_table

# A summary is compressed four times: per chunk, per chunk group, per block of tasks, and across all blocks.
SUMMARY_SIZE = 5000
RANK_ERROR = 4 / SUMMARY_SIZE
CHUNKS_PER_STRETCH = 4
TASKS_PER_BLOCK = 1024

_SUMMARY_SCHEMA = "column bigint, summary binary"


def build_quantile_summaries(
    rows: DataFrame, columns_fn: Callable[[Arrays], Iterable[np.ndarray]] = dict.values
) -> dict[int, ValueCounts]:
    """Build a summary of at most ``SUMMARY_SIZE`` observed values per non-empty column, keyed by column index.

    A rank lookup returns either the exact value or one whose rank is higher by at most ``RANK_ERROR`` times
    the row count. ``columns_fn`` can be used to derive the columns from each chunk of rows.
    """

    def summarize_chunk(chunk: Arrays) -> list[bytes]:
        return [
            ValueCounts.of(values).thinned(SUMMARY_SIZE).pack()
            for values in columns_fn(chunk)
        ]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_summaries = map(summarize_chunk, in_chunks(batches))
        for group_idx, chunk_group in enumerate(
            iter(lambda: list(islice(chunk_summaries, CHUNKS_PER_STRETCH)), [])
        ):
            for column, serialized in enumerate(zip(*chunk_group)):
                yield from _merge_summaries(column, serialized).append_column(
                    "stretch", [[group_idx]]
                ).to_batches()

    def merge_group(group: pa.Table) -> pa.Table:
        return _merge_summaries(
            group["column"][0].as_py(), group["summary"].to_pylist()
        )

    merged_df = (
        rows.mapInArrow(summarize_partition, f"{_SUMMARY_SCHEMA}, stretch bigint")
        .withColumn("block", integer_divide(spark_partition_id(), TASKS_PER_BLOCK))
        .groupBy("column", "block", "stretch")
        .applyInArrow(merge_group, _SUMMARY_SCHEMA)
        .groupBy("column")
        .applyInArrow(merge_group, _SUMMARY_SCHEMA)
    )
    return {
        column: ValueCounts.merge([summary])
        for column, summary in merged_df.collect()
        if summary
    }


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], ranks_fn: Callable[[int], list[int]]
) -> dict[str, tuple[int, list[float]]]:
    """Return the value count and the values at the 1-based ranks ``ranks_fn(count)`` for each non-empty column.

    ``df`` is scanned twice, so it should be materialized. Collected and broadcast data has a fixed size per column.
    """
    numeric_df = select_as_doubles(df, columns)
    summaries = build_quantile_summaries(numeric_df)
    ranks = {column: ranks_fn(summary.rows) for column, summary in summaries.items()}
    bounds = {
        column: _value_bounds_for_ranks(summary, np.unique(ranks[column]))
        for column, summary in summaries.items()
    }

    def count_clamped_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            for column, (lower, upper) in bounds.items():
                values, counts = ValueCounts.of(chunk[columns[column]])
                clip_max = np.concatenate([lower[:1], upper])[
                    np.searchsorted(lower, values, "right")
                ]
                clamped, inverse_idx = np.unique(
                    values.clip(lower[0], clip_max), return_inverse=True
                )
                row_counts = np.bincount(inverse_idx, counts, len(clamped)).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "column": np.full(len(clamped), column),
                        "value": clamped,
                        "rows": row_counts,
                    }
                )

    candidates_df = (
        numeric_df.mapInArrow(
            count_clamped_values, "column bigint, value double, rows bigint"
        )
        .groupBy("column", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    target_ranks = [(column, rank) for column in ranks for rank in ranks[column]]
    matched_df = (
        with_running_totals(candidates_df, ["rows"], ["value"], ["column"])
        .join(
            broadcast(
                local_table(df.sparkSession, target_ranks, "column bigint, rank bigint")
            ),
            "column",
        )
        .where("rank > rows_running - rows AND rank <= rows_running")
        .select("column", "rank", "value")
    )
    rank_values = {
        (column, rank): value for column, rank, value in matched_df.collect()
    }
    return {
        columns[column]: (
            summary.rows,
            [rank_values[column, rank] for rank in ranks[column]],
        )
        for column, summary in summaries.items()
    }


def compute_exact_percentiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Compute ``percentiles`` for each non-empty ``feature``, interpolating at position ``q * (n - 1)``."""

    def interpolation_ranks(count: int) -> list[int]:
        return [
            1 + round_fn(q * (count - 1))
            for q in quantiles
            for round_fn in (math.floor, math.ceil)
        ]

    rows = []
    for feature, (count, values) in compute_order_statistics(
        df, columns, interpolation_ranks
    ).items():
        weights = [q * (count - 1) % 1 for q in quantiles]
        intervals = zip(values[0::2], values[1::2], weights)
        rows.append(
            (
                feature,
                [
                    low if low == high else (1 - w) * low + w * high
                    for low, high, w in intervals
                ],
            )
        )
    return local_table(
        df.sparkSession, rows, "feature string, percentiles array<double>"
    )


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, np.ndarray]:
    """Compute the edges of ``num_bins`` equal-frequency bins for each column, rounded to nine decimals.

    A value exceeds ``k`` edges if and only if at least ``k / num_bins`` of the values are strictly smaller, so
    ties share a bin. Edges repeat when one value spans more than a bin. Columns without values have no edges.
    """
    statistics = compute_order_statistics(
        df, columns, lambda count: quantile_ranks(count, num_bins)[:-1]
    )
    return {
        name: _round_for_binning(
            np.array(statistics[name][1] if name in statistics else [])
        )
        for name in columns
    }


def quantile_ranks(count: int, steps: int) -> list[int]:
    """Return the last rank, rounded up, of each of ``steps`` equal-sized buckets over ``count`` rows."""
    return [(step * count + steps - 1) // steps for step in range(1, steps + 1)]


def count_in_bins(
    rows: DataFrame, edges: Mapping[str, np.ndarray], group_col: str
) -> DataFrame:
    """Count the ``rows`` in each non-empty ``bin`` per ``feature`` and ``group_col``, which must be non-null.

    Missing values go in bin 0. Other values are rounded to nine decimals and go in bin ``k + 1``, where
    ``k`` is the number of edges they exceed.
    """
    bins_per_group = 2 + max(map(len, edges.values()))

    def count_partition_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            groups, group_idx = np.unique(chunk[group_col], return_inverse=True)
            for name, bin_edges in edges.items():
                values = _round_for_binning(chunk[name])
                bins = np.where(
                    np.isfinite(values), 1 + np.searchsorted(bin_edges, values), 0
                )
                counts = np.bincount(group_idx * bins_per_group + bins)
                idx = np.flatnonzero(counts)
                columns = [
                    groups[idx // bins_per_group],
                    [name] * len(idx),
                    (idx % bins_per_group).astype(np.int32),
                    counts[idx],
                ]
                yield pa.record_batch(columns, [group_col, "feature", "bin", "rows"])

    schema = f"{group_col} {rows.schema[group_col].dataType.simpleString()}, feature string, bin int, rows bigint"
    partial_counts_df = select_as_doubles(
        rows, list(edges), keep=[group_col]
    ).mapInArrow(count_partition_bins, schema)
    return partial_counts_df.groupBy(group_col, "feature", "bin").agg(
        F.sum("rows").alias("rows")
    )


def _merge_summaries(column: int, serialized: Sequence[bytes]) -> pa.Table:
    return pa.table(
        {
            "column": [column],
            "summary": [ValueCounts.merge(serialized).thinned(SUMMARY_SIZE).pack()],
        }
    )


def _value_bounds_for_ranks(
    summary: ValueCounts, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the value at each rank. ``ranks`` must be in ascending order."""
    min_ranks = ranks - math.ceil(RANK_ERROR * summary.rows)
    return np.where(
        min_ranks < 1, -np.inf, summary.at_ranks(min_ranks)
    ), summary.at_ranks(ranks)


def _round_for_binning(values: np.ndarray) -> np.ndarray:
    """Round to nine decimals so that values differing only by floating-point error share a bin."""
    with np.errstate(over="ignore"):
        return np.where(
            np.abs(values) < 2.0**53 / 1e9, np.rint(values * 1e9) / 1e9, values
        )
