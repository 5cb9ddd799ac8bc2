"""Exact running totals, ranks and lags over groups of any size.

A standard window processes each group in a single task. Here, Spark's sampling range partitioner first
splits the rows into ranges of roughly equal size by (group, order), so a large group spans many ranges.
The window runs within each range, and a carry table supplies the contributions from other ranges. Only
the first and last group of a range can cross its boundaries, so the carry table has at most two rows per
shuffle partition regardless of the data and is safe to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from offerscore.operators.joins import join_null_safe
from offerscore.session import get_shuffle_partitions
from offerscore.sources.scratch import materialize

RANGE_ID = "_range"

Ordering = Sequence[Column | str]


def assign_range_ids(
    df: DataFrame, order_by: Ordering, num_ranges: int | None = None
) -> DataFrame:
    """Range-partition the rows and add ``RANGE_ID``; rows with a lower ID sort earlier.

    Spark sizes ranges by shuffle bytes, so set ``num_ranges`` if the row count grows downstream.
    """
    partitioned_df = (
        df.repartitionByRange(num_ranges, *order_by)
        if num_ranges
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn(RANGE_ID, spark_partition_id())


def partition_by_range_id(
    df: DataFrame, order_by: Ordering, num_ranges: int | None = None
) -> DataFrame:
    """Apply ``assign_range_ids`` with one partition per range; hash partitioning the IDs would cause collisions."""
    num_partitions = num_ranges or get_shuffle_partitions(df.sparkSession)
    return assign_range_ids(df, order_by, num_ranges).repartitionById(
        num_partitions, RANGE_ID
    )


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Ordering,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each column ``c``, add ``c_running`` (inclusive running sum) and ``c_total`` (group total).

    ``order_by`` must be unique within each group; aggregate tied rows first, or use ``with_rank_totals``.
    """
    window = Window.partitionBy(RANGE_ID, *group_by).orderBy(*order_by)
    window_exprs = {
        f"{name}_running": F.sum(name).over(_running_frame(window)) for name in columns
    }
    window_exprs |= {
        f"{name}_total": F.sum(name).over(_unbounded_frame(window)) for name in columns
    }
    partitioned_df = partition_by_range_id(df, [*group_by, *order_by])
    partial_df = materialize(
        partitioned_df.withColumns(
            {**window_exprs, "_edge": row_number().over(window) == 1}
        )
    )
    total_to_running = {f"{name}_total": f"{name}_running" for name in columns}
    return _add_range_offsets(
        partial_df, partial_df.where("_edge"), group_by, total_to_running
    ).drop(RANGE_ID, "_edge")


def with_row_numbers(
    df: DataFrame, order_by: Ordering, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` (1-based row number within the group) and ``group_rows`` (group size)."""
    numbered_df = with_running_totals(
        df.withColumn("_one", lit(1)), ["_one"], order_by, group_by
    )
    return numbered_df.withColumnsRenamed(
        {"_one_running": "position", "_one_total": "group_rows"}
    ).drop("_one")


def with_rank_totals(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    row_id_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each column ``c``, add the per-group sums ``c_below``, ``c_tied`` and ``c_total``.

    These cover rows with a smaller ``value_col``, rows with an equal one (including the current row), and all rows.
    ``row_id_col`` lets a heavily tied value span multiple ranges to avoid skew.
    """
    window = Window.partitionBy(RANGE_ID, *group_by).orderBy(value_col)
    window_exprs = {
        "_edge": (row_number().over(window) == 1) | lead(RANGE_ID).over(window).isNull()
    }
    for name in columns:
        window_exprs[f"{name}_through"] = F.sum(name).over(window)
        window_exprs[f"{name}_tied"] = F.sum(name).over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        window_exprs[f"{name}_total"] = F.sum(name).over(_unbounded_frame(window))
    partial_df = materialize(
        partition_by_range_id(df, [*group_by, value_col, row_id_col]).withColumns(
            window_exprs
        )
    )
    boundary_df = partial_df.where("_edge")

    ranked_df = partial_df.withColumns(
        {f"{name}_tied_through": col(f"{name}_tied") for name in columns}
    )
    for keys, total_to_running in (
        (group_by, {f"{name}_total": f"{name}_through" for name in columns}),
        (
            [*group_by, value_col],
            {f"{name}_tied": f"{name}_tied_through" for name in columns},
        ),
    ):
        ranked_df = _add_range_offsets(
            ranked_df,
            boundary_df.select(RANGE_ID, *keys, *total_to_running).distinct(),
            keys,
            total_to_running,
        )
    below_exprs = {
        f"{name}_below": col(f"{name}_through") - col(f"{name}_tied_through")
        for name in columns
    }
    temp_cols = [
        f"{name}{suffix}"
        for name in columns
        for suffix in ("_through", "_tied_through")
    ]
    return ranked_df.withColumns(below_exprs).drop(RANGE_ID, "_edge", *temp_cols)


def with_previous_row(
    df: DataFrame, columns: Sequence[str], order_by: Ordering, group_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row."""
    window = Window.partitionBy(RANGE_ID, *group_by).orderBy(*order_by)
    row_struct = struct(*columns)
    partitioned_df = partition_by_range_id(df, [*group_by, *order_by])
    partial_df = materialize(
        partitioned_df.withColumns(
            {
                "previous": lag(row_struct).over(window),
                "_edge": lead(RANGE_ID).over(window).isNull(),
            }
        )
    )
    previous_boundary = lag(row_struct).over(
        Window.partitionBy(*group_by).orderBy(RANGE_ID)
    )
    carry_df = (
        partial_df.where("_edge")
        .select(RANGE_ID, *group_by, previous_boundary.alias("_carried"))
        .where("_carried IS NOT NULL")
    )
    joined_df = join_null_safe(
        partial_df, broadcast(carry_df), [RANGE_ID, *group_by], "left"
    )
    return joined_df.withColumn("previous", coalesce("previous", "_carried")).drop(
        RANGE_ID, "_edge", "_carried"
    )


def _add_range_offsets(
    partial_df: DataFrame,
    range_totals_df: DataFrame,
    keys: Sequence[str],
    total_to_running: Mapping[str, str],
) -> DataFrame:
    """Convert per-range partial sums to sums across all ranges that share ``keys``.

    ``range_totals_df`` has one row per range and key. ``total_to_running`` maps each per-range total column
    to the running sum column that must be offset by the totals of preceding ranges.
    """
    window = Window.partitionBy(*keys).orderBy(RANGE_ID)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs = {"_ranges": count("*").over(_unbounded_frame(window))}
    adjusted_exprs = {}
    for total_col, running_col in total_to_running.items():
        carry_exprs[f"_earlier_{total_col}"] = F.sum(total_col).over(preceding_window)
        carry_exprs[f"_whole_{total_col}"] = F.sum(total_col).over(
            _unbounded_frame(window)
        )
        adjusted_exprs[running_col] = col(running_col) + zeroifnull(
            f"_earlier_{total_col}"
        )
        adjusted_exprs[total_col] = coalesce(f"_whole_{total_col}", total_col)
    carry_df = (
        range_totals_df.withColumns(carry_exprs)
        .where("_ranges > 1")
        .select(RANGE_ID, *keys, *carry_exprs)
    )
    return (
        join_null_safe(partial_df, broadcast(carry_df), [RANGE_ID, *keys], "left")
        .withColumns(adjusted_exprs)
        .drop(*carry_exprs)
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
