"""Order and align run dates in tables that contain multiple runs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from offerscore.schema import KEY
from offerscore.sources.tables import local_table


def collect_run_dates(runs_df: DataFrame) -> list[date]:
    """Collect the sorted distinct run dates. Safe for large tables, as there is at most one per calendar day."""
    return sorted(
        row.run_date for row in runs_df.select("run_date").distinct().collect()
    )


def assign_events_to_runs(
    events_df: DataFrame, time_col: str, run_dates: Sequence[date], window_days: int
) -> DataFrame:
    """Join each event to every ``run_date`` whose window of ``window_days`` days contains its ``time_col``."""
    days = [
        (run_date, run_date + timedelta(offset))
        for run_date in run_dates
        for offset in range(window_days)
    ]
    calendar_df = local_table(events_df.sparkSession, days, "run_date date, _day date")
    return events_df.join(
        broadcast(calendar_df), col(time_col).cast("date") == col("_day")
    ).drop("_day")


def with_run_order(runs_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Add ``run_no``, ``previous_run_date`` and ``next_run_date`` based on the sorted ``run_dates``."""
    padded_dates = [None, *run_dates, None]
    calendar_df = local_table(
        runs_df.sparkSession,
        [
            (day, run_no, padded_dates[run_no - 1], padded_dates[run_no + 1])
            for run_no, day in enumerate(run_dates, 1)
        ],
        "run_date date, run_no int, previous_run_date date, next_run_date date",
    )
    return runs_df.join(broadcast(calendar_df), "run_date")


def compute_run_transitions(
    runs_df: DataFrame, state_cols: Sequence[str], run_dates: Sequence[date]
) -> DataFrame:
    """Return each customer's state in consecutive runs as ``before`` and ``after`` structs.

    A struct is null if the customer is absent from that run; the first run produces no rows. ``runs_df``
    must be unique per customer and run date, which bounds each window partition by the number of runs.
    """
    window = Window.partitionBy(KEY).orderBy("run_date")
    state = struct(*state_cols)
    in_previous_run = lag("run_no").over(window) == col("run_no") - 1
    in_next_run = lead("run_no").over(window).eqNullSafe(col("run_no") + 1)
    lagged_df = with_run_order(runs_df, run_dates).withColumns(
        {
            "_before": when(in_previous_run, lag(state).over(window)),
            "_stays": in_next_run,
        }
    )

    field_names = ("run_date", "previous_run_date", "before", "after")
    current_row = (col("run_date"), col("previous_run_date"), col("_before"), state)
    exit_row = (
        when(~col("_stays"), col("next_run_date")),
        col("run_date"),
        state,
        lit(None),
    )
    transitions = [
        struct(*(value.alias(name) for name, value in zip(field_names, row)))
        for row in (current_row, exit_row)
    ]
    return lagged_df.select(KEY, inline(array(*transitions))).where(
        "run_date IS NOT NULL AND previous_run_date IS NOT NULL"
    )
