"""Fill the unknown labels of stored scoring runs from the responses that came in afterwards."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from offerscore.operators.runs import collect_run_dates, assign_events_to_runs
from offerscore.schema import KEY, RESPONSE_WINDOW_DAYS, TARGET
from offerscore.sources.dated_store import DatedStore
from offerscore.sources.scratch import materialize

_LABEL_TYPES = {"responses": "bigint", TARGET: "double", "label_source": "string"}


def read_labels(score_store: DatedStore) -> DataFrame:
    """Read the stored scores, adding nulls for label columns that do not exist until the first merge."""
    scores = score_store.read_all()
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in _LABEL_TYPES.items()
        if name not in scores.columns
    }
    return scores.withColumns(missing_cols)


def merge_late_labels(
    score_store: DatedStore,
    events: DataFrame,
    as_of: date,
    window_days: int = RESPONSE_WINDOW_DAYS,
) -> list[date]:
    """Update the labels of stored scoring runs, and return the run dates that were rewritten.

    ``events`` must contain all responses known at the start of ``as_of``. ``label_source`` is ``logged``
    (recorded with the score), ``response`` (a response within the window), ``silence`` (the window closed
    with no response) or ``pending`` (still open). Each merge recomputes all labels except logged ones.
    """
    score_store.finish_rewrites()
    response_counts = materialize(
        _count_responses_per_run(events, score_store.dates(), window_days)
    )

    source = (
        when(
            col(TARGET).isin(0, 1)
            & (coalesce("label_source", lit("logged")) == "logged"),
            "logged",
        )
        .when(col("_found") > 0, "response")
        .when(date_add("run_date", window_days) <= lit(as_of), "silence")
        .otherwise("pending")
    )
    label = expr(
        f"CASE label_source WHEN 'logged' THEN {TARGET} WHEN 'response' THEN 1D WHEN 'silence' THEN 0D END"
    )
    merged = (
        read_labels(score_store)
        .join(response_counts, ["run_date", KEY], "left")
        .withColumns(
            {
                "_before": struct(*_LABEL_TYPES),
                "responses": zeroifnull("_found"),
                "label_source": source,
            }
        )
        .withColumn(TARGET, label)
    )
    changed_dates = collect_run_dates(
        merged.where(~struct(*_LABEL_TYPES).eqNullSafe(col("_before")))
    )
    score_store.rewrite(merged.drop("_before", "_found"), changed_dates)
    return changed_dates


def _count_responses_per_run(
    events: DataFrame, run_dates: Sequence[date], window_days: int
) -> DataFrame:
    """Count each customer's distinct responses in each run's window, as ``_found``.

    Events are joined to runs through a calendar of (run, day) pairs and aggregated before the join to scores,
    so even a customer with many events contributes only one row per run to that join.
    """
    run_events = assign_events_to_runs(
        events.where(col(KEY).isNotNull()), "responded_at", run_dates, window_days
    )
    return run_events.groupBy("run_date", KEY).agg(
        count_distinct("response_id").alias("_found")
    )
