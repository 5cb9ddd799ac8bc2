"""Measure campaign uplift by comparing treated customers with similarly scored controls."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from offerscore.functions.scores import score_band
from offerscore.operators.records import get_latest_rows, drop_null_keys
from offerscore.operators.runs import assign_events_to_runs
from offerscore.schema import KEY, RESPONSE_WINDOW_DAYS


def assign_unscored_as_controls(scores: DataFrame, run_dates: list[date]) -> DataFrame:
    """Return all previously scored customers for each run date, flagged ``in_control`` if that run did not score them.

    ``score_band`` comes from their latest prior score. Scores are first deduplicated by customer and run.
    """
    latest_scores = get_latest_rows(
        drop_null_keys(scores), [KEY, "run_date"], ["score_id"]
    )
    next_score_date = lead("run_date").over(Window.partitionBy(KEY).orderBy("run_date"))

    def is_in_score_interval(day: Column) -> Column:
        return (day > col("run_date")) & (day <= coalesce("scored_again", day))

    covered_dates = F.filter(lit(run_dates).cast("array<date>"), is_in_score_interval)
    return (
        latest_scores.withColumn("scored_again", next_score_date)
        .withColumn("run_date", explode(covered_dates))
        .withColumns(
            {
                "score_band": score_band(col("score")),
                "in_control": expr("NOT run_date <=> scored_again"),
            }
        )
        .select("run_date", KEY, "score_band", "in_control")
    )


def compute_holdout_uplift(
    assignments: DataFrame,
    events: DataFrame,
    run_dates: list[date],
    window_days: int = RESPONSE_WINDOW_DAYS,
) -> DataFrame:
    """Compute group sizes, responder counts, and response and deposit uplift per run and score band.

    ``assignments`` has one row per run and customer with ``score_band`` and ``in_control``. Its ``run_date`` is one
    of ``run_dates``, and may be omitted if there is only one, as in a control group assignment. Events are
    pre-aggregated by run and customer to avoid hot keys in the join.
    """
    if "run_date" not in assignments.columns:
        [run_date] = run_dates
        assignments = assignments.withColumn("run_date", lit(run_date))
    responses = (
        drop_null_keys(events)
        .select("response_id", KEY, "responded_at", "deposit_amount")
        .distinct()
    )
    grouped = assign_events_to_runs(
        responses, "responded_at", run_dates, window_days
    ).groupBy("run_date", KEY)
    outcomes = assignments.join(
        grouped.agg(zeroifnull(F.sum("deposit_amount")).alias("paid")),
        ["run_date", KEY],
        "left",
    )

    agg_exprs, group_stats = [], {}
    for group, predicate in {
        "offered": "NOT in_control",
        "held_out": "in_control",
    }.items():
        agg_exprs += [
            f"count_if({predicate}) AS {group}",
            f"count(paid) FILTER (WHERE {predicate}) AS {group}_responders",
            f"double(zeroifnull(sum(paid) FILTER (WHERE {predicate}))) AS {group}_paid",
        ]
        rate = try_divide(f"{group}_responders", group)
        group_stats[group] = (
            rate,
            try_divide(rate * (1 - rate), group),
            try_divide(f"{group}_paid", group),
        )
    (rate, variance, mean_deposit), (
        control_rate,
        control_variance,
        control_mean_deposit,
    ) = group_stats.values()

    uplift = rate - control_rate
    run_window = Window.partitionBy("run_date")
    weight = when(uplift.isNotNull(), col("offered"))
    band_totals = outcomes.groupBy("run_date", "score_band").agg(*map(expr, agg_exprs))
    return band_totals.select(
        *(
            "run_date",
            "score_band",
            "offered",
            "held_out",
            "offered_responders",
            "held_out_responders",
        ),
        uplift.alias("uplift"),
        sqrt(variance + control_variance).alias("std_error"),
        (mean_deposit - control_mean_deposit).alias("deposit_uplift"),
        (
            F.sum(weight * uplift).over(run_window) / F.sum(weight).over(run_window)
        ).alias("run_uplift"),
    )
