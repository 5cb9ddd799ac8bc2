"""Net value and time-to-response analysis of past offers."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    product,
    row_number,
    when,
    zeroifnull,
)

from offerscore.campaigns.attribution import aggregate_attributed_responses
from offerscore.functions.common import ratio_or_zero
from offerscore.functions.scores import DEFAULT_SCALE, ScoreScale, score_band
from offerscore.operators.joins import join_reports_by_key
from offerscore.operators.records import drop_null_keys
from offerscore.schema import KEY, RESPONSE_WINDOW_DAYS


def compute_value_by_cutoff(
    events: DataFrame,
    scores: DataFrame,
    as_of: date,
    contact_cost: Decimal,
    deposit_margin: Decimal,
    window_days: int = RESPONSE_WINDOW_DAYS,
    scale: ScoreScale = DEFAULT_SCALE,
) -> DataFrame:
    """Compute the net value of offers at or above each score, to choose a cutoff by profit rather than F1.

    ``net_value`` is the margin on attributed deposits minus contact costs, and ``is_best`` flags the maximum.
    Only offers whose window closed by ``as_of`` are included. Returns one row for each score on the scale.
    """
    last_closed_date = lit(as_of - timedelta(window_days))
    offers = scores.where(col("run_date") <= last_closed_date).select(
        "score", lit(1).alias("offers")
    )
    attributed = aggregate_attributed_responses(events, scores, window_days).select(
        "credited.*", "responses", "deposits"
    )
    metric_cols = ("offers", "responses", "deposits")
    cumulative_window = Window.orderBy(desc("cutoff"))
    totals_by_score = (
        offers.unionByName(
            attributed.where(col("run_date") <= last_closed_date),
            allowMissingColumns=True,
        )
        .groupBy(col("score").cast("int").alias("cutoff"))
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    return (
        join_reports_by_key("cutoff", range(scale.low, scale.high + 1), totals_by_score)
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(cumulative_window))
                for name in metric_cols
            }
        )
        .withColumn(
            "net_value",
            (col("deposits") * deposit_margin - col("offers") * contact_cost).cast(
                "double"
            ),
        )
        .withColumn(
            "is_best",
            row_number().over(Window.orderBy(desc("net_value"), desc("cutoff"))) == 1,
        )
    )


def estimate_response_delays(
    events: DataFrame,
    scores: DataFrame,
    as_of: date,
    window_days: int = RESPONSE_WINDOW_DAYS,
) -> DataFrame:
    """Estimate the cumulative response rate by score band and day, to show how soon a run can be evaluated.

    Uses the Kaplan-Meier estimator: an offer is at risk until its first response, or until censored by the customer's
    next offer, the end of its window or ``as_of``. Each band with offers has a row for every day. Events are first
    deduplicated by customer and day, so the number of days bounds each customer's window partition.
    """
    offers = scores.select(
        KEY, col("run_date").alias("day"), score_band(col("score")).alias("score_band")
    )
    responses = (
        drop_null_keys(events).selectExpr(KEY, "date(responded_at) AS day").distinct()
    )
    timeline = offers.unionByName(responses, allowMissingColumns=True).where(
        col("day") < lit(as_of)
    )

    is_response = col("score_band").isNull()
    customer_window = Window.partitionBy(KEY).orderBy("day", is_response)
    gap_days = datediff(coalesce(lead("day").over(customer_window), lit(as_of)), "day")
    has_response = lead(is_response, default=False).over(customer_window) & (
        gap_days < window_days
    )
    last_open_day = when(has_response, gap_days).otherwise(
        least(gap_days, lit(window_days)) - 1
    )
    daily_counts = (
        timeline.withColumns(
            {"answered": has_response, "days_since_offer": last_open_day}
        )
        .where(~is_response)
        .groupBy("score_band", "days_since_offer")
        .agg(count("*").alias("ended"), count_if("answered").alias("responses"))
        .groupBy("score_band")
        .agg(
            expr(
                "map_from_entries(collect_list((days_since_offer, (ended, responses)))) AS by_day"
            )
        )
        .withColumn("days_since_offer", explode(lit(list(range(window_days)))))
        .withColumns(
            {
                name: expr(f"zeroifnull(by_day[days_since_offer].{name})")
                for name in ("ended", "responses")
            }
        )
    )

    band_window = Window.partitionBy("score_band").orderBy("days_since_offer")
    open_offers = F.sum("ended").over(
        band_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    survival_prob = product(
        1 - ratio_or_zero(col("responses"), col("open_offers"))
    ).over(band_window)
    risk_table = daily_counts.select(
        "score_band", "days_since_offer", open_offers.alias("open_offers"), "responses"
    )
    return risk_table.withColumn("answered_share", 1 - survival_prob)
