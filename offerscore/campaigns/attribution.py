"""Last-touch attribution of each response to the customer's latest preceding score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    struct,
)

from offerscore.functions.parsing import clean_category
from offerscore.functions.scores import score_band
from offerscore.schema import KEY, RESPONSE_WINDOW_DAYS


def aggregate_attributed_responses(
    events: DataFrame, scores: DataFrame, window_days: int = RESPONSE_WINDOW_DAYS
) -> DataFrame:
    """Aggregate responses and deposits by customer, day and channel, with the attributed run and score in ``credited``.

    The struct is null if the lookback window has no score. Redelivered events are deduplicated. Runs start
    at midnight, so attribution depends only on the day: events are pre-aggregated by customer and day, and
    each customer's scores are collected into one small array. Neither side of the join has a hot key.
    """
    responses = events.select(
        "response_id", KEY, "responded_at", "response_channel", "deposit_amount"
    ).distinct()
    seconds_into_day = "CAST(responded_at - CAST(date(responded_at) AS timestamp_ntz) AS decimal(11, 6))"
    day = col("responded_at").cast("date")
    channel = clean_category("response_channel")
    daily_totals = responses.groupBy(
        KEY, day.alias("day"), channel.alias("response_channel")
    ).agg(
        count("*").alias("responses"),
        F.sum("deposit_amount").alias("deposits"),
        expr(f"double(sum({seconds_into_day})) / 86400 AS part_days"),
    )
    offers = scores.groupBy(KEY).agg(
        collect_list(struct("run_date", "score")).alias("offers")
    )
    open_offers = F.filter(
        "offers",
        lambda offer: datediff("day", offer["run_date"]).between(0, window_days - 1),
    )
    return (
        daily_totals.join(offers, KEY, "left")
        .withColumn("credited", array_max(open_offers))
        .drop("offers")
    )


def attribute_responses(
    events: DataFrame, scores: DataFrame, window_days: int = RESPONSE_WINDOW_DAYS
) -> DataFrame:
    """Aggregate responses, customers, deposits and mean delay by run, score band and channel.

    Unattributed responses have a null run date and score band.
    """
    total_delay_days = expr("responses * datediff(day, credited.run_date) + part_days")
    return (
        aggregate_attributed_responses(events, scores, window_days)
        .groupBy(
            "credited.run_date",
            score_band(col("credited.score")).alias("score_band"),
            "response_channel",
        )
        .agg(
            F.sum("responses").alias("responses"),
            count_distinct(KEY).alias("customers"),
            expr("CAST(coalesce(sum(deposits), 0) AS decimal(24, 2)) AS deposit_total"),
            (F.sum(total_delay_days) / F.sum("responses")).alias(
                "mean_days_to_response"
            ),
        )
    )
