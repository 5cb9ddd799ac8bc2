"""Streaming offer feedback: response matching and running metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from offerscore.operators.metrics import summarize_score_aggregates, aggregate_by_score
from offerscore.operators.records import drop_null_keys
from offerscore.operators.scoring import with_decisions
from offerscore.schema import KEY, RESPONSE_WINDOW_DAYS
from offerscore.sources.keyed_table import KeyedTable
from offerscore.streaming.redelivery import deduplicate_stream


def match_responses(
    scores_df: DataFrame,
    responses_df: DataFrame,
    output_path: str,
    window_days: int = RESPONSE_WINDOW_DAYS,
    num_salts: int = 4,
) -> DataStreamWriter:
    """Join each score to the customer's responses within its window and append the matches, in any arrival order.

    Responses may be redelivered; each score must arrive exactly once. Any customer can become a hot key, so all
    responses are distributed across state partitions by a ``window_days``-long period and one of ``num_salts`` salts.
    Each score is replicated to every salt of the one or two periods that its window overlaps. Neither
    ``window_days`` nor ``num_salts`` may change for an existing checkpoint.
    """

    def to_period(day: Column) -> Column:
        return floor(unix_date(day) / window_days)

    periods = sequence(
        to_period(col("run_date")), to_period(date_add("run_date", window_days - 1))
    )
    salted_scores_df = (
        drop_null_keys(scores_df)
        .select(
            "score_id", KEY, "run_date", "probability", explode(periods).alias("period")
        )
        .withColumn("salt", explode(lit(list(range(num_salts)))))
    )
    dated_df = drop_null_keys(responses_df).selectExpr(
        "response_id", KEY, "date(responded_at) AS day", "deposit_amount"
    )
    salted_responses_df = deduplicate_stream(
        dated_df.where("day IS NOT NULL"), "response_id"
    ).withColumns(
        {
            "period": to_period(col("day")),
            "salt": pmod(xxhash64("response_id"), lit(num_salts)).cast("int"),
        }
    )
    matched_df = (
        salted_scores_df.join(salted_responses_df, [KEY, "period", "salt"])
        .withColumn("days_to_response", datediff("day", "run_date"))
        .where(col("days_to_response").between(0, window_days - 1))
        .select(
            "score_id",
            "response_id",
            KEY,
            "days_to_response",
            "probability",
            "deposit_amount",
        )
    )
    return matched_df.writeStream.format("parquet").option("path", output_path)


def publish_running_metrics(
    scores_df: DataFrame, target: KeyedTable
) -> DataStreamWriter:
    """Publish exact cumulative metrics after each micro-batch, grouped by the target table's keys.

    State holds one aggregate per group and score, so it does not grow with the row count.
    """
    aggregates_df = aggregate_by_score(with_decisions(scores_df), target.keys)

    def process_batch(totals_df: DataFrame, batch_id: int) -> None:
        target.replace(
            summarize_score_aggregates(totals_df, target.keys).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
        )

    return aggregates_df.writeStream.outputMode("complete").foreachBatch(process_batch)
