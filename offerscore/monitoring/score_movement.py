"""Customer-level score changes across scoring runs.

A customer is scored at most once per run, so every window here is bounded by the number of runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    row_number,
    when,
    zeroifnull,
)

from offerscore.functions.scores import score_band
from offerscore.operators.runs import collect_run_dates, compute_run_transitions
from offerscore.schema import KEY


def compute_band_migration(scores_df: DataFrame) -> DataFrame:
    """Count customers per score band transition between consecutive runs. Band 0 means absent from the run."""
    previous_score = col("before.score")
    current_score = col("after.score")
    transitions_df = (
        compute_run_transitions(scores_df, ["score"], collect_run_dates(scores_df))
        .groupBy(
            "run_date",
            zeroifnull(score_band(previous_score)).alias("from_band"),
            zeroifnull(score_band(current_score)).alias("to_band"),
        )
        .agg(
            count("*").alias("customers"),
            avg(current_score - previous_score).alias("mean_score_change"),
        )
    )
    share = col("customers") / F.sum("customers").over(
        Window.partitionBy("run_date", "from_band")
    )
    return transitions_df.select(
        "run_date",
        "from_band",
        "to_band",
        "customers",
        share.alias("share"),
        "mean_score_change",
    )


def compute_score_trends(scores_df: DataFrame) -> DataFrame:
    """Compute the score change, three-score moving average and positive prediction streak per customer and run."""
    customer_window = Window.partitionBy(KEY).orderBy("run_date")
    last_negative_index = F.max(when(col("prediction") == 0, col("visit"))).over(
        customer_window
    )
    return scores_df.withColumn("visit", row_number().over(customer_window)).select(
        KEY,
        "run_date",
        "score",
        (col("score") - lag("score").over(customer_window)).alias("score_change"),
        datediff("run_date", lag("run_date").over(customer_window)).alias(
            "days_since_previous"
        ),
        avg("score").over(customer_window.rowsBetween(-2, 0)).alias("mean_last_three"),
        (col("visit") - coalesce(last_negative_index, lit(0))).alias("positive_streak"),
    )
