"""Score cutoff analysis and probability calibration metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    expr,
    row_number,
    zeroifnull,
)

from offerscore.functions.metrics import classification_rates
from offerscore.functions.scores import DEFAULT_SCALE, ScoreScale, probability_bin
from offerscore.operators.metrics import labelled, aggregate_by_score


def sweep_cutoffs(scored: DataFrame, scale: ScoreScale = DEFAULT_SCALE) -> DataFrame:
    """Compute the confusion matrix and its rates at every cutoff on the scale; ``is_best`` flags the highest F1.

    Rows are pre-aggregated by score, so the window input is bounded by the size of the scale.
    """
    score_counts = aggregate_by_score(scored).selectExpr(
        "int(score) AS cutoff",
        "rows",
        "label_sum AS responders",
        "label_rows - label_sum AS non_responders",
    )
    cutoffs = scored.sparkSession.range(
        scale.low, scale.high + 1, numPartitions=1
    ).selectExpr("int(id) AS cutoff")
    at_or_above_window = Window.orderBy(desc("cutoff"))
    below_window = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    counts = {
        "selected_rows": F.sum("rows").over(at_or_above_window),
        "true_negative": F.sum("non_responders").over(below_window),
        "false_positive": F.sum("non_responders").over(at_or_above_window),
        "false_negative": F.sum("responders").over(below_window),
        "true_positive": F.sum("responders").over(at_or_above_window),
    }
    return (
        cutoffs.join(
            broadcast(score_counts.where(col("cutoff").between(scale.low, scale.high))),
            "cutoff",
            "left",
        )
        .select(
            "cutoff", *(zeroifnull(count).alias(name) for name, count in counts.items())
        )
        .withColumns(classification_rates())
        .withColumn(
            "is_best",
            row_number().over(Window.orderBy(desc("f1"), desc("cutoff"))) == 1,
        )
    )


def build_calibration_table(
    scored: DataFrame, by: Sequence[str] = ("run_date",)
) -> DataFrame:
    """Compare predicted and actual response rates by bin, with the Brier score and calibration error per group."""
    bin_stats = (
        labelled(scored)
        .groupBy(*by, probability_bin(col("probability")).alias("bin"))
        .agg(
            F.count("*").alias("evaluation_rows"),
            avg("probability").alias("probability_mean"),
            avg("label").alias("response_rate"),
            expr("sum((probability - label) * (probability - label)) AS squared_error"),
        )
    )
    group_window = Window.partitionBy(*by)
    total_rows = F.sum("evaluation_rows").over(group_window)
    weighted_error = col("evaluation_rows") * F.abs(
        col("probability_mean") - col("response_rate")
    )
    return bin_stats.withColumns(
        {
            "brier_score": F.sum("squared_error").over(group_window) / total_rows,
            "calibration_error": F.sum(weighted_error).over(group_window) / total_rows,
        }
    ).drop("squared_error")
