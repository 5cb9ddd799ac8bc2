"""Exact metrics for how well probabilities rank responders above non-responders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, try_divide

from offerscore.functions.common import ratio_or_zero, integer_divide
from offerscore.operators.metrics import class_counts, labelled
from offerscore.operators.ordered import with_running_totals, with_row_numbers
from offerscore.schema import KEY


def compute_curve_points(scored: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall curves, with one point per distinct probability among labelled rows."""
    true_positive = col("responders_running")
    false_positive = col("non_responders_running")
    return _cumulative_class_counts(scored, []).select(
        col("probability").alias("threshold"),
        true_positive.alias("true_positive"),
        false_positive.alias("false_positive"),
        ratio_or_zero(true_positive, col("responders_total")).alias("recall"),
        ratio_or_zero(false_positive, col("non_responders_total")).alias(
            "false_positive_rate"
        ),
        (true_positive / (true_positive + false_positive)).alias("precision"),
    )


def compute_ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC, Gini, Kolmogorov-Smirnov statistic and average precision; null unless both classes are present."""
    formulas = {
        "roc_auc": "sum(responders * (1 - try_divide(non_responders_running - non_responders / 2,"
        " non_responders_total))) / nullif(sum(responders), 0)",
        "ks": "max(abs(try_divide(responders_running, responders_total)"
        " - try_divide(non_responders_running, non_responders_total)))",
        "average_precision": "sum(responders * (responders_running / (responders_running + non_responders_running)))"
        " / nullif(sum(responders), 0)",
    }
    metrics = (
        _cumulative_class_counts(scored, by)
        .groupBy(*by)
        .agg(
            F.sum(col("responders") + col("non_responders")).alias("evaluation_rows"),
            F.sum("responders").alias("responders"),
            *(expr(formula).alias(name) for name, formula in formulas.items()),
        )
    )
    return metrics.selectExpr(
        *by,
        "evaluation_rows",
        "responders",
        "roc_auc",
        "2 * roc_auc - 1 AS gini",
        "ks",
        "if(roc_auc IS NULL, NULL, average_precision) AS average_precision",
    )


def gains_table(scored: DataFrame, by: Sequence[str] = ("run_date",)) -> DataFrame:
    """Compute response rate, lift and cumulative gain by probability decile, breaking ties by lowest customer ID."""
    ranked = with_row_numbers(
        labelled(scored).select(*by, KEY, "probability", "label"),
        [desc("probability"), KEY],
        by,
    )
    decile = (1 + integer_divide(10 * (col("position") - 1), col("group_rows"))).cast(
        "int"
    )
    decile_stats = ranked.groupBy(*by, decile.alias("decile")).agg(
        count("*").alias("customers"),
        F.sum("label").alias("responders"),
        F.min("probability").alias("probability_min"),
    )
    group_window = Window.partitionBy(*by)
    total_responders = F.sum("responders").over(group_window)
    response_rate = col("responders") / col("customers")
    return decile_stats.withColumns(
        {
            "response_rate": response_rate,
            "lift": try_divide(
                response_rate, total_responders / F.sum("customers").over(group_window)
            ),
            "cumulative_gain": try_divide(
                F.sum("responders").over(group_window.orderBy("decile")),
                total_responders,
            ),
        }
    )


def _cumulative_class_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts per distinct probability, with running totals in descending probability order."""
    counts = class_counts(labelled(scored), [*by, "probability"])
    return with_running_totals(
        counts, ["responders", "non_responders"], [desc("probability")], by
    )
