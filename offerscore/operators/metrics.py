"""Exact evaluation metrics for scored rows, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from offerscore.functions.metrics import (
    CONFUSION_COUNTS,
    validate_label,
    classification_rates,
    log_loss_term,
)
from offerscore.functions.parsing import as_double
from offerscore.functions.scores import DEFAULT_SCALE
from offerscore.operators.joins import join_null_safe
from offerscore.operators.ordered import RANGE_ID, partition_by_range_id
from offerscore.schema import TARGET

# Possible values of evaluation_status in the stored metrics.
STATUS_NO_TARGET = (
    "Target column not available. Only operational scoring metrics calculated."
)
STATUS_NO_LABELS = "Target column exists but contains no non-null values."
STATUS_COMPLETED = "Completed"

METRIC_TYPES = {
    "row_count": "bigint",
    **dict.fromkeys(("score_min", "score_max", "score_mean", "score_median"), "double"),
    **dict.fromkeys(
        ("probability_min", "probability_max", "probability_mean", "prediction_rate"),
        "double",
    ),
    "evaluation_rows": "bigint",
    **dict.fromkeys(
        ("accuracy", "precision", "recall", "f1", "roc_auc", "log_loss"), "double"
    ),
    **dict.fromkeys(CONFUSION_COUNTS, "bigint"),
    "actual_response_rate": "double",
    "evaluation_status": "string",
}
METRICS = tuple(METRIC_TYPES)


def with_label(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Add the target as the integer column ``label``, null where it is unknown."""
    return df.withColumn("label", _label_column(df, target))


def labelled(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Add the ``label`` column and drop rows where it is null."""
    return with_label(df, target).where("label IS NOT NULL")


def class_counts(labelled_df: DataFrame, group_by: Sequence[str | Column]) -> DataFrame:
    """Count ``responders`` and ``non_responders`` in each group of labelled rows."""
    label = col("label")
    return labelled_df.groupBy(*group_by).agg(
        count_if(label == 1).alias("responders"),
        count_if(label == 0).alias("non_responders"),
    )


def roc_auc(
    labelled_df: DataFrame, group_by: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute the exact ``roc_auc`` per group. Ties count as half; the result is null unless both classes occur.

    Tied scores are aggregated before the first shuffle, and the distinct scores are range-partitioned
    evenly. A responder outranks the lower-scored non-responders in its own range and all those in lower
    ranges, so no task needs to hold an entire group.
    """
    return auc_of_cells(
        partition_by_range_id(
            class_counts(labelled_df, [*group_by, score_col]), [*group_by, score_col]
        ),
        group_by,
        score_col,
    )


def auc_of_cells(
    counts_df: DataFrame, group_by: Sequence[str], score_col: str
) -> DataFrame:
    """Compute ``roc_auc`` from class counts per group and score. A lower ``RANGE_ID`` must hold lower scores."""
    window = (
        Window.partitionBy(RANGE_ID, *group_by)
        .orderBy(score_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    negatives_below = F.sum("non_responders").over(window) - col("non_responders") / 2
    range_totals_df = (
        counts_df.withColumn("wins", col("responders") * negatives_below)
        .groupBy(RANGE_ID, *group_by)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("responders", "non_responders", "wins")
            )
        )
    )
    return range_totals_df.groupBy(*group_by).agg(auc_from_ranges().alias("roc_auc"))


def auc_from_ranges() -> Column:
    """Return an aggregate expression that computes the AUC from one row per ``RANGE_ID``.

    Each row holds ``responders``, ``non_responders`` and ``wins`` (concordant pairs within the range,
    with ties counting as half).
    """
    concordant_pairs = aggregate(
        array_sort(
            collect_list(struct(RANGE_ID, "responders", "non_responders", "wins"))
        ),
        F.expr("struct(0D AS wins, 0D AS below)"),
        lambda acc, x: struct(
            (acc["wins"] + x["wins"] + x["responders"] * acc["below"]).alias("wins"),
            (acc["below"] + x["non_responders"]).alias("below"),
        ),
    )["wins"]
    return try_divide(
        concordant_pairs, F.sum("responders").cast("double") * F.sum("non_responders")
    )


def aggregate_by_score(
    scored_df: DataFrame, group_by: Sequence[str] = (), target: str = TARGET
) -> DataFrame:
    """Compute the partial aggregates per group and score needed for every metric except AUC.

    A scale has few distinct scores, so the aggregates stay small enough to serve as streaming state. Missing
    ``score``, ``probability``, ``prediction`` and target columns are treated as null.
    """
    score, probability, prediction = (
        col(name) if name in scored_df.columns else lit(None).cast("double")
        for name in ("score", "probability", "prediction")
    )
    inputs_df = scored_df.select(
        *group_by,
        score.alias("score"),
        probability.alias("probability"),
        prediction.alias("prediction"),
        _label_column(scored_df, target).alias("label"),
    )
    label = col("label")
    probability = col("probability")
    confusion_code = 2 * label + coalesce(
        "prediction", DEFAULT_SCALE.prediction(probability)
    )
    return inputs_df.groupBy(*group_by, "score").agg(
        count("*").alias("rows"),
        F.min("probability").alias("probability_min"),
        F.max("probability").alias("probability_max"),
        *(
            F.sum(name).alias(f"{name}_sum")
            for name in ("probability", "prediction", "label")
        ),
        *(
            count(name).alias(f"{name}_rows")
            for name in ("probability", "prediction", "label")
        ),
        F.sum(log_loss_term(label, probability)).alias("loss_sum"),
        *(
            F.sum((confusion_code == code).cast("int")).alias(name)
            for code, name in enumerate(CONFUSION_COUNTS)
        ),
    )


def summarize_score_aggregates(
    aggregates_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute every metric except AUC and status. Label-dependent metrics are null when there are no labels."""
    metric_exprs = {
        "row_count": "coalesce(sum(rows), 0)",
        "score_min": "double(min(score))",
        "score_max": "double(max(score))",
        "score_mean": "sum(double(score) * rows) / sum(rows) FILTER (WHERE score IS NOT NULL)",
        "score_median": "percentile(score, 0.5D, rows)",
        "probability_min": "double(min(probability_min))",
        "probability_max": "double(max(probability_max))",
        "probability_mean": "try_divide(sum(probability_sum), sum(probability_rows))",
        "prediction_rate": "try_divide(sum(prediction_sum), sum(prediction_rows))",
        "evaluation_rows": "sum(label_rows) FILTER (WHERE label_rows > 0)",
        "log_loss": "if(sum(label_sum) BETWEEN 1 AND sum(label_rows) - 1, sum(loss_sum) / sum(label_rows), NULL)",
        **{name: f"sum({name})" for name in CONFUSION_COUNTS},
        "actual_response_rate": "try_divide(sum(label_sum), sum(label_rows))",
    }
    totals_df = aggregates_df.groupBy(*group_by).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items())
    )
    return totals_df.withColumns(classification_rates())


def evaluate(
    scored_df: DataFrame, group_by: Sequence[str] = (), target: str = TARGET
) -> DataFrame:
    """Compute all ``METRICS``, returning one row per group or a single row if ``group_by`` is empty.

    The input is scanned twice, so pass a materialized DataFrame to avoid recomputing the scores.
    A non-null label other than 0 or 1 fails the job.
    """
    metrics_df = summarize_score_aggregates(
        aggregate_by_score(scored_df, group_by, target), group_by
    )
    if target not in scored_df.columns or "probability" not in scored_df.columns:
        metrics_df = metrics_df.withColumn("roc_auc", lit(None).cast("double"))
    elif group_by:
        metrics_df = join_null_safe(
            metrics_df, roc_auc(labelled(scored_df, target), group_by), group_by, "left"
        )
    else:
        metrics_df = metrics_df.withColumn(
            "roc_auc", roc_auc(labelled(scored_df, target)).scalar()
        )
    unlabelled_status = (
        STATUS_NO_LABELS if target in scored_df.columns else STATUS_NO_TARGET
    )
    status = when(col("evaluation_rows").isNull(), unlabelled_status).otherwise(
        STATUS_COMPLETED
    )
    return metrics_df.withColumn("evaluation_status", status).select(
        *group_by, *METRICS
    )


def _label_column(df: DataFrame, target: str) -> Column:
    if target not in df.columns:
        return lit(None).cast("int")
    return validate_label(as_double(target, df.schema[target].dataType))
