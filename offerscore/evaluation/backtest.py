"""Backtest a model on historical offers using point-in-time customer data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, explode, expr, lead, lit, when

from offerscore.functions.features import MODEL_INPUTS
from offerscore.model import TreeModel
from offerscore.operators.features import build_features
from offerscore.operators.metrics import evaluate
from offerscore.operators.scoring import score_table
from offerscore.schema import KEY, TARGET

SCORERS = {"replayed": "probability", "logged": "logged_probability"}


def replay_offers(
    offers: DataFrame, snapshots: DataFrame, model: TreeModel
) -> DataFrame:
    """Join each logged offer to the inputs and score of the customer's latest snapshot as of the offer date.

    These columns are null if there is no snapshot on or before that date. Each snapshot is deduplicated by customer
    first, so it contributes at most one row per customer to the window and the join.
    """
    valid_until = lead("run_date").over(Window.partitionBy(KEY).orderBy("run_date"))
    scored_snapshots = score_table(
        build_features(snapshots, within=["run_date"]), model
    ).select(
        col(KEY).alias("known_customer"),
        col("run_date").alias("snapshot_date"),
        valid_until.alias("known_until"),
        *("record_id", "probability", "score", *MODEL_INPUTS),
    )
    label = when(col(TARGET).isin(0, 1), col(TARGET)).alias(TARGET)
    logged_offers = offers.select(
        "score_id",
        "run_date",
        KEY,
        col("probability").alias("logged_probability"),
        label,
    )
    as_of_condition = expr(
        "snapshot_date <= run_date AND (known_until IS NULL OR run_date < known_until)"
    )
    joined = logged_offers.join(
        scored_snapshots, (col(KEY) == col("known_customer")) & as_of_condition, "left"
    )
    return joined.drop("known_customer", "known_until")


def compare_scorers(replayed: DataFrame) -> DataFrame:
    """Summarize stored replayed offers per run and scorer: unmatched count, and AUC and log loss on matched offers."""
    unmatched_count = count_if(col("snapshot_date").isNull()).alias(
        "offers_without_snapshot"
    )
    coverage = replayed.groupBy("run_date").agg(
        count("*").alias("offers"), unmatched_count
    )
    stack_args = ", ".join(
        f"'{scorer}', {column}" for scorer, column in SCORERS.items()
    )
    matched = replayed.where("snapshot_date IS NOT NULL")
    stacked = matched.selectExpr(
        "run_date",
        TARGET,
        f"stack({len(SCORERS)}, {stack_args}) AS (scorer, probability)",
    )
    keys = ["run_date", "scorer"]
    metrics = evaluate(stacked, keys).select(
        *keys, "evaluation_rows", "roc_auc", "log_loss"
    )
    return coverage.withColumn("scorer", explode(lit(list(SCORERS)))).join(
        metrics, keys, "left"
    )
