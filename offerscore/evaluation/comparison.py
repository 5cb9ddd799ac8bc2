"""Champion-challenger comparison of model versions on the same customers."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    explode_outer,
    expr,
    when,
)

from offerscore.model import PRODUCTION_VERSION, TreeModel
from offerscore.operators.joins import join_reports_by_key
from offerscore.operators.metrics import evaluate, labelled
from offerscore.operators.ordered import with_rank_totals
from offerscore.operators.scoring import with_margins, with_outcomes
from offerscore.schema import KEY, TARGET
from offerscore.sources.metrics_json import write_reports
from offerscore.sources.scratch import materialize
from offerscore.sources.tables import write_table


def compare_models(
    features: DataFrame,
    models: Sequence[TreeModel],
    output_dir: str,
    champion: str = PRODUCTION_VERSION,
) -> DataFrame:
    """Write each model's scores and metrics under ``output_dir`` and return the metrics per model.

    ``agreement_rate`` is the fraction of customers for whom a model's prediction matches the champion's.
    """
    _require_champion(models, champion)
    champion_scored = with_outcomes(
        with_margins(features, models).withColumn(
            "prediction_margin", col("margins")[champion]
        )
    )
    # A plain explode would make Spark infer a filter on the margins and evaluate every tree twice.
    model_margins = champion_scored.select(
        KEY,
        TARGET,
        col("prediction").alias("champion_prediction"),
        explode_outer("margins").alias("model_version", "prediction_margin"),
    )
    stored_scores = write_table(
        with_outcomes(model_margins),
        f"{output_dir}/scores",
        partition_by=["model_version"],
    )
    matches_champion = expr("int(prediction = champion_prediction)")
    agreement = stored_scores.groupBy("model_version").agg(
        avg(matches_champion).alias("agreement_rate")
    )
    return write_reports(
        evaluate(stored_scores, ["model_version"]).join(
            broadcast(agreement), "model_version"
        ),
        "model_version",
        lambda version: f"{output_dir}/metrics/model_version={quote(version, safe='')}/metrics.json",
    )


def paired_auc_test(
    features: DataFrame, models: Sequence[TreeModel], champion: str = PRODUCTION_VERSION
) -> DataFrame:
    """Run DeLong's test for a significant AUC difference between each challenger and the champion.

    All statistics are null unless there are at least two responders and two non-responders.
    """
    _require_champion(models, champion)
    margins = materialize(
        with_margins(labelled(features), models).select(KEY, "label", "margins")
    ).select(
        KEY,
        col("label").alias("responder"),
        (1 - col("label")).alias("non_responder"),
        explode("margins").alias("model_version", "margin"),
    )
    ranked = with_rank_totals(
        margins, ["responder", "non_responder"], "margin", KEY, ["model_version"]
    )

    # Count each customer's correctly ranked pairs with the opposite class; ties count as half.
    concordant_pairs = expr(
        "if(responder = 1, non_responder_below + non_responder_tied / 2,"
        " responder_total - responder_below - responder_tied / 2)"
    )
    is_champion = col("model_version") == champion
    paired = ranked.select(
        KEY, "model_version", "responder", concordant_pairs.alias("wins")
    ).withColumn(
        "champion_wins",
        F.max(when(is_champion, col("wins"))).over(Window.partitionBy(KEY)),
    )
    test_results = (
        paired.groupBy("model_version")
        .agg(
            expr("double(count_if(responder = 1)) AS p"),
            expr("double(count_if(responder = 0)) AS n"),
            expr("sum(responder * wins) AS wins"),
            expr("sum(responder * champion_wins) AS champion_wins"),
            expr(
                "var_samp(wins - champion_wins) FILTER (WHERE responder = 1) AS spread_p"
            ),
            expr(
                "var_samp(wins - champion_wins) FILTER (WHERE responder = 0) AS spread_n"
            ),
        )
        .where("p >= 2 AND n >= 2")
        .selectExpr(
            "model_version",
            "wins / (p * n) AS roc_auc",
            "champion_wins / (p * n) AS champion_auc",
            "sqrt(spread_p / (n * n * p) + spread_n / (p * p * n)) AS std_error",
        )
        .withColumn("z", expr("try_divide(roc_auc - champion_auc, std_error)"))
    )
    return join_reports_by_key(
        "model_version",
        [model.version for model in models if model.version != champion],
        test_results,
    )


def _require_champion(models: Sequence[TreeModel], champion: str) -> None:
    if all(model.version != champion for model in models):
        raise ValueError(f"The champion, version {champion}, is not among the models")
