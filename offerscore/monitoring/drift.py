"""Distribution drift metrics for model inputs and predicted probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    first,
    lit,
    when,
    zip_with,
)

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.metrics import stability_term
from offerscore.functions.scores import probability_bin
from offerscore.operators.features import build_features
from offerscore.operators.ordered import with_running_totals
from offerscore.operators.quantiles import count_in_bins, compute_quantile_edges
from offerscore.operators.runs import collect_run_dates, with_run_order
from offerscore.sources.scratch import materialize


def compute_input_drift(snapshots_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each model input's population stability index (PSI) and missing rate per snapshot after the first.

    Bins are the exact quantiles of the first (baseline) snapshot, plus one bin for missing values.
    """
    features_df = materialize(
        build_features(snapshots_df, within=["run_date"]).select(
            "run_date", *MODEL_INPUTS
        )
    )
    is_baseline = col("run_date").isin(collect_run_dates(snapshots_df)[:1])
    bin_edges = compute_quantile_edges(
        features_df.where(is_baseline), MODEL_INPUTS, num_bins
    )

    row_count = col("rows")
    shares = [
        F.sum(when(col("bin") == k, row_count).otherwise(0)) / F.sum(row_count)
        for k in range(num_bins + 1)
    ]
    psi_terms = zip_with("shares", "baseline", stability_term)
    return (
        count_in_bins(features_df, bin_edges, "run_date")
        .repartition("feature")
        .groupBy("feature", "run_date")
        .agg(array(*shares).alias("shares"))
        .withColumn(
            "baseline",
            first("shares").over(Window.partitionBy("feature").orderBy("run_date")),
        )
        .where(~is_baseline)
        .select(
            "run_date",
            "feature",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
            col("shares")[0].alias("missing_rate"),
            col("baseline")[0].alias("baseline_missing_rate"),
        )
    )


def compute_probability_drift(scores_df: DataFrame) -> DataFrame:
    """Compute the mean shift, PSI and exact Kolmogorov-Smirnov statistic between consecutive runs."""
    comparison_sides = expr(
        "inline(array("
        "struct(run_date, previous_run_date, 1 AS later, 0 AS earlier), "
        "struct(next_run_date AS run_date, run_date AS previous_run_date, 0 AS later, 1 AS earlier)))"
    )
    pair_keys = ["run_date", "previous_run_date"]
    counts_df = (
        with_run_order(scores_df, collect_run_dates(scores_df))
        .select("probability", comparison_sides)
        .dropna(subset=pair_keys)
        .groupBy(*pair_keys, "probability")
        .agg(F.sum("later").alias("later"), F.sum("earlier").alias("earlier"))
    )
    bin_stats_df = (
        with_running_totals(counts_df, ["later", "earlier"], ["probability"], pair_keys)
        .groupBy(*pair_keys, probability_bin(col("probability")))
        .agg(
            F.sum("later").alias("rows"),
            expr("sum(later) / max(later_total) AS share"),
            expr("sum(earlier) / max(earlier_total) AS earlier_share"),
            expr(
                "sum(probability * (later / later_total - earlier / earlier_total)) AS shift"
            ),
            expr(
                "max(abs(later_running / later_total - earlier_running / earlier_total)) AS gap"
            ),
        )
    )
    return bin_stats_df.groupBy(*pair_keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("shift").alias("mean_shift"),
        F.sum(stability_term(col("share"), col("earlier_share"))).alias("psi"),
        F.max("gap").alias("ks"),
    )
