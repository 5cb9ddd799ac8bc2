"""Guaranteed AUC bounds from fixed-size histograms that can be merged across runs.

The order of a pair is known when its rows fall in different bins. Treating all within-bin pairs as
discordant gives the lower bound, and treating them as concordant gives the upper bound.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    inline,
    struct,
    try_divide,
)

from offerscore.functions.metrics import clip
from offerscore.functions.scores import probability_bin
from offerscore.operators.metrics import class_counts, with_label

BINS = 2048
_CLASSES = ("responders", "non_responders")


def auc_summaries(scored: DataFrame) -> DataFrame:
    """Return one row per run, with a ``histogram`` of class counts over at most ``BINS`` probability bins."""
    counts = class_counts(
        with_label(scored),
        ["run_date", probability_bin(col("probability"), BINS).alias("bin")],
    )
    return counts.groupBy("run_date").agg(
        array_sort(collect_list(struct("bin", *_CLASSES))).alias("histogram")
    )


def compute_auc_bounds(summaries: DataFrame) -> DataFrame:
    """Compute the AUC bounds and their midpoint per ``run`` and cumulatively across runs (``to_date``)."""
    empty_bins = expr(
        f"transform(sequence(0, {BINS - 1}), bin -> struct(bin, 0L AS responders, 0L AS non_responders))"
    )
    bin_counts = (
        summaries.select("run_date", inline(concat("histogram", empty_bins)))
        .repartition("bin")
        .groupBy("bin", "run_date")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )
    to_date_window = Window.partitionBy("bin").orderBy("run_date")
    scoped_counts = bin_counts.withColumns(
        {f"{name}_to_date": F.sum(name).over(to_date_window) for name in _CLASSES}
    ).selectExpr(
        "run_date",
        "bin",
        "stack(2, 'run', responders, non_responders, 'to_date', responders_to_date, non_responders_to_date)"
        " AS (scope, responders, non_responders)",
    )

    responders = col("responders").cast("double")
    pair_count = F.sum(responders) * F.sum("non_responders")
    lower = clip(
        try_divide(
            F.sum(responders * (col("through") - col("non_responders"))), pair_count
        ),
        0.0,
        1.0,
    )
    upper = clip(try_divide(F.sum(responders * col("through")), pair_count), 0.0, 1.0)
    bin_window = Window.partitionBy("run_date", "scope").orderBy("bin")
    return (
        scoped_counts.withColumn("through", F.sum("non_responders").over(bin_window))
        .groupBy("run_date", "scope")
        .agg(
            F.sum(col("responders") + col("non_responders")).alias("evaluation_rows"),
            lower.alias("auc_lower"),
            ((lower + upper) / 2).alias("auc_estimate"),
            upper.alias("auc_upper"),
        )
    )
