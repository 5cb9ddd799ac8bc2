"""Run metrics broken down by customer attributes."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from offerscore.operators.joins import join_null_safe
from offerscore.operators.metrics import (
    auc_of_cells,
    class_counts,
    labelled,
    summarize_score_aggregates,
    aggregate_by_score,
)
from offerscore.operators.ordered import RANGE_ID, partition_by_range_id
from offerscore.schema import CATEGORICAL_COLS, TARGET
from offerscore.session import MAX_PARTITIONS
from offerscore.sources.scratch import materialize

# Inclusive minimum and maximum age of each band.
AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 120))
# Target number of count rows that one task merges and ranks, after expansion into grouping sets.
CELLS_PER_RANGE = 500_000


def evaluate_cube(
    scored: DataFrame,
    dimensions: Sequence[str] = CATEGORICAL_COLS,
    cells_per_range: int = CELLS_PER_RANGE,
) -> DataFrame:
    """Compute all metrics for every group in the cube over ``dimensions``.

    ``grouped_by`` identifies the grouping set, distinguishing a subtotal from a null dimension value. Rows are
    aggregated and shuffled once at the finest grain, then expanded into the grouping sets. Probability ranges
    are sized for the expanded rows, so larger inputs produce more tasks rather than larger ones.
    """
    grouping_sets = [
        struct(
            lit(",".join(subset) or "all").alias("grouped_by"),
            *(
                (col(name) if name in subset else lit(None)).alias(name)
                for name in dimensions
            ),
        )
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    group_cols = ["grouped_by", *dimensions]

    def expand_grouping_sets(counts: DataFrame) -> DataFrame:
        measures = [name for name in counts.columns if name not in dimensions]
        return counts.select(*measures, inline(array(*grouping_sets)))

    scores = materialize(
        scored.select(*dimensions, "probability", "prediction", "score", TARGET)
    )
    report = summarize_score_aggregates(
        expand_grouping_sets(aggregate_by_score(scores, dimensions)), group_cols
    )
    labelled_scores = labelled(scores)
    parallelism = scores.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(
            math.ceil(labelled_scores.count() * len(grouping_sets) / cells_per_range),
            parallelism,
        ),
        MAX_PARTITIONS,
    )
    partitioned_counts = partition_by_range_id(
        class_counts(labelled_scores, [*dimensions, "probability"]),
        ["probability"],
        num_ranges,
    )
    cells = (
        expand_grouping_sets(partitioned_counts)
        .groupBy(RANGE_ID, *group_cols, "probability")
        .agg(
            F.sum("responders").alias("responders"),
            F.sum("non_responders").alias("non_responders"),
        )
    )
    return join_null_safe(
        report, auc_of_cells(cells, group_cols, "probability"), group_cols, "left"
    )


def evaluate_age_fairness(
    scored: DataFrame, bands: Sequence[tuple[int, int]] = AGE_BANDS
) -> DataFrame:
    """Compute selection and error rates by age band. ``impact_ratio`` is relative to the highest selection rate."""
    band_labels = [
        when(col("age").between(low, high), f"{low}-{high}") for low, high in bands
    ]
    rates = scored.groupBy(
        coalesce(*band_labels, lit("unknown")).alias("age_band")
    ).agg(
        count("*").alias("customers"),
        avg("prediction").alias("selection_rate"),
        avg(when(col(TARGET) == 1, col("prediction"))).alias("true_positive_rate"),
        avg(when(col(TARGET) == 0, col("prediction"))).alias("false_positive_rate"),
    )
    known_band_rate = when(col("age_band") != "unknown", col("selection_rate"))
    global_window = Window.partitionBy()
    return rates.withColumn(
        "impact_ratio",
        try_divide(known_band_rate, F.max(known_band_rate).over(global_window)),
    )
