"""Profile the model inputs and check the outlier caps against their distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    lit,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from offerscore.functions.common import finite_or_null
from offerscore.functions.features import CAPS, MODEL_INPUTS, apply_caps
from offerscore.operators.batches import select_as_doubles
from offerscore.operators.columns import aggregate_per_feature
from offerscore.operators.joins import join_reports_by_key
from offerscore.operators.quantiles import (
    compute_exact_percentiles,
    build_quantile_summaries,
)
from offerscore.schema import NUMERIC_COLS
from offerscore.sources.scratch import materialize
from offerscore.sources.tables import local_table

MONITORED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def profile_inputs(features_df: DataFrame) -> DataFrame:
    """Return missing and distinct counts, range, mean, standard deviation and exact median per model input.

    Null, NaN and infinite values count as missing. Distinct values are counted for the source columns only.
    """
    inputs_df = materialize(features_df.select(*MODEL_INPUTS))
    stats_df = aggregate_per_feature(
        inputs_df,
        MODEL_INPUTS,
        count("value").alias("present_rows"),
        count_if(col("value").isNull()).alias("missing_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
    )
    distinct_counts_df = aggregate_per_feature(
        inputs_df, NUMERIC_COLS, count_distinct("value").alias("distinct")
    )
    medians_df = compute_exact_percentiles(inputs_df, MODEL_INPUTS, [0.5])
    return join_reports_by_key(
        "feature", MODEL_INPUTS, stats_df, distinct_counts_df, medians_df
    ).select(
        "feature",
        zeroifnull("present_rows").alias("present_rows"),
        zeroifnull("missing_rows").alias("missing_rows"),
        when(col("feature").isin(*NUMERIC_COLS), zeroifnull("distinct")).alias(
            "distinct_values"
        ),
        "min_value",
        "max_value",
        "mean_value",
        "stddev_value",
        col("percentiles")[0].alias("median_value"),
    )


def estimate_quantiles(
    features_df: DataFrame, percentiles: Sequence[int] = MONITORED_PERCENTILES
) -> DataFrame:
    """Estimate each model input's percentiles in one pass. Results are observed values within 0.08% rank error."""
    summaries = build_quantile_summaries(select_as_doubles(features_df, MODEL_INPUTS))
    rows = []
    for col_index, name in enumerate(MODEL_INPUTS):
        summary = summaries.get(col_index)
        present_count = summary.rows if summary else 0
        for pct in percentiles:
            rows.append(
                (
                    name,
                    pct,
                    present_count,
                    summary.at_ranks(pct * present_count / 100) if summary else None,
                )
            )
    return local_table(
        features_df.sparkSession,
        rows,
        "feature string, pct int, present_rows bigint, value double",
    )


def check_caps(records_df: DataFrame) -> DataFrame:
    """Return clipped value counts, exact tail percentiles, and the raw and capped means for each capped column."""
    amounts_df = materialize(records_df.select(*CAPS))
    comparison_structs = [
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("raw"),
            apply_caps(name).alias("kept"),
        )
        for name in CAPS
    ]
    raw_value = finite_or_null("raw")
    cap_stats_df = (
        amounts_df.select(inline(array(*comparison_structs)))
        .groupBy("feature")
        .agg(
            count_if(isnan("raw")).alias("nan_rows"),
            count(raw_value).alias("finite_rows"),
            count_if(raw_value < col("kept")).alias("below_cap"),
            count_if(raw_value > col("kept")).alias("above_cap"),
            avg(raw_value).alias("mean_raw"),
            avg(when(raw_value.isNotNull(), col("kept"))).alias("mean_capped"),
        )
    )
    percentiles_df = compute_exact_percentiles(amounts_df, list(CAPS), [0.01, 0.99])
    return join_reports_by_key("feature", CAPS, cap_stats_df, percentiles_df).select(
        "feature",
        *(
            zeroifnull(name).alias(name)
            for name in ("nan_rows", "finite_rows", "below_cap", "above_cap")
        ),
        col("percentiles")[0].alias("p01"),
        col("percentiles")[1].alias("p99"),
        "mean_raw",
        "mean_capped",
    )
