"""Approximate campaign reach (distinct customers) using mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    trunc,
)

from offerscore.operators.features import clean_categories, coerce_types
from offerscore.operators.records import drop_null_keys
from offerscore.schema import DATE, KEY

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def build_reach_sketches(records_df: DataFrame) -> DataFrame:
    """Build a customer HLL sketch and an exact record count per segment and campaign month."""
    offers_df = clean_categories(coerce_types(drop_null_keys(records_df))).where(
        col(DATE).isNotNull()
    )
    return offers_df.groupBy(
        "customer_segment", trunc(DATE, "month").alias("month_start")
    ).agg(
        count("*").alias("source_rows"),
        hll_sketch_agg(KEY, SKETCH_BITS).alias("sketch"),
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative reach. The input may be a union of sketches from multiple loads."""
    merged_df = sketches_df.groupBy("customer_segment", "month_start").agg(
        F.sum("source_rows").alias("source_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("customer_segment").orderBy("month_start")
    )
    estimates = {
        "customers": _estimate_cardinality(col("sketch")),
        "customers_to_date": _estimate_cardinality(cumulative),
    }
    return merged_df.withColumns(estimates).drop("sketch")


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate from the registers only. Without the self-union, an unmerged sketch's estimate depends on row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
