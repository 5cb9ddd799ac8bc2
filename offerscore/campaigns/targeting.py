"""Select customers by prediction margin, breaking ties by ascending customer id."""

import math
from datetime import date
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    when,
)

from offerscore.functions.metrics import clip
from offerscore.model import TreeModel
from offerscore.operators.joins import join_null_safe
from offerscore.operators.metrics import with_label
from offerscore.operators.ordered import with_rank_totals, with_row_numbers
from offerscore.operators.scoring import with_margins
from offerscore.schema import KEY
from offerscore.sources.dated_store import DatedStore
from offerscore.sources.scratch import materialize
from offerscore.sources.tables import write_table

# Resolution and range of the histogram used to locate a cutoff. Margins beyond the limit fall in the edge bins.
BINS_PER_LOG_ODDS = 200
MARGIN_LIMIT = 20.0


def build_target_list(scored: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return the top ``fraction`` (rounded up) of customers who consent to email or phone, with their channel.

    Only the customers in or above the cutoff's histogram bin are sorted.
    """
    channel = (
        when(col("consent.email"), "email")
        .when(col("consent.phone"), "phone")
        .alias("contact_channel")
    )
    customers = scored.select(KEY, channel, "prediction_margin", "probability", "score")
    contactable = materialize(customers.where("contact_channel IS NOT NULL"))
    cutoff_bin, rows_above, rows_from_bin = _locate_cutoff(contactable, fraction)
    return (
        with_row_numbers(
            contactable.where(_margin_bin() >= cutoff_bin), _ranking_order()
        )
        .where(col("position") <= rows_above + rows_from_bin)
        .select(
            KEY,
            col("position").alias("list_position"),
            "contact_channel",
            "probability",
            "score",
        )
    )


def export_target_lists(
    targets: DataFrame, root: str, run_date: date | str
) -> DataFrame:
    """Overwrite the run date's target lists, partitioned by contact channel, and return the written table."""
    path = DatedStore(targets.sparkSession, root).path(run_date)
    return write_table(targets, path, partition_by=["contact_channel"]).select(
        *targets.columns
    )


def select_top_leads_per_branch(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` customers in each branch. Spark applies the per-branch limit map-side, before the shuffle."""
    customers = materialize(
        scored.select(KEY, "branch_code", "prediction_margin", "probability", "score")
    )
    lead_rank = row_number().over(
        Window.partitionBy("branch_code").orderBy(*_ranking_order())
    )
    top_leads = customers.withColumn("lead_rank", lead_rank).where(
        col("lead_rank") <= top_n
    )
    branch_sizes = customers.groupBy("branch_code").agg(
        count("*").alias("branch_customers")
    )
    return join_null_safe(top_leads, branch_sizes, ["branch_code"]).select(
        KEY, "branch_code", "lead_rank", "branch_customers", "probability", "score"
    )


def compute_percentile_ranks(scored: DataFrame) -> DataFrame:
    """Compute each customer's exact rank (1 is best, ties share a rank) and percentile, overall and by segment."""
    ranked = materialize(
        scored.select(KEY, "customer_segment", "prediction_margin", lit(1).alias("one"))
    )
    cumulative_count = col("one_below") + col("one_tied")
    total = col("one_total")
    for scope, group_by in (("overall", []), ("segment", ["customer_segment"])):
        ranked = (
            with_rank_totals(ranked, ["one"], "prediction_margin", KEY, group_by)
            .withColumns(
                {
                    f"{scope}_rank": 1 + total - cumulative_count,
                    f"{scope}_percentile": cumulative_count / total,
                }
            )
            .drop("one_below", "one_tied", "one_total")
        )
    return ranked.drop("prediction_margin", "one")


def compute_swap_sets(
    features: DataFrame,
    champion: TreeModel,
    challenger: TreeModel,
    fraction: float = 0.1,
) -> DataFrame:
    """Compute the size and response rate of each champion/challenger swap set, by segment."""
    scored = with_label(with_margins(features, [champion, challenger]))
    customers = materialize(scored.select(KEY, "customer_segment", "label", "margins"))
    selected_by_champion, selected_by_challenger = (
        _is_in_top_fraction(customers, col("margins")[model.version], fraction)
        for model in (champion, challenger)
    )
    swap_set = (
        when(selected_by_champion & selected_by_challenger, "both")
        .when(selected_by_challenger, "swap_in")
        .when(selected_by_champion, "swap_out")
        .otherwise("neither")
    )
    return customers.groupBy(swap_set.alias("swap_set"), "customer_segment").agg(
        count("*").alias("customers"),
        count("label").alias("labelled"),
        count_if(col("label") == 1).alias("responders"),
        avg("label").alias("response_rate"),
    )


def _ranking_order() -> list[Column]:
    return [desc("prediction_margin"), asc(KEY)]


def _margin_bin() -> Column:
    return floor(
        clip(col("prediction_margin"), -MARGIN_LIMIT, MARGIN_LIMIT) * BINS_PER_LOG_ODDS
    )


def _locate_cutoff(materialized: DataFrame, fraction: float) -> tuple[int, int, int]:
    """Return the cutoff bin for the top ``fraction``, the row count above it, and the row count to take from it."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {fraction}")
    histogram = dict(
        sorted(materialized.groupBy(_margin_bin()).count().collect(), reverse=True)
    )
    # Use exact arithmetic: in floating point, 0.07 * 100 is slightly above 7 and would round up to 8.
    target_rows = math.ceil(
        Fraction(fraction).limit_denominator() * sum(histogram.values())
    )
    for (margin_bin, bin_rows), cumulative_rows in zip(
        histogram.items(), accumulate(histogram.values())
    ):
        if cumulative_rows >= target_rows:
            return (
                margin_bin,
                cumulative_rows - bin_rows,
                target_rows - (cumulative_rows - bin_rows),
            )
    return 0, 0, 0


def _is_in_top_fraction(
    materialized: DataFrame, margin: Column, fraction: float
) -> Column:
    """Build a predicate that selects the top ``fraction`` of rows by ``margin``. Only the cutoff bin is sorted."""
    margins = materialized.select(KEY, margin.alias("prediction_margin"))
    cutoff_bin, _, rows_from_bin = _locate_cutoff(margins, fraction)
    if rows_from_bin == 0:
        return lit(False)
    ranked_bin = with_row_numbers(
        margins.where(_margin_bin() == cutoff_bin), _ranking_order()
    )
    [cutoff] = ranked_bin.where(col("position") == rows_from_bin).collect()
    return (margin > cutoff.prediction_margin) | (
        (margin == cutoff.prediction_margin) & (col(KEY) <= cutoff[KEY])
    )
