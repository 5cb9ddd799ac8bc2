"""Campaign queries over the tables in a data directory, using the production model's scores."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from offerscore.campaigns.attribution import attribute_responses
from offerscore.campaigns.control_group import assign_control_group
from offerscore.campaigns.holdout import (
    compute_holdout_uplift,
    assign_unscored_as_controls,
)
from offerscore.campaigns.returns import (
    estimate_response_delays,
    compute_value_by_cutoff,
)
from offerscore.campaigns.targeting import (
    select_top_leads_per_branch,
    export_target_lists,
    compute_percentile_ranks,
    compute_swap_sets,
    build_target_list,
)
from offerscore.datasets import (
    RUN_DATE,
    customer_features,
    logged_scores,
    scored_customers,
)
from offerscore.model import PRODUCTION_VERSION
from offerscore.operators.runs import collect_run_dates
from offerscore.sources.model_store import load_models
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import read_table, write_table

CHALLENGER_VERSION = "2.0"
# Example unit economics: the cost per contact and the bank's margin on deposits.
CONTACT_COST = Decimal("4.00")
DEPOSIT_MARGIN = Decimal("0.01")


def campaign_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 10% of contactable customers for the run date, partitioned by channel."""
    targets = build_target_list(scored_customers(spark, data_dir))
    return export_target_lists(
        targets, new_scratch_path(spark, "target-lists"), RUN_DATE
    )


def top_customers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-ranked customers in each branch."""
    return select_top_leads_per_branch(scored_customers(spark, data_dir))


def score_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact rank and percentile, overall and within their segment."""
    return compute_percentile_ranks(scored_customers(spark, data_dir))


def control_group_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a stratified 10% sample of predicted responders and write the assignment."""
    assignment = assign_control_group(scored_customers(spark, data_dir))
    return write_table(assignment, new_scratch_path(spark, "control-group")).drop(
        "seed"
    )


def model_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion/challenger swap sets and their response rates at equal campaign size."""
    models = load_models(spark, data_dir, [PRODUCTION_VERSION, CHALLENGER_VERSION])
    return compute_swap_sets(
        customer_features(spark, data_dir),
        models[PRODUCTION_VERSION],
        models[CHALLENGER_VERSION],
    )


def response_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate responses and deposits by attributed run, score band and channel."""
    return attribute_responses(
        read_table(spark, data_dir, "response_events"), logged_scores(spark, data_dir)
    )


def campaign_holdout_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's response and deposit uplift against similarly scored customers it excluded."""
    scores = logged_scores(spark, data_dir)
    events = read_table(spark, data_dir, "response_events")
    run_dates = collect_run_dates(scores)
    return compute_holdout_uplift(
        assign_unscored_as_controls(scores, run_dates), events, run_dates
    )


def campaign_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net value of past offers at each score cutoff and flag the most profitable cutoff."""
    events = read_table(spark, data_dir, "response_events")
    return compute_value_by_cutoff(
        events, logged_scores(spark, data_dir), RUN_DATE, CONTACT_COST, DEPOSIT_MARGIN
    )


def response_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to response per score band, treating open offers as right-censored."""
    return estimate_response_delays(
        read_table(spark, data_dir, "response_events"),
        logged_scores(spark, data_dir),
        RUN_DATE,
    )
