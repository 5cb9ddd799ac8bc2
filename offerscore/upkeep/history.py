"""Change detection and validity history across consecutive full snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    max_by,
    row_number,
    struct,
    when,
)

from offerscore.functions.common import concat_matching_names
from offerscore.operators.features import build_features, clean_categories, coerce_types
from offerscore.operators.records import get_current_records
from offerscore.operators.runs import (
    collect_run_dates,
    compute_run_transitions,
    with_run_order,
)
from offerscore.schema import ATTRIBUTE_COLS, KEY

TRACKED_STATE = ("customer_segment", "credit_risk_flag")


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the customers added, removed or changed since the previous snapshot, with the changed columns.

    Differences in category formatting and time of day are ignored; amounts are compared before capping.
    """
    records = clean_categories(
        coerce_types(get_current_records(snapshots, within=["run_date"]))
    )
    previous = lag(struct(*ATTRIBUTE_COLS)).over(
        Window.partitionBy(KEY).orderBy("run_date")
    )
    changed_cols = concat_matching_names(
        {
            name: expr(f"previous.{name} IS DISTINCT FROM {name}")
            for name in ATTRIBUTE_COLS
        }
    )
    compared = records.withColumn("previous", previous).select(
        KEY, "run_date", changed_cols.alias("differing")
    )
    change_type = expr(
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END"
    )
    return (
        compute_run_transitions(compared, ["differing"], collect_run_dates(snapshots))
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_columns",
            when(col("change_type") == "changed", col("after.differing")),
        )
        .where("changed_columns IS DISTINCT FROM ''")
        .select("run_date", KEY, "previous_run_date", "change_type", "changed_columns")
    )


def build_validity_periods(
    snapshots: DataFrame, tracked_cols: tuple[str, ...] = TRACKED_STATE
) -> DataFrame:
    """Build SCD Type 2 history: one row per period of consecutive snapshots with a customer present and unchanged.

    ``valid_to`` is the first run date after the period, or null if it is still open. Snapshots are deduplicated
    to current records first, so a customer's window has at most one row per run date.
    """
    states = with_run_order(
        build_features(snapshots, within=["run_date"]), collect_run_dates(snapshots)
    )
    state_window = Window.partitionBy(KEY, *tracked_cols).orderBy("run_no")
    return (
        states.withColumn("stretch", col("run_no") - row_number().over(state_window))
        .groupBy(KEY, *tracked_cols, "stretch")
        .agg(
            F.min("run_date").alias("valid_from"),
            max_by("next_run_date", "run_no").alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .select(KEY, "valid_from", "valid_to", *tracked_cols, "snapshots")
    )
