"""Audit duplicate customer keys for conflicting attributes and their effect on the score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, xxhash64

from offerscore.functions.common import concat_matching_names
from offerscore.model import TreeModel
from offerscore.operators.features import derive_features
from offerscore.operators.joins import lookup_join
from offerscore.operators.records import drop_null_keys
from offerscore.operators.scoring import score_table
from offerscore.schema import ATTRIBUTE_COLS, KEY
from offerscore.sources.scratch import materialize


def audit_duplicates(records: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per duplicate customer key, with its conflicting attributes and score range.

    Duplicate keys are found by reading two columns, and only their rows are scored. Every aggregate over the wide
    rows is a count, min or max, so map-side aggregation handles skewed keys. Strings are compared by a 64-bit
    hash, since a min over strings would force a sort-based aggregation.
    """
    keyed_df = drop_null_keys(records)
    duplicate_keys_df = materialize(
        keyed_df.groupBy(KEY)
        .agg(
            count("*").alias("source_rows"),
            count_distinct("record_id").alias("records"),
        )
        .where("source_rows > 1")
    )
    duplicates_df = lookup_join(
        keyed_df,
        duplicate_keys_df.select(KEY),
        [KEY],
        lookup_rows=duplicate_keys_df.count(),
        spread_by=["record_id"],
        how="left_semi",
    )
    dtypes = dict(keyed_df.dtypes)
    raw_cols = {
        f"raw_{name}": xxhash64(name) if dtypes[name] == "string" else col(name)
        for name in ATTRIBUTE_COLS
    }
    conflicts_df = (
        score_table(derive_features(duplicates_df.withColumns(raw_cols)), model)
        .groupBy(KEY)
        .agg(
            concat_matching_names(
                {name: _has_multiple_values(f"raw_{name}") for name in ATTRIBUTE_COLS}
            ).alias("conflicting_columns"),
            F.min("score").alias("score_min"),
            F.max("score").alias("score_max"),
            _has_multiple_values("prediction").alias("prediction_differs"),
        )
    )
    return duplicate_keys_df.join(conflicts_df, KEY)


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values in the column. Null counts as a value; NaN equals NaN."""
    return expr(
        f"count({column}) > 0 AND (count({column}) < count(*) OR min({column}) <> max({column}))"
    )
