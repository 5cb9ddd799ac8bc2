"""Skew-tolerant deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    desc_nulls_last,
    row_number,
    struct,
)

from offerscore.functions.common import quoted
from offerscore.operators.columns import MissingColumnsError, normalize_column_name
from offerscore.schema import CHANGE_VERSION_COLS, KEY, RECORD_VERSION_COLS


def key_column(df: DataFrame, key: str = KEY) -> Column:
    """Resolve the key column, ignoring case and surrounding whitespace in column names."""
    resolved_name = next(
        (name for name in df.columns if normalize_column_name(name) == key), None
    )
    if resolved_name is None:
        raise MissingColumnsError([key])
    return col(quoted(resolved_name))


def drop_null_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Drop rows whose key, as resolved by ``key_column``, is null."""
    return df.where(key_column(df, key).isNotNull())


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` with nulls treated as oldest.

    Spark also applies the one-row-per-key limit on the map side, so a hot key shuffles only one row
    per input partition. Unlike aggregating over a struct, this preserves column pruning.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(desc_nulls_last(name) for name in version_cols)
    )
    return (
        df.withColumn("_recency", row_number().over(window))
        .where("_recency = 1")
        .drop("_recency")
    )


def deduplicate_with_counts(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Keep one arbitrary row per key, including null keys, and add the key's row count as ``source_rows``."""
    non_key_struct = struct(*(quoted(name) for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        count("*").alias("source_rows"), any_value(non_key_struct).alias("_row")
    )
    return deduped_df.select(*keys, "source_rows", "_row.*")


def get_current_records(records_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest record for each customer in each group defined by the ``within`` columns.

    Keeps the row with the greatest ``updated_at``, breaking ties by the greatest ``record_id``. If the
    source has neither column, an arbitrary row is kept. Rows with a null customer ID are dropped.
    """
    keys = [*within, KEY]
    version_cols = [name for name in RECORD_VERSION_COLS if name in records_df.columns]
    valid_df = drop_null_keys(records_df)
    return (
        get_latest_rows(valid_df, keys, version_cols)
        if version_cols
        else valid_df.dropDuplicates(keys)
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change feed event (update or delete) for each customer."""
    return get_latest_rows(drop_null_keys(changes_df), [KEY], CHANGE_VERSION_COLS)
