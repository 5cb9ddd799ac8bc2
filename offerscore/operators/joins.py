"""Join helpers for nullable and skewed keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from offerscore.sources.tables import local_table

# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = 500_000
# Number of salt buckets per key in a salted join.
SALTS = 1024


def salt(spread_by: Sequence[str], num_salts: int = SALTS) -> Column:
    """Hash ``spread_by`` to a salt in ``[0, num_salts)``. It is deterministic, so task retries get the same value."""
    return pmod(F.hash(*spread_by), lit(num_salts))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_reports_by_key(
    key: str, key_values: Iterable, *report_dfs: DataFrame
) -> DataFrame:
    """Left join reports onto a fixed list of key values, returning one row per value with nulls where unmatched.

    Each report has at most one row per listed value, so it is safe to broadcast.
    """
    schema = f"{key} {report_dfs[0].schema[key].dataType.simpleString()}"
    result_df = local_table(
        report_dfs[0].sparkSession, [(value,) for value in key_values], schema
    )
    for report_df in report_dfs:
        result_df = result_df.join(broadcast(report_df), key, "left")
    return result_df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    lookup_rows: int,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key and ``lookup_rows`` rows in total.

    A small lookup is broadcast. A large one uses a salted join: ``spread_by`` distinguishes rows that
    share a key, and each lookup row is replicated only for the salts that occur for its key. Rare keys
    therefore add no overhead, and a hot key is distributed across up to ``SALTS`` tasks.
    """
    if lookup_rows <= BROADCAST_ROWS:
        return join_null_safe(rows, broadcast(lookup_df), join_keys, how)
    salted_df = rows.withColumn("_salt", salt(spread_by))
    salted_lookup_df = join_null_safe(
        salted_df.select(*join_keys, "_salt").distinct(), lookup_df, join_keys
    )
    return join_null_safe(salted_df, salted_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
