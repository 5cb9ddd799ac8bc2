"""Column validation and reshaping that need only the schema, so they run before any data is read."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from offerscore.functions.common import finite_or_null, quoted


class MissingColumnsError(ValueError):
    """Raised when required columns are missing; ``columns`` lists all of them."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(f"Missing required columns: {', '.join(columns)}")
        self.columns = list(columns)


def normalize_column_name(name: str) -> str:
    """Trim and lowercase a column name."""
    return name.strip().lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``ValueError`` if the normalized names collide."""
    names = [normalize_column_name(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Column names collide once trimmed and lower-cased: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing column."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(missing_cols)
    return df


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    Missing columns are filled with null, and integers mixed with doubles are widened to double. A column
    that is a string in any input is cast to string in all of them, so no value is lost to a cast.
    """
    string_cols = {
        name.lower() for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }

    def align_types(df: DataFrame) -> DataFrame:
        cols_to_cast = [
            name
            for name, dtype in df.dtypes
            if dtype != "string" and name.lower() in string_cols
        ]
        return df.withColumns(
            {name: col(quoted(name)).cast("string") for name in cols_to_cast}
        )

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_types, dfs),
    )


def aggregate_per_feature(
    df: DataFrame, features: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Unpivot numeric columns to ``feature`` and ``value``, then aggregate to one row per feature.

    Non-finite values become null. Grouping uses the column index, which is cheaper to hash than the name.
    """
    casts_sql = ", ".join(f"double({name})" for name in features)
    return (
        df.selectExpr(f"posexplode(array({casts_sql})) AS (feature, value)")
        .withColumn("value", finite_or_null("value"))
        .groupBy("feature")
        .agg(*agg_exprs)
        .withColumn("feature", lit(list(features))[col("feature")])
    )
