"""Build the feature table from raw customer records. Only selecting the current records requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType

from offerscore.functions.features import CAPS, DERIVED_FEATURES, apply_caps
from offerscore.functions.parsing import as_date, as_double, as_number, clean_category
from offerscore.operators.columns import normalize_column_names, require_columns
from offerscore.operators.records import get_current_records
from offerscore.schema import (
    CATEGORICAL_COLS,
    DATE,
    NUMERIC_COLS,
    REQUIRED_COLS,
    TARGET,
)


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast the date, numeric and label columns to their expected types; unparseable values become null."""
    cast_exprs = {}
    for field in df.schema:
        if field.name == DATE:
            cast_exprs[DATE] = as_date(DATE, field.dataType)
        elif field.name == TARGET:
            cast_exprs[TARGET] = as_double(TARGET, field.dataType)
        elif field.name in NUMERIC_COLS and field.dataType not in (
            LongType(),
            DoubleType(),
        ):
            cast_exprs[field.name] = as_number(field.name, field.dataType)
    return df.withColumns(cast_exprs)


def clean_categories(df: DataFrame) -> DataFrame:
    """Normalize categorical values, replacing the original columns."""
    return df.withColumns({name: clean_category(name) for name in CATEGORICAL_COLS})


def cap_outliers(df: DataFrame) -> DataFrame:
    """Clip income, spend and balance to their business limits, replacing the original columns."""
    return df.withColumns({name: apply_caps(name) for name in CAPS})


def derive_features(df: DataFrame) -> DataFrame:
    """Cast, clean and cap the inputs, then add the derived features, replacing any that already exist.

    The transformation is row-wise and passes other columns through, so it also supports streaming DataFrames.
    """
    cleaned_df = cap_outliers(clean_categories(coerce_types(df))).drop(
        *DERIVED_FEATURES
    )
    return cleaned_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in DERIVED_FEATURES.items())
    )


def build_features(raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build the feature table from raw warehouse records, with one row per customer and ``within`` group."""
    validated_df = require_columns(
        normalize_column_names(raw_df), [*within, *REQUIRED_COLS]
    )
    return derive_features(get_current_records(validated_df, within))
