"""Standardize columns by the mean and population standard deviation of their finite values."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop

from offerscore.functions.common import sql_double
from offerscore.operators.columns import aggregate_per_feature


class Scaling(NamedTuple):
    """The mean and standard deviation of a column; both are None when it has no finite value."""

    mean: float | None = None
    stddev: float | None = None

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Convert values to z-scores, following the same rules as ``standardize_columns``."""
        if not self.stddev:
            return np.zeros(len(values))
        return np.where(np.isfinite(values), (values - self.mean) / self.stddev, 0.0)


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Compute the scaling parameters of each column, in the given order.

    Constant columns are detected by min == max, since merging partial moments can leave a stddev of about 1e-17.
    """
    stats = aggregate_per_feature(
        df, columns, avg("value"), stddev_pop("value"), F.min("value"), F.max("value")
    )
    scalings = {
        name: (
            Scaling(min_value, 0.0)
            if mean is not None and min_value == max_value
            else Scaling(mean, stddev)
        )
        for name, mean, stddev, min_value, max_value in stats.collect()
    }
    return {name: scalings.get(name, Scaling()) for name in columns}


def standardize_columns(scalings: Mapping[str, Scaling]) -> list[Column]:
    """Return a z-score expression for each column. Missing values and constant columns become 0."""

    def build_zscore_sql(name: str, scaling: Scaling) -> str:
        if not scaling.stddev:
            return "0D"
        scaled = f"({name} - {sql_double(scaling.mean)}) / {sql_double(scaling.stddev)}"
        return f"if(abs(double({name})) < double('Infinity'), {scaled}, 0D)"

    return [
        expr(f"{build_zscore_sql(name, scaling)} AS {name}")
        for name, scaling in scalings.items()
    ]
