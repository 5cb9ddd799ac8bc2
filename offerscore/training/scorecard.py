"""A points-based scorecard: a customer's score is the base points plus the points for each feature's bin.

Features are binned into deciles and encoded as weight of evidence (WoE). A logistic regression is fitted on
the informative ones, and its log-odds are scaled so that a fixed number of points doubles the odds of a
response. This makes scores interpretable and reproducible by hand from the points table.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerscore.functions import trees
from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.metrics import clip
from offerscore.functions.scores import DEFAULT_SCALE, sigmoid
from offerscore.functions.walk import TreeTraversal
from offerscore.model import Leaf, Node, Split, TreeModel
from offerscore.operators.batches import select_as_doubles
from offerscore.operators.quantiles import compute_quantile_edges
from offerscore.operators.scoring import with_tree_columns
from offerscore.quality.information_value import compute_weights_of_evidence
from offerscore.sources.tables import local_table
from offerscore.training.logistic import fit_logistic

# Even odds map to the midpoint of the scale, matching the linear score.
POINTS_AT_EVEN_ODDS = 550
POINTS_TO_DOUBLE_ODDS = 80
POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE_ODDS / math.log(2)


@dataclass(frozen=True)
class Characteristic:
    """A binned feature, where ``amounts[i]`` applies to the interval ``[cuts[i - 1], cuts[i])``."""

    feature: str
    cuts: tuple[float, ...]
    amounts: tuple[float, ...]
    if_missing: float

    def in_points(self, points_per_unit: float) -> "Characteristic":
        """Return a copy with the amounts scaled and rounded to integer points."""
        missing_points, *bin_points = (
            round(points_per_unit * amount)
            for amount in (self.if_missing, *self.amounts)
        )
        return Characteristic(
            self.feature, self.cuts, tuple(bin_points), missing_points
        )

    def as_tree(self) -> Node:
        """Build a balanced tree with the amounts as leaves. Null, NaN and infinite values are treated as missing."""
        cuts = [-sys.float_info.max, *self.cuts, sys.float_info.max]
        return self._bisect(1, cuts, [self.if_missing, *self.amounts, self.if_missing])

    def _bisect(
        self, node_no: int, cuts: Sequence[float], amounts: Sequence[float]
    ) -> Node:
        if not cuts:
            return Leaf(node_no, amounts[0])
        middle = len(cuts) // 2
        left = self._bisect(2 * node_no, cuts[:middle], amounts[: middle + 1])
        right = self._bisect(2 * node_no + 1, cuts[middle + 1 :], amounts[middle + 1 :])
        return Split(node_no, self.feature, cuts[middle], left, right)


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard: base points and per-bin points for each characteristic."""

    base_points: int
    characteristics: tuple[Characteristic, ...]

    def points_table(self, spark: SparkSession) -> DataFrame:
        """Return a human-readable table with one row for the base points and one per bin. Unbounded edges are null."""
        rows = [(None, "base", None, None, self.base_points)]
        for characteristic in self.characteristics:
            edges = [None, *characteristic.cuts, None]
            rows += [
                (characteristic.feature, "range", *bin_row)
                for bin_row in zip(edges, edges[1:], characteristic.amounts)
            ]
            rows.append(
                (
                    characteristic.feature,
                    "missing",
                    None,
                    None,
                    characteristic.if_missing,
                )
            )
        schema = "feature string, kind string, value_from double, value_below double, points int"
        return local_table(spark, rows, schema)

    def apply(self, features: DataFrame) -> DataFrame:
        """Add ``scorecard_score``, clipped to the default scale, and the probability implied by the raw points."""
        points = col("_points")
        output_cols = {
            "scorecard_score": clip(points, DEFAULT_SCALE.low, DEFAULT_SCALE.high).cast(
                "bigint"
            ),
            "scorecard_probability": sigmoid(
                (points - POINTS_AT_EVEN_ODDS) / POINTS_PER_LOG_ODDS
            ),
        }
        roots = tuple(
            characteristic.as_tree() for characteristic in self.characteristics
        )
        total_points = trees.leaf_sum(
            TreeModel("scorecard", "scorecard", "scorecard", 0.5, roots),
            start=self.base_points,
        )
        return (
            with_tree_columns(features, {"_points": total_points})
            .withColumns(output_cols)
            .drop("_points")
        )


def fit_scorecard(
    train: DataFrame,
    num_bins: int = 10,
    min_information_value: float = 0.01,
    penalty: float = 0.001,
) -> Scorecard:
    """Fit a scorecard on materialized rows with the model inputs and a 0/1 ``label``; both classes are required.

    Features below ``min_information_value`` are dropped, but the most informative one is always kept.
    """
    edges = {
        name: np.unique(quantiles)
        for name, quantiles in compute_quantile_edges(
            train, MODEL_INPUTS, num_bins
        ).items()
    }
    woe_rows = compute_weights_of_evidence(train, edges).collect()
    iv_by_feature = {row.feature: row.information_value for row in woe_rows}
    iv_threshold = min(min_information_value, max(iv_by_feature.values(), default=0.0))
    selected = [
        _build_characteristic(
            name,
            edges[name],
            {row.bin: row.woe for row in woe_rows if row.feature == name},
        )
        for name in sorted(iv_by_feature)
        if iv_by_feature[name] >= iv_threshold
    ]

    roots = [characteristic.as_tree() for characteristic in selected]
    inputs = select_as_doubles(
        train, [characteristic.feature for characteristic in selected], keep=["label"]
    )
    intercept, coefficients = fit_logistic(
        inputs,
        lambda chunk: [*map(TreeTraversal(chunk).values, roots)],
        len(roots),
        penalty,
    )
    scaled = (
        characteristic.in_points(POINTS_PER_LOG_ODDS * coefficient)
        for characteristic, coefficient in zip(selected, coefficients)
    )
    return Scorecard(
        round(POINTS_AT_EVEN_ODDS + POINTS_PER_LOG_ODDS * intercept), tuple(scaled)
    )


def _build_characteristic(
    feature: str, edges: np.ndarray, woe_by_bin: dict[int, float]
) -> Characteristic:
    """Build a characteristic from a feature's WoE values, merging bins with no training rows into the previous bin."""
    nonempty_bins = sorted(bin_no for bin_no in woe_by_bin if bin_no > 1)
    # Edges are inclusive upper bounds rounded to nine decimals, so each cut is placed just above its edge.
    cuts = tuple(
        math.nextafter(edges[bin_no - 2] + 5e-10, math.inf) for bin_no in nonempty_bins
    )
    woe_values = tuple(woe_by_bin.get(bin_no, 0.0) for bin_no in (1, *nonempty_bins))
    return Characteristic(feature, cuts, woe_values, woe_by_bin.get(0, 0.0))
