"""Platt scaling: logistic calibration of probabilities, fitted for all segments at once.

Parameters are kept in a table with one row per segment, never collected into task or driver memory. Each
iteration joins the unconverged fits to their rows, aggregates the loss, gradient and Hessian per segment,
and takes a Newton step, or halves the previous step if it increased the loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, log

from offerscore.functions.metrics import clip
from offerscore.functions.scores import sigmoid
from offerscore.operators.columns import union_by_name
from offerscore.operators.joins import lookup_join
from offerscore.operators.metrics import class_counts, labelled
from offerscore.sources.scratch import materialize

PROBABILITY_CLIP = 1e-6
TOLERANCE = 1e-6
MAX_PASSES = 100

# A segment is fitted as a * z + b, where z = (x - centre) / spread, which keeps the steps well conditioned.
_SEGMENT_STATS_COLUMNS = ("all_responders", "all_non_responders", "centre", "spread")
_ITERATION_COLUMNS = ("a", "b", "loss", "step_a", "step_b")


def fit_platt(scored: DataFrame, segment_col: str = "customer_segment") -> DataFrame:
    """Return class counts, ``slope`` and ``intercept`` per segment; both parameters are null for constant log-odds."""
    train = labelled(scored).withColumn("x", _log_odds(col("probability")))
    counts = materialize(class_counts(train, [segment_col, "x"]))
    fits = _init_fits(counts, segment_col)
    completed_fits = []
    for _ in range(MAX_PASSES):
        fits = materialize(fits)
        is_active = expr(
            f"spread > 0 AND abs(step_a) + abs(step_b) > {TOLERANCE}D OR spread > 0 AND loss IS NULL"
        )
        completed_fits.append(fits.where(~is_active))
        active_fits = fits.where(is_active)
        if not (num_active := active_fits.count()):
            return union_by_name(completed_fits).selectExpr(
                segment_col,
                "all_responders AS responders",
                "all_non_responders AS non_responders",
                "try_divide(a + step_a, spread) AS slope",
                "b + step_b - centre * try_divide(a + step_a, spread) AS intercept",
            )
        fits = _run_newton_iteration(
            lookup_join(
                counts,
                active_fits,
                [segment_col],
                lookup_rows=num_active,
                spread_by=["x"],
            ),
            segment_col,
        )
    raise RuntimeError(f"Platt scaling did not converge in {MAX_PASSES} passes")


def apply_platt(
    scored: DataFrame,
    fits: DataFrame,
    segment_col: str = "customer_segment",
    id_col: str = "score_id",
) -> DataFrame:
    """Add ``calibrated_probability``, falling back to the raw probability for segments without a fit."""
    params = fits.select(segment_col, "slope", "intercept")
    calibrated = sigmoid(
        col("slope") * _log_odds(col("probability")) + col("intercept")
    )
    joined = lookup_join(
        scored,
        params,
        [segment_col],
        lookup_rows=params.count(),
        spread_by=[id_col],
        how="left",
    )
    return joined.withColumn(
        "calibrated_probability", coalesce(calibrated, "probability")
    ).drop("slope", "intercept")


def _log_odds(probability: Column) -> Column:
    clipped = clip(probability, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    return log(clipped / (1 - clipped))


def _init_fits(counts: DataFrame, segment_col: str) -> DataFrame:
    """Initialize each segment with zero slope and the log-odds of its smoothed response rate as the intercept."""
    return counts.groupBy(segment_col).agg(
        expr("sum(responders) AS all_responders"),
        expr("sum(non_responders) AS all_non_responders"),
        expr("avg(x) AS centre"),
        expr("max(x) - min(x) AS spread"),
        expr("0D AS a"),
        expr("ln((sum(responders) + 1) / (sum(non_responders) + 1)) AS b"),
        expr("double(NULL) AS loss"),
        expr("0D AS step_a"),
        expr("0D AS step_b"),
    )


def _run_newton_iteration(counts_with_fits: DataFrame, segment_col: str) -> DataFrame:
    """Accept or reject each segment's pending Newton step, and compute the next one."""
    terms = (
        counts_with_fits.selectExpr(
            "*",
            "(x - centre) / spread AS z",
            "responders + non_responders AS rows",
            "responders * ((all_responders + 1) / (all_responders + 2))"
            " + non_responders / (all_non_responders + 2) AS targets",
        )
        .selectExpr("*", "(a + step_a) * z + b + step_b AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS fitted")
        .selectExpr(
            "*",
            "rows * (greatest(margin, 0D) + log1p(exp(-abs(margin)))) - targets * margin AS row_loss",
            "targets - rows * fitted AS residual",
            "rows * fitted * (1 - fitted) AS weight",
        )
    )
    sum_exprs = {
        "trial": "row_loss",
        "r": "residual",
        "rz": "residual * z",
        "w": "weight",
        "wz": "weight * z",
        "wzz": "weight * z * z",
    }
    return (
        terms.groupBy(segment_col, *_SEGMENT_STATS_COLUMNS, *_ITERATION_COLUMNS)
        .agg(*(expr(f"sum({term}) AS {name}") for name, term in sum_exprs.items()))
        .selectExpr("*", "wzz * w - wz * wz AS determinant")
        .selectExpr(
            "*",
            "determinant > 0 AND (loss IS NULL OR trial <= loss * (1 + 1e-12D)) AS improved",
        )
        .selectExpr(
            segment_col,
            *_SEGMENT_STATS_COLUMNS,
            "if(improved, a + step_a, a) AS a",
            "if(improved, b + step_b, b) AS b",
            "if(improved, trial, loss) AS loss",
            "if(improved, (w * rz - wz * r) / determinant, step_a / 2) AS step_a",
            "if(improved, (wzz * r - wz * rz) / determinant, step_b / 2) AS step_b",
        )
    )
