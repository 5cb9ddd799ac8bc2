"""Regularized logistic regression, as an interpretable baseline for the tree models.

With a few dozen features, one pass can aggregate the full Hessian along with the gradient. Newton's
method then converges in about six passes over the data, compared with fifty for a quasi-Newton solver.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import margins_to_probabilities
from offerscore.operators.batches import (
    Arrays,
    select_as_doubles,
    store_chunks,
    sum_over_chunks,
)
from offerscore.operators.metrics import labelled
from offerscore.sources.scratch import materialize
from offerscore.sources.tables import local_table
from offerscore.training.scaling import fit_scaling

# Newton's method converges quadratically, so the final error is far smaller than this tolerance.
STEP_TOLERANCE = 1e-4
MAX_PASSES = 100

Terms = Callable[[Arrays], Sequence[np.ndarray]]


def fit_logistic(
    train: DataFrame, extract_terms: Terms, num_terms: int, penalty: float
) -> tuple[float, list[float]]:
    """Fit the intercept and coefficients, minimizing mean log loss plus ``penalty`` times the squared coefficients.

    ``extract_terms`` must return ``num_terms`` finite arrays per chunk. Raises ValueError if either class is missing.
    """
    num_rows, responders = train.selectExpr("count(*)", "count_if(label = 1)").first()
    if not 0 < responders < num_rows:
        raise ValueError("Logistic regression needs both responders and non-responders")
    term_names = [f"term_{i}" for i in range(num_terms)]
    design_chunks = store_chunks(
        train,
        lambda chunk: {
            "label": chunk["label"],
            **dict(zip(term_names, extract_terms(chunk))),
        },
    )
    ridge = np.array([0.0] + [2 * penalty] * num_terms)
    best_params = np.array(
        [np.log(responders / (num_rows - responders))] + [0.0] * num_terms
    )
    best_loss, step = np.inf, np.zeros(num_terms + 1)
    for _ in range(MAX_PASSES):
        trial_params = best_params + step
        mean_stats = (
            sum_over_chunks(
                design_chunks,
                partial(_compute_newton_stats, trial_params),
                (num_terms + 3, num_terms + 1),
            )
            / num_rows
        )
        loss = mean_stats[0, 0] + ridge @ trial_params**2 / 2
        if loss > best_loss:
            step /= 2
        else:
            best_params, best_loss = trial_params, loss
            step = np.linalg.solve(
                mean_stats[2:] + np.diag(ridge), mean_stats[1] - ridge * best_params
            )
        if np.abs(step).max() < STEP_TOLERANCE:
            intercept, *coefficients = (best_params + step).tolist()
            return intercept, coefficients
    raise RuntimeError(f"Logistic regression did not converge in {MAX_PASSES} passes")


def baseline_coefficients(features: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit the baseline and return each feature's scaling and standardized coefficient, plus the intercept."""
    train = materialize(
        select_as_doubles(labelled(features), MODEL_INPUTS, keep=["label"])
    )
    scalings = fit_scaling(train, MODEL_INPUTS)

    def standardize(chunk: Arrays) -> list[np.ndarray]:
        return [scaling.apply(chunk[name]) for name, scaling in scalings.items()]

    intercept, coefficients = fit_logistic(train, standardize, len(scalings), penalty)
    rows = [
        (name, *scaling, coefficient)
        for (name, scaling), coefficient in zip(scalings.items(), coefficients)
    ]
    schema = (
        "feature string, mean_value double, stddev_value double, coefficient double"
    )
    return local_table(
        features.sparkSession, [*rows, ("intercept", None, None, intercept)], schema
    )


def _compute_newton_stats(coefficients: np.ndarray, chunk: Arrays) -> np.ndarray:
    """Return the chunk's loss (repeated across row 0), negative gradient (row 1) and Hessian (remaining rows)."""
    labels, *terms = chunk.values()
    design_matrix = np.array([np.ones(len(labels)), *terms])
    margins = coefficients @ design_matrix
    probabilities = margins_to_probabilities(margins)
    loss = np.logaddexp(0, margins).sum() - margins @ labels
    hessian = (design_matrix * (probabilities * (1 - probabilities))) @ design_matrix.T
    return np.vstack(
        [
            np.full(len(design_matrix), loss),
            design_matrix @ (labels - probabilities),
            hessian,
        ]
    )
