"""Column expressions used to build evaluation and monitoring metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    isnan,
    lit,
    log,
    raise_error,
    when,
)

from offerscore.functions.common import ratio_or_zero

CONFUSION_COUNTS = (
    "true_negative",
    "false_positive",
    "false_negative",
    "true_positive",
)

# Log loss clips probabilities to [LOSS_CLIP, 1 - LOSS_CLIP]. This is float64 machine epsilon.
LOSS_CLIP = 2.0**-52
# Lower bound applied to each bin's share in the population stability index (PSI).
SHARE_FLOOR = 0.0001


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to the given bounds, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def validate_label(label: Column) -> Column:
    """Return a numeric label as 0 or 1, or null if it is null or NaN. Any other value fails the job."""
    error_message = concat(lit("Labels must be 0 or 1, found "), label.cast("string"))
    return (
        when(label.isNull() | isnan(label), None)
        .when(label.isin(0, 1), label.cast("int"))
        .otherwise(raise_error(error_message))
    )


def log_loss_term(label: Column, probability: Column) -> Column:
    """Return the negative log of the clipped probability of the true class; null if the label is missing."""
    true_class_probability = when(label == 1, probability).when(
        label == 0, 1 - probability
    )
    return -log(clip(true_class_probability, LOSS_CLIP, 1 - LOSS_CLIP))


def classification_rates() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the confusion matrix columns; a zero divisor gives 0."""
    true_negative, false_positive, false_negative, true_positive = map(
        col, CONFUSION_COUNTS
    )
    correct = true_positive + true_negative
    incorrect = false_positive + false_negative
    return {
        "accuracy": ratio_or_zero(correct, correct + incorrect),
        "precision": ratio_or_zero(true_positive, true_positive + false_positive),
        "recall": ratio_or_zero(true_positive, true_positive + false_negative),
        "f1": ratio_or_zero(2 * true_positive, 2 * true_positive + incorrect),
    }


def stability_term(share: Column, baseline_share: Column) -> Column:
    """Return one bin's contribution to the PSI; 0 if the bin is empty in both populations."""
    actual = greatest(share, lit(SHARE_FLOOR))
    expected = greatest(baseline_share, lit(SHARE_FLOOR))
    return (actual - expected) * log(actual / expected)
