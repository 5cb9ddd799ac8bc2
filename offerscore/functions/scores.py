"""Convert margins to probabilities, predicted classes and three-digit scores."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, least, lit, rint, when


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function in a numerically stable form that avoids overflow."""
    exp_neg_abs = exp(-F.abs(margin))
    return when(margin >= 0, 1.0).otherwise(exp_neg_abs) / (1 + exp_neg_abs)


@dataclass(frozen=True)
class ScoreScale:
    """A linear integer scale and a decision threshold for reporting probabilities."""

    low: int = 100
    high: int = 999
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if self.low >= self.high or not 0 <= self.threshold <= 1:
            raise ValueError(f"{self} needs low < high and a threshold between 0 and 1")

    def prediction(self, probability: Column) -> Column:
        """Return 1 when the probability is at least the threshold, otherwise 0."""
        return (probability >= self.threshold).cast("bigint")

    def score(self, probability: Column) -> Column:
        """Scale the probability to a score, rounded half to even and clipped to the bounds."""
        points = rint(self.low + (self.high - self.low) * probability)
        return (
            when(points < self.low, self.low)
            .when(points > self.high, self.high)
            .otherwise(points)
            .cast("bigint")
        )


DEFAULT_SCALE = ScoreScale()


def score_band(score: Column) -> Column:
    """Return the hundreds digit of a score."""
    return floor(score / 100).cast("int")


def probability_bin(probability: Column, num_bins: int = 10) -> Column:
    """Return the zero-based equal-width bin index of a probability; a probability of 1 falls in the last bin."""
    return least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
