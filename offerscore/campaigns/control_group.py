"""Hold out a control group of predicted responders to measure a campaign's effect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from offerscore.functions.common import integer_divide
from offerscore.functions.scores import score_band
from offerscore.operators.ordered import with_row_numbers
from offerscore.schema import KEY
from offerscore.sources.scratch import materialize

STRATIFICATION_COLUMNS = ("customer_segment", "score_band")


def assign_control_group(
    scored: DataFrame, percent: int = 10, seed: int = 42
) -> DataFrame:
    """Return every predicted responder with an ``in_control`` flag and the sampling ``seed``.

    Exactly ``percent`` of each segment and score band, rounded half up, is held out. Customers are ordered
    by a seeded hash of their id, so the sample is deterministic regardless of row order and retries.
    """
    customers = scored.select(
        KEY,
        "customer_segment",
        score_band(col("score")).alias("score_band"),
        "prediction",
    )
    candidates = (
        materialize(customers)
        .where("prediction = 1")
        .withColumn("lot", xxhash64(lit(seed), KEY))
    )
    control_size = integer_divide(col("group_rows") * percent + 50, 100)
    return with_row_numbers(candidates, ["lot", KEY], STRATIFICATION_COLUMNS).select(
        KEY,
        *STRATIFICATION_COLUMNS,
        (col("position") <= control_size).alias("in_control"),
        lit(seed).alias("seed")
    )
