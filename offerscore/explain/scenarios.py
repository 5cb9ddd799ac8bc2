"""What-if analysis: rescore customers with a changed attribute.

Spark recomputes only the features that a scenario changes, and only the trees that use them are re-evaluated.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, expr, lit

from offerscore.functions.common import sql_double
from offerscore.functions.features import MODEL_INPUTS, build_input_overrides
from offerscore.functions.scores import DEFAULT_SCALE, sigmoid
from offerscore.functions.walk import TreeTraversal
from offerscore.model import TreeModel
from offerscore.operators.batches import batch_to_arrays, select_as_doubles
from offerscore.operators.joins import join_reports_by_key
from offerscore.operators.scoring import with_outcomes
from offerscore.schema import DATE, KEY, NUMERIC_COLS


def compute_scenario_margins(
    features: DataFrame, model: TreeModel, scenarios: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Return each customer's ``margins``, one per scenario. A scenario maps feature names to SQL overrides."""
    override_exprs = [
        f"double({sql}) AS {name}_{n}"
        for n, scenario in enumerate(scenarios)
        for name, sql in scenario.items()
    ]

    def rescore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch_to_arrays(batch)
            override_sets = [
                {name: inputs[f"{name}_{n}"] for name in scenario}
                for n, scenario in enumerate(scenarios)
            ]
            margins = np.column_stack(
                list(TreeTraversal(inputs).variants(model, override_sets))
            ).ravel()
            offsets = np.arange(0, len(margins) + 1, len(scenarios))
            yield pa.record_batch(
                {KEY: batch[KEY], "margins": pa.ListArray.from_arrays(offsets, margins)}
            )

    schema = (
        f"{KEY} {features.schema[KEY].dataType.simpleString()}, margins array<double>"
    )
    return select_as_doubles(
        features, MODEL_INPUTS, keep=[KEY, *override_exprs]
    ).mapInArrow(rescore_batches, schema)


def compute_outage_impact(
    features: DataFrame,
    model: TreeModel,
    columns: Sequence[str] = (DATE, *NUMERIC_COLS),
) -> DataFrame:
    """For each source column, summarize how scores and predictions would change if it were null in every row."""
    margins = compute_scenario_margins(
        features,
        model,
        [{}, *(build_input_overrides(name, "NULL") for name in columns)],
    )
    baseline = with_outcomes(margins.withColumn("prediction_margin", col("margins")[0]))
    stack_args = ", ".join(
        f"'{name}', margins[{index}]" for index, name in enumerate(columns, 1)
    )
    outages = baseline.selectExpr(
        "score AS base_score",
        "prediction AS base_prediction",
        f"stack({len(columns)}, {stack_args}) AS (source_column, prediction_margin)",
    )
    impact = (
        with_outcomes(outages)
        .groupBy("source_column")
        .agg(
            expr("avg(score - base_score) AS mean_score_change"),
            expr("avg(abs(score - base_score)) AS mean_abs_score_change"),
            expr("count_if(prediction > base_prediction) AS flipped_to_one"),
            expr("count_if(prediction < base_prediction) AS flipped_to_zero"),
        )
    )
    return join_reports_by_key("source_column", columns, impact).fillna(
        0, ["flipped_to_one", "flipped_to_zero"]
    )


def find_best_increments(
    features: DataFrame, model: TreeModel, column: str, increments: Sequence[float]
) -> DataFrame:
    """Return the increment to a numeric attribute that maximizes each customer's margin.

    Zero is always a candidate, and ties go to the smallest increment. Caps are reapplied and derived
    features are recomputed for each candidate.
    """
    if column not in NUMERIC_COLS:
        raise ValueError(f"{column} is not a numeric attribute")
    candidates = sorted({0, *increments})
    scenarios = [
        (
            build_input_overrides(column, f"{column} + {sql_double(increment)}")
            if increment
            else {}
        )
        for increment in candidates
    ]
    margins = col("margins")
    best_margin = array_max(margins)
    return compute_scenario_margins(features, model, scenarios).select(
        KEY,
        sigmoid(margins[candidates.index(0)]).alias("probability"),
        lit(candidates)[array_position(margins, best_margin) - 1].alias(
            "best_increment"
        ),
        sigmoid(best_margin).alias("best_probability"),
        DEFAULT_SCALE.score(sigmoid(best_margin)).alias("best_score"),
    )
