"""Shared test helpers: test data builders, result assertions and plain Python reference implementations."""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerscore.functions.features import MODEL_INPUTS
from offerscore.model import Leaf, Node, Split, TreeModel
from offerscore.schema import TABLE_SCHEMAS
from offerscore.sources.tables import local_table

# A base probability of 0.5 gives a zero base margin, so expected margins can be summed by hand.
TWO_TREE_MODEL = TreeModel(
    "two",
    "by hand",
    "boosted_trees",
    0.5,
    (
        Split(1, "credit_score", 700.0, Leaf(2, -0.5), Leaf(3, 0.5)),
        Split(
            1,
            "credit_utilization",
            0.5,
            Leaf(2, 0.5),
            Split(3, "age", 40.0, Leaf(6, -0.25), Leaf(7, -1.0)),
        ),
    ),
)
INPUTS_SCHEMA = ", ".join(
    [
        "customer_id bigint",
        "campaign_response double",
        *(f"{n} double" for n in MODEL_INPUTS),
    ]
)


def start_spark(scratch_dir: Path) -> SparkSession:
    """Start a local SparkSession that stores all its files under ``scratch_dir``."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
        "spark.local.dir": f"{scratch_dir}/local",
        "spark.checkpoint.dir": f"{scratch_dir}/shared",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def table(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from mappings, with nulls for omitted columns. ``schema`` is DDL or a declared table name."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return local_table(
        spark, [[row.get(name) for name in struct.names] for row in rows], struct
    )


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, sorted deterministically by content."""
    rows = (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row.values()
        ]
        return exact_values, [
            f"{value + 0.0:.9e}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dictionary indexed by ``keys``, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles use a tolerance; NaN equals only NaN."""
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} against {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def find_leaf(node: Node, row: Mapping) -> Leaf:
    """Traverse a tree and return the leaf that the row reaches."""
    while isinstance(node, Split):
        value = row.get(node.feature)
        node = node.left if value is not None and value < node.threshold else node.right
    return node


def predict_margin(model: TreeModel, row: Mapping) -> float:
    """Return the model's raw margin for a single row."""
    margin = model.base_margin
    for root in model.trees:
        margin += find_leaf(root, row).value
    return margin


def logistic(margin):
    """Convert a margin, or an array of margins, to probabilities."""
    return 1 / (1 + np.exp(-margin))


def pairwise_auc(labels: Iterable[float], scores: Iterable[float]) -> float:
    """Compute the exact AUC by comparing every responder with every non-responder."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        np.mean((np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2)
    )


def random_customers(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate ``INPUTS_SCHEMA`` rows whose label depends on three features.

    Some feature values are missing or infinite, and some labels are missing.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_rows):
        credit_score = rng.integers(500, 900)
        utilization = rng.random()
        age = rng.integers(18, 80)
        probability = logistic(
            (credit_score - 700) / 80 - 3 * (utilization - 0.5) - (age >= 40) / 2
        )
        row = {
            "customer_id": i,
            "campaign_response": float(rng.random() < probability),
            "credit_score": float(credit_score),
            "credit_utilization": utilization,
            "age": float(age),
            "log_income": rng.normal(11),
            "digital_customer": 1.0,
            "campaign_month": float(1 + i % 12),
        }
        if i % 10 == 0:
            row[rng.choice(["credit_score", "credit_utilization", "age"])] = [
                None,
                math.nan,
                math.inf,
            ][i % 3]
        if i % 25 == 1:
            row["campaign_response"] = [None, math.nan][i % 2]
        rows.append(row)
    return rows


def filter_labelled(rows: Iterable[Mapping]) -> list[Mapping]:
    """Return the rows whose label is 0 or 1."""
    return [row for row in rows if row["campaign_response"] in (0, 1)]


def random_scores(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate ``score_log`` rows for two runs with underconfident probabilities.

    About a third of the probabilities are tied, and some are exactly 0 or 1.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_rows):
        margin = 0.0 if i % 3 == 0 else rng.normal()
        rows.append(
            {
                "score_id": i,
                "run_date": date(2026, 3, 1 + i % 2),
                "customer_id": i // 2,
                "customer_segment": ["mass", "mass", "mass", "Mass ", None][i % 5],
                "probability": (
                    float(i % 100 // 50) if i % 50 == 7 else logistic(margin)
                ),
                "campaign_response": float(rng.random() < logistic(2 * margin - 0.3)),
            }
        )
        if i % 25 == 1:
            rows[-1]["campaign_response"] = [None, math.nan][i % 2]
    return rows
