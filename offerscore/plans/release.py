"""Write-audit-publish: release scores only after validation and evaluation, so a bad run keeps the last good release.

Each attempt writes to its own directory. Consumers resolve the current release through a small pointer file that
is replaced last, so a run's scores and metrics become visible together or not at all.
"""

import uuid
from datetime import date
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from offerscore.functions.features import MODEL_INPUTS
from offerscore.operators.features import build_features
from offerscore.operators.metrics import evaluate
from offerscore.operators.scoring import score_table
from offerscore.plans.batch_score import ScoringConfig
from offerscore.plans.layout import StorageLayout
from offerscore.session import scaled_shuffle_partitions
from offerscore.sources.dated_store import KEEP_PARTITIONS, parse_run_date
from offerscore.sources.files import read_json, write_json
from offerscore.sources.metrics_json import read_metrics, write_metrics

MAX_MISSING_RATE = 0.2


class Release(NamedTuple):
    """The published scores and metrics of a run."""

    run_date: date
    scores: DataFrame
    metrics: dict[str, Any]


class PublishResult(NamedTuple):
    """A run's status (``published``, ``withheld`` or ``unfinished``) and the sorted inputs that failed validation."""

    status: str
    failed_inputs: list[str]


def validate_and_publish(
    layout: StorageLayout,
    raw_df: DataFrame,
    run_date: date | str,
    scoring: ScoringConfig,
    max_missing_rate: float = MAX_MISSING_RATE,
) -> PublishResult:
    """Score a date's raw rows and publish them unless an input's null or NaN rate exceeds ``max_missing_rate``.

    The result is also written to the date's ``release_status_path``. If the run fails, it stays ``unfinished``.
    """
    spark, run_date, attempt_id = (
        layout.spark,
        parse_run_date(run_date),
        uuid.uuid4().hex,
    )

    def write_status(result: PublishResult) -> PublishResult:
        write_json(spark, layout.release_status_path(run_date), result._asdict())
        return result

    write_status(PublishResult("unfinished", []))
    with scaled_shuffle_partitions(raw_df):
        scored_df = score_table(
            build_features(raw_df), scoring.model, scoring.scale
        ).drop("run_date")
        stored_df = layout.release_scores(attempt_id).write(
            scored_df, run_date, KEEP_PARTITIONS
        )
        if failed_inputs := _find_inputs_over_missing_limit(
            stored_df, Fraction(str(max_missing_rate))
        ):
            return write_status(PublishResult("withheld", failed_inputs))
        [metrics_row] = evaluate(stored_df, target=scoring.target).collect()
    write_metrics(spark, layout.release_metrics_path(attempt_id), metrics_row.asDict())
    write_json(
        spark,
        layout.release_pointer_path,
        {"run_date": run_date, "attempt": attempt_id},
    )
    return write_status(PublishResult("published", []))


def get_current_release(layout: StorageLayout) -> Release | None:
    """Return the current release, or None if no run has been published."""
    pointer = read_json(layout.spark, layout.release_pointer_path)
    if pointer is None:
        return None
    run_date = parse_run_date(pointer["run_date"])
    attempt_id = pointer["attempt"]
    metrics = read_metrics(layout.spark, layout.release_metrics_path(attempt_id))
    return Release(run_date, layout.release_scores(attempt_id).read(run_date), metrics)


def _find_inputs_over_missing_limit(
    df: DataFrame, max_missing_rate: Fraction
) -> list[str]:
    non_missing_exprs = (f"count(nanvl(double({name}), NULL))" for name in MODEL_INPUTS)
    [(row_count, *counts)] = df.selectExpr("count(*)", *non_missing_exprs).collect()
    return sorted(
        name
        for name, count in zip(MODEL_INPUTS, counts)
        if row_count - count > max_missing_rate * row_count
    )
