"""Backfill features, scores and metrics from historical raw snapshots."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from offerscore.operators.columns import (
    normalize_column_names,
    require_columns,
    union_by_name,
)
from offerscore.operators.features import build_features
from offerscore.operators.metrics import METRIC_TYPES, evaluate
from offerscore.operators.scoring import score_table
from offerscore.plans.batch_score import ScoringConfig
from offerscore.plans.layout import StorageLayout
from offerscore.schema import KEY, REQUIRED_COLS, SCORE_OUTPUT_COLS, TARGET
from offerscore.session import scaled_shuffle_partitions
from offerscore.sources.dated_store import parse_run_date
from offerscore.sources.metrics_json import read_metrics, write_metrics, write_reports
from offerscore.sources.tables import local_table

log = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    root: str,
    scoring: ScoringConfig,
    first: date | str | None = None,
    last: date | str | None = None,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the output partitions from ``first`` to ``last`` inclusive (default: all), leaving others unchanged.

    Reads the raw snapshots under ``root``, or ``snapshots`` if given, which must have a ``run_date``
    column. All dates are processed in the same Spark jobs but computed independently. Dates with no
    customers get empty partitions. Returns the stored metrics and the ``raw_rows`` count for each date.
    """
    layout = StorageLayout(spark, root)
    first = parse_run_date(first or date.min)
    last = parse_run_date(last or date.max)
    run_dates, raw_df = (
        _read_snapshots(layout, first, last)
        if snapshots is None
        else ([], normalize_column_names(snapshots))
    )
    raw_df = require_columns(raw_df, ["run_date", *REQUIRED_COLS]).where(
        f"run_date BETWEEN DATE'{first}' AND DATE'{last}'"
    )
    counts = raw_df.groupBy("run_date").agg(count("*"), count(KEY)).collect()
    raw_row_counts = dict.fromkeys(run_dates, 0) | {
        day: row_count for day, row_count, _ in counts
    }
    empty_dates = set(raw_row_counts) - {
        day for day, _, non_null_key_count in counts if non_null_key_count
    }
    date_filter = col("run_date").isin(list(raw_row_counts))

    features_df = build_features(raw_df, within=["run_date"])
    with scaled_shuffle_partitions(raw_df):
        layout.features.write_partitions(features_df, empty_dates)
    scores_df = score_table(
        layout.features.read_all(features_df.schema).where(date_filter),
        scoring.model,
        scoring.scale,
    )
    score_store = layout.scores(scoring.model.version)
    score_store.write_partitions(scores_df, empty_dates)

    store_metrics(
        layout,
        scoring.model.version,
        score_store.read_all(scores_df.schema).where(date_filter),
        scoring.target,
    )
    results = []
    for day in sorted(raw_row_counts):
        metrics_path = layout.metrics_path(scoring.model.version, day)
        if day in empty_dates:
            write_metrics(
                spark,
                metrics_path,
                evaluate(score_store.read(day), target=scoring.target).first().asDict(),
            )
        metrics = read_metrics(spark, metrics_path)
        paths = {
            "input_path": layout.features.path(day),
            "output_path": score_store.path(day),
            "metrics_path": metrics_path,
        }
        scoring.track(day, metrics, **paths)
        log.info(
            "Rebuilt %s from %d raw rows", score_store.path(day), raw_row_counts[day]
        )
        results.append(
            [day, raw_row_counts[day], *(metrics[name] for name in METRIC_TYPES)]
        )
    column_types = {"run_date": "date", "raw_rows": "bigint", **METRIC_TYPES}
    return local_table(
        spark,
        results,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def store_metrics(
    layout: StorageLayout,
    model_version: str,
    scores_df: DataFrame,
    target: str = TARGET,
) -> DataFrame:
    """Evaluate the stored scores per run date, overwrite each metrics file, and return the written metrics."""
    with scaled_shuffle_partitions(scores_df.select(*SCORE_OUTPUT_COLS)):
        metrics_df = evaluate(scores_df, ["run_date"], target)
        return write_reports(
            metrics_df, "run_date", lambda day: layout.metrics_path(model_version, day)
        )


def _read_snapshots(
    layout: StorageLayout, first: date, last: date
) -> tuple[list[date], DataFrame]:
    """Return the snapshot dates in the range and their rows.

    Each schema is validated separately because the source schema may have changed between snapshots.
    """
    run_dates = [day for day in layout.raw.dates() if first <= day <= last]
    if not run_dates:
        raise FileNotFoundError(
            f"{layout.raw.root} holds no snapshot from {first} to {last}"
        )
    schema_groups = layout.raw.read_by_schema(run_dates)
    return run_dates, union_by_name(
        [
            require_columns(normalize_column_names(df), REQUIRED_COLS)
            for _, df in schema_groups
        ]
    )
