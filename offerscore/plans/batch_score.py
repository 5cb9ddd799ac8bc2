"""Stage 3: score a feature directory, then write the scored table and its metrics."""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from offerscore.functions.scores import DEFAULT_SCALE, ScoreScale
from offerscore.model import TreeModel
from offerscore.operators.columns import require_columns
from offerscore.operators.metrics import evaluate
from offerscore.operators.scoring import score_table
from offerscore.plans.layout import SCORED_TABLE
from offerscore.plans.report import StageReport, report_stage
from offerscore.schema import SCORE_OUTPUT_COLS, TARGET
from offerscore.session import scaled_shuffle_partitions
from offerscore.sources.dated_store import parse_run_date
from offerscore.sources.metrics_json import write_metrics
from offerscore.sources.parquet_folder import scan_parquet_folder
from offerscore.sources.run_log import RunLog
from offerscore.sources.scratch import working_folder
from offerscore.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringConfig:
    """Scoring and evaluation settings. ``run_log`` enables run tracking; ``now`` overrides the logged timestamp."""

    model: TreeModel
    target: str = TARGET
    scale: ScoreScale = DEFAULT_SCALE
    run_log: RunLog | None = None
    now: datetime | None = None

    def track(
        self, run_date: date, metrics: dict[str, Any], **paths: str
    ) -> str | None:
        """Log a completed run and return its ID. Tracking is optional, so a failure only logs a warning."""
        if self.run_log is None:
            return None
        try:
            return self.run_log.log_run(
                run_date, self.model, metrics, now=self.now, **paths
            )
        except Exception:
            log.warning(
                "The run of %s was scored and stored, but could not be logged",
                run_date,
                exc_info=True,
            )
            return None


@dataclass(frozen=True)
class ScoreReport(StageReport):
    """A stage report with the input file count, the run's metrics, and the run ID if the run was logged."""

    files_in: int
    metrics: dict[str, Any]
    run_id: str | None


def batch_score(
    spark: SparkSession,
    scoring: ScoringConfig,
    run_date: date | str,
    input_path: str,
    output_path: str,
    metrics_path: str,
    num_files: int | None = None,
) -> ScoreReport:
    """Score all Parquet files below ``input_path`` into ``<output_path>/scored_data.parquet``.

    Each task writes its own file, unless a reader needs a fixed number of ``files``, which costs a shuffle.
    """
    table_path = f"{output_path.rstrip('/')}/{SCORED_TABLE}"
    return score_folder(
        spark, scoring, run_date, input_path, table_path, metrics_path, num_files
    )


def score_folder(
    spark: SparkSession,
    scoring: ScoringConfig,
    run_date: date | str,
    input_path: str,
    table_path: str,
    metrics_path: str,
    num_files: int | None = None,
    schema: StructType | None = None,
) -> ScoreReport:
    """Overwrite ``table_path`` with all input columns plus the four model outputs, and write the metrics.

    Scores are staged and evaluated in the shared scratch directory, so inference runs once, the metrics describe
    exactly the published rows, and a scoring or evaluation failure leaves the previous table and metrics
    unchanged. ``schema`` is the input schema, if known.
    """
    run_date = parse_run_date(run_date)
    feature_scan = scan_parquet_folder(spark, input_path, schema)
    scored_df = require_columns(
        score_table(feature_scan.rows, scoring.model, scoring.scale), SCORE_OUTPUT_COLS
    )
    with working_folder(spark, "staged-scores") as staging_path:
        staged_df = write_table(scored_df, staging_path)
        with scaled_shuffle_partitions(staged_df.select(*SCORE_OUTPUT_COLS)):
            [metrics_row] = evaluate(staged_df, target=scoring.target).collect()
        stored_df = write_table(
            staged_df.repartition(num_files) if num_files else staged_df, table_path
        )
        metrics = metrics_row.asDict()
        write_metrics(spark, metrics_path, metrics)
    report = report_stage("score", table_path, stored_df, feature_scan.row_count)
    log.info("Wrote metrics to %s: %s", metrics_path, metrics)
    run_id = scoring.track(
        run_date,
        metrics,
        input_path=input_path,
        output_path=table_path,
        metrics_path=metrics_path,
    )
    return ScoreReport(
        **vars(report), files_in=feature_scan.file_count, metrics=metrics, run_id=run_id
    )
