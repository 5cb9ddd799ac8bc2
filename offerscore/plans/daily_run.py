"""Daily pipeline: extract, preprocess and score one run date, with support for resuming an interrupted run."""

import logging
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from offerscore.plans.batch_score import ScoringConfig, score_folder
from offerscore.plans.extract import extract
from offerscore.plans.layout import StorageLayout
from offerscore.plans.preprocess import preprocess
from offerscore.plans.report import StageReport
from offerscore.sources.dated_store import DEFAULT_FILES
from offerscore.sources.files import is_complete, read_json, write_json
from offerscore.sources.warehouse import Source

log = logging.getLogger(__name__)


class CompletedStage(NamedTuple):
    """Persisted record of a stage whose output is complete."""

    stage: str
    finished_in_attempt: int
    rows_in: int
    rows_out: int
    path: str


def run_all_stages(
    spark: SparkSession,
    source: Source,
    root: str,
    run_date: date | str,
    scoring: ScoringConfig,
    files: int | None = DEFAULT_FILES,
    resume: bool = True,
    source_id: str | None = None,
) -> list[CompletedStage]:
    """Run the three stages in order. A stage failure fails the run and skips the downstream stages.

    A stage is marked complete only after all its output is committed. If the previous run for this date and
    source was interrupted, its completed stages are skipped, unless ``resume`` is false. If the previous run
    completed, all stages run again and overwrite the date's output.

    A path, table name or query serves as its own source ID. A DataFrame has no stable identifier, so a run with a
    DataFrame source is resumed only if the caller passes the same ``source_id`` to both attempts.
    """
    layout = StorageLayout(spark, root)
    score_store = layout.scores(scoring.model.version)
    metrics_path = layout.metrics_path(scoring.model.version, run_date)

    def run_score_stage() -> StageReport:
        score_store.finish_rewrites()
        paths = layout.features.path(run_date), score_store.path(run_date), metrics_path
        return score_folder(
            spark,
            scoring,
            run_date,
            *paths,
            schema=layout.features.read(run_date).schema,
        )

    stages: list[Callable[[], StageReport]] = [
        lambda: extract(spark, source, root, run_date, files),
        lambda: preprocess(spark, root, run_date, files),
        run_score_stage,
    ]
    resolved_source_id = source_id or (
        None if isinstance(source, DataFrame) else str(source)
    )
    progress = _RunProgress(spark, layout.progress_path(run_date), resolved_source_id)
    if resume and resolved_source_id:
        progress.continue_stopped_run(len(stages))
    progress.save()
    for stage in stages[len(progress.finished) :]:
        report = stage()
        completed = CompletedStage(
            report.stage, progress.attempt, report.rows_in, report.rows_out, report.path
        )
        if progress.finished and completed.rows_in != progress.finished[-1].rows_out:
            raise RuntimeError(
                f"{completed} did not read what {progress.finished[-1]} wrote; rerun without resuming"
            )
        progress.finished.append(completed)
        progress.save()
    return progress.finished


class _RunProgress:
    """Progress checkpoint for a run date. A corrupt file is treated as no progress, which is always safe."""

    def __init__(self, spark: SparkSession, path: str, source: str | None) -> None:
        self.spark = spark
        self.path = path
        self.source = source
        self.attempt = 1
        self.finished: list[CompletedStage] = []

    def continue_stopped_run(self, num_stages: int) -> None:
        checkpoint = read_json(self.spark, self.path)
        if (
            not checkpoint
            or checkpoint["source"] != self.source
            or len(checkpoint["finished"]) == num_stages
        ):
            return
        self.attempt = checkpoint["attempt"] + 1
        for record in checkpoint["finished"]:
            if not is_complete(self.spark, record["path"]):
                break
            log.info(
                "Keeping the output of %s from attempt %d",
                record["stage"],
                record["finished_in_attempt"],
            )
            self.finished.append(CompletedStage(**record))

    def save(self) -> None:
        records = [stage._asdict() for stage in self.finished]
        write_json(
            self.spark,
            self.path,
            {"source": self.source, "attempt": self.attempt, "finished": records},
        )
