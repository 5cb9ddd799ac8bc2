"""Reporting and logging for the output table of a pipeline stage."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10


@dataclass(frozen=True)
class StageReport:
    """The table a stage wrote to ``path``, with its schema, input and output row counts, and sample rows."""

    stage: str
    path: str
    stored: DataFrame
    rows_in: int
    rows_out: int
    sample: list[Row]


def report_stage(
    stage: str, path: str, stored_df: DataFrame, rows_in: int
) -> StageReport:
    """Count and sample a stored table, and log the report at INFO level.

    The count comes from the stored files because an accumulator double-counts when tasks are retried after
    executor loss. The report is not persisted, since data erasure would not cover its sample rows.
    """
    report = StageReport(
        stage, path, stored_df, rows_in, stored_df.count(), stored_df.take(SAMPLE_ROWS)
    )
    log.info(
        "%s read %d rows and wrote %d to %s",
        stage,
        report.rows_in,
        report.rows_out,
        path,
    )
    log.info("Schema:\n%s", stored_df.schema.treeString())
    log.info("Sample:\n%s", "\n".join(map(str, report.sample)))
    return report
