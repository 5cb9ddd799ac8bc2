"""Stage 1: extract the warehouse customer table into the raw snapshot for a run date."""

from datetime import date

from pyspark.sql import SparkSession

from offerscore.operators.records import drop_null_keys
from offerscore.plans.layout import StorageLayout
from offerscore.plans.report import StageReport, report_stage
from offerscore.sources.dated_store import DEFAULT_FILES
from offerscore.sources.warehouse import Source, read_source


def extract(
    spark: SparkSession,
    source: Source,
    root: str,
    run_date: date | str,
    num_files: int | None = DEFAULT_FILES,
) -> StageReport:
    """Write every source row with a non-null customer key, leaving all columns unchanged.

    ``run_date`` names the output partition and does not filter the source. A rerun overwrites only that partition.
    """
    source_df = read_source(spark, source)
    store = StorageLayout(spark, root).raw
    return report_stage(
        "extract",
        store.path(run_date),
        store.write(drop_null_keys(source_df), run_date, num_files),
        source_df.count(),
    )
