"""Stage 2: build the feature table for a run date from its raw snapshot."""

from datetime import date

from pyspark.sql import SparkSession

from offerscore.functions.features import DERIVED_FEATURES
from offerscore.operators.features import build_features
from offerscore.plans.layout import StorageLayout
from offerscore.plans.report import StageReport, report_stage
from offerscore.schema import KEY
from offerscore.session import scaled_shuffle_partitions
from offerscore.sources.dated_store import DEFAULT_FILES


def preprocess(
    spark: SparkSession,
    root: str,
    run_date: date | str,
    num_files: int | None = DEFAULT_FILES,
) -> StageReport:
    """Write each customer's current record with the derived features; extra columns pass through.

    Duplicate or missing column names fail the stage before anything is written.
    """
    layout = StorageLayout(spark, root)
    raw_df = layout.raw.read(run_date)
    with scaled_shuffle_partitions(raw_df):
        stored_df = layout.features.write(
            build_features(raw_df),
            run_date,
            num_files,
            key=[KEY],
            formulas=DERIVED_FEATURES,
        )
    return report_stage(
        "preprocess", layout.features.path(run_date), stored_df, raw_df.count()
    )
