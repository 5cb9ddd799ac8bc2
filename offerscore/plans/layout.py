"""Storage layout for job outputs under a single root directory."""

from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import SparkSession

from offerscore.sources.dated_store import DatedStore, parse_run_date
from offerscore.sources.files import list_names

SCORED_TABLE = "scored_data.parquet"


@dataclass(frozen=True)
class StorageLayout:
    """Directory layout under ``root``::

    raw/run_date=<date>/
    features/run_date=<date>/
    output/model_version=<version>/scored_data.parquet/run_date=<date>/
    output/model_version=<version>/metrics/run_date=<date>/metrics.json
    progress/<date>.json
    release/current.json
    release/status/<date>.json
    release/attempts/<id>/scored_data.parquet/run_date=<date>/
    release/attempts/<id>/metrics.json
    """

    spark: SparkSession
    root: str

    @property
    def raw(self) -> DatedStore:
        """The raw snapshot store."""
        return DatedStore(self.spark, f"{self.root}/raw")

    @property
    def features(self) -> DatedStore:
        """The feature table store."""
        return DatedStore(self.spark, f"{self.root}/features")

    def scores(self, model_version: str) -> DatedStore:
        """Return the score store for a model version."""
        return DatedStore(self.spark, f"{self._output(model_version)}/{SCORED_TABLE}")

    def stores(self) -> list[DatedStore]:
        """Return all stores with customer data: raw snapshots, features, and scores for each version and release."""
        parent_dirs = f"{self.root}/output", f"{self.root}/release/attempts"
        output_dirs = [
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in list_names(self.spark, parent)
        ]
        score_stores = [
            DatedStore(self.spark, f"{output_dir}/{SCORED_TABLE}")
            for output_dir in output_dirs
        ]
        return [
            store for store in (self.raw, self.features, *score_stores) if store.dates()
        ]

    def metrics_path(self, model_version: str, run_date: date | str) -> str:
        """Return the metrics file path for a model version and run date."""
        return f"{self._output(model_version)}/metrics/run_date={parse_run_date(run_date)}/metrics.json"

    def progress_path(self, run_date: date | str) -> str:
        """Return the path of the checkpoint file that lists a run date's completed stages."""
        return f"{self.root}/progress/{parse_run_date(run_date)}.json"

    @property
    def release_pointer_path(self) -> str:
        """The path of the pointer file that identifies the currently published attempt."""
        return f"{self.root}/release/current.json"

    def release_status_path(self, run_date: date | str) -> str:
        """Return the path of the release status file for a date's latest run."""
        return f"{self.root}/release/status/{parse_run_date(run_date)}.json"

    def release_scores(self, attempt_id: str) -> DatedStore:
        """Return the score store for a release attempt."""
        return DatedStore(
            self.spark, f"{self.root}/release/attempts/{attempt_id}/{SCORED_TABLE}"
        )

    def release_metrics_path(self, attempt_id: str) -> str:
        """Return the metrics file path for a release attempt."""
        return f"{self.root}/release/attempts/{attempt_id}/metrics.json"

    def _output(self, model_version: str) -> str:
        return f"{self.root}/output/model_version={quote(model_version, safe='')}"
