"""Track scoring runs in append-only Parquet tables that can be queried with Spark or SQL."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.metrics import CONFUSION_COUNTS
from offerscore.model import TreeModel
from offerscore.operators.metrics import METRICS
from offerscore.sources.files import write_json
from offerscore.sources.metrics_json import NESTED_METRICS_TYPE, to_nested_metrics
from offerscore.sources.tables import local_table

# Run log label for scoring with nested conditional expressions.
SCORING_METHOD = "IF_ELSE"
TRACKED_METRICS = tuple(
    name for name in METRICS if name not in (*CONFUSION_COUNTS, "evaluation_status")
)

_METRICS_SCHEMA = "run_id string, run_date date, metric string, value double"
_RUNS_SCHEMA = (
    "run_id string, run_name string, run_date date, experiment_name string, model_name string, "
    "model_version string, model_type string, number_of_trees int, scoring_method string, "
    f"input_path string, output_path string, metrics_path string, metrics {NESTED_METRICS_TYPE}"
)


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class RunLog:
    """Run tracking store under ``root``: the ``runs`` and ``metrics`` tables, and per-run JSON in ``artifacts``."""

    spark: SparkSession
    root: str
    experiment_name: str = "campaign-response"

    def runs(self) -> DataFrame:
        """Return one row per logged run, with its parameters and nested metrics."""
        return self._read("runs", _RUNS_SCHEMA)

    def metrics(self) -> DataFrame:
        """Return one row per logged run and non-null numeric metric."""
        return self._read("metrics", _METRICS_SCHEMA)

    def summary(self, run_id: str) -> DataFrame:
        """Read a run's JSON summary artifact, using the same schema as ``runs``."""
        return self.spark.read.schema(_RUNS_SCHEMA).json(
            f"{self.root}/artifacts/{run_id}/summary.json"
        )

    def log_metrics(self, metrics_by_run: Mapping[str, Mapping[str, Any]]) -> None:
        """Append numeric metrics from a mapping of run IDs to flat records that include ``run_date``."""
        rows = [
            (run_id, record["run_date"], name, float(record[name]))
            for run_id, record in metrics_by_run.items()
            for name in TRACKED_METRICS
            if record[name] is not None
        ]
        self._append("metrics", rows, _METRICS_SCHEMA)

    def log_run(
        self,
        run_date: date,
        model: TreeModel,
        metrics: Mapping[str, Any],
        *,
        input_path: str,
        output_path: str,
        metrics_path: str,
        now: datetime | None = None,
    ) -> str:
        """Log a completed run and return its ID. The row in ``runs`` is written last."""
        run_id = new_run_id()
        logged_at = (now or datetime.now(timezone.utc)).astimezone(timezone.utc)
        summary = {
            "run_id": run_id,
            "run_name": f"scoring-{run_date}-{logged_at:%H%M%S}",
            "run_date": run_date,
            "experiment_name": self.experiment_name,
            "model_name": model.name,
            "model_version": model.version,
            "model_type": model.model_type,
            "number_of_trees": len(model.trees),
            "scoring_method": SCORING_METHOD,
            "input_path": input_path,
            "output_path": output_path,
            "metrics_path": metrics_path,
            "metrics": to_nested_metrics(metrics),
        }
        write_json(
            self.spark,
            f"{self.root}/artifacts/{run_id}/metrics.json",
            summary["metrics"],
        )
        write_json(self.spark, f"{self.root}/artifacts/{run_id}/summary.json", summary)
        self.log_metrics({run_id: {**metrics, "run_date": run_date}})
        self._append("runs", [tuple(summary.values())], _RUNS_SCHEMA)
        return run_id

    def _append(self, table: str, rows: list[tuple], schema: str) -> None:
        """Append rows in a unique subdirectory so that commits from concurrent runs cannot conflict."""
        local_table(self.spark, rows, schema).coalesce(1).write.parquet(
            f"{self.root}/{table}/{uuid.uuid4().hex}"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.root}/{table}")
        )
