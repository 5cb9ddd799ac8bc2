"""Read and write run metrics as a JSON object with a nested confusion matrix and explicit nulls."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.metrics import CONFUSION_COUNTS
from offerscore.operators.metrics import METRIC_TYPES
from offerscore.sources.files import read_json, write_json
from offerscore.sources.tables import local_table


def to_nested_metrics(metrics: Mapping[str, Any]) -> dict[str, Any]:
    """Convert a flat metrics record to its storage format, nesting the four counts under ``confusion_matrix``."""
    nested = {}
    for name, value in metrics.items():
        if name not in CONFUSION_COUNTS:
            nested[name] = value
        elif value is None:
            nested["confusion_matrix"] = None
        else:
            nested.setdefault("confusion_matrix", {})[name] = value
    return nested


def _to_struct_ddl(fields: Mapping[str, Any]) -> str:
    members = (
        f"{name}: {dtype if isinstance(dtype, str) else _to_struct_ddl(dtype)}"
        for name, dtype in fields.items()
    )
    return f"struct<{', '.join(members)}>"


NESTED_METRICS_TYPE = _to_struct_ddl(to_nested_metrics(METRIC_TYPES))


def write_metrics(spark: SparkSession, path: str, metrics: Mapping[str, Any]) -> None:
    """Write a flat metrics record to ``path`` as nested JSON."""
    write_json(spark, path, to_nested_metrics(metrics))


def read_metrics(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the metrics at ``path`` as a flat record."""
    record = read_json(spark, path)
    if record is None:
        raise FileNotFoundError(f"There are no complete metrics at {path}")
    counts = record.pop("confusion_matrix") or dict.fromkeys(CONFUSION_COUNTS)
    return {**record, **counts}


def write_reports(
    report: DataFrame, key_col: str, path_fn: Callable[[Any], str]
) -> DataFrame:
    """Write each report row to the path that ``path_fn`` returns for its ``key_col`` value, and read the rows back.

    Intended for reports with one row per run date or model version, which stay small regardless of data volume.
    """
    spark = report.sparkSession
    stored_rows = []
    for row in report.collect():
        metrics = row.asDict()
        path = path_fn(metrics.pop(key_col))
        write_metrics(spark, path, metrics)
        record = {**read_metrics(spark, path), key_col: row[key_col]}
        stored_rows.append([record[name] for name in report.columns])
    return local_table(spark, stored_rows, report.schema)
