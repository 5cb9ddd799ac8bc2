"""Validate and score batches from offices whose source system stores every attribute as a string."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, struct

from offerscore.functions.common import concat_matching_names, quoted
from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.parsing import is_not_blank
from offerscore.model import TreeModel
from offerscore.operators.columns import normalize_column_names, require_columns
from offerscore.operators.features import coerce_types, derive_features
from offerscore.operators.scoring import score_table
from offerscore.schema import (
    DATE,
    KEY,
    NUMERIC_COLS,
    REQUIRED_COLS,
    SCORE_OUTPUT_COLS,
    TARGET,
)
from offerscore.sources.scratch import materialize
from offerscore.sources.tables import write_table

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The two output tables of a validation run. Each input row appears in exactly one of them."""

    accepted: DataFrame
    quarantined: DataFrame

    def verdicts(self, *columns: str) -> DataFrame:
        """Return the given columns for every row, along with its ``status`` and ``bad_columns``."""
        accepted = self.accepted.select(
            *columns, lit("accepted").alias("status"), lit("").alias("bad_columns")
        )
        quarantined = self.quarantined.select(
            *columns, lit("quarantined").alias("status"), "bad_columns"
        )
        return accepted.unionByName(quarantined)

    def counts_by_batch(self) -> DataFrame:
        """Count the accepted and quarantined rows in each batch."""
        counts = [
            count_if(col("status") == status).alias(status) for status in self._fields
        ]
        return self.verdicts("batch_name").groupBy("batch_name").agg(*counts)


def quarantine_bad_lines(df: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid rows to ``accepted`` with parsed types, and invalid rows to ``quarantined`` in raw form.

    Per-batch counts are written to ``batch_counts``. All three tables are stored under ``output_dir``.
    """
    df = require_columns(normalize_column_names(df), ["batch_name", *REQUIRED_COLS])
    flagged = coerce_types(_with_original(df)).withColumn(
        "bad_columns", _invalid_columns()
    )
    # Parsing is expensive, so both outputs read from one checkpoint, which keeps raw values only for invalid rows.
    staged = materialize(
        flagged.withColumn("_original", expr("if(bad_columns = '', NULL, _original)"))
    )
    result = ValidationResult(
        write_table(
            staged.where("bad_columns = ''").drop("_original", "bad_columns"),
            f"{output_dir}/accepted",
        ),
        write_table(
            staged.where("bad_columns <> ''").select("_original.*", "bad_columns"),
            f"{output_dir}/quarantined",
        ),
    )
    counts = write_table(result.counts_by_batch(), f"{output_dir}/batch_counts")
    if log.isEnabledFor(logging.INFO):
        for batch in counts.toLocalIterator():
            log.info("Batch %s: %d accepted, %d quarantined", *batch)
    return result


def score_raw_lines(df: DataFrame, model: TreeModel) -> DataFrame:
    """Return every raw row with the model outputs and a count of missing model inputs appended.

    Features are derived from a typed copy of the row, so the raw values are preserved for auditing.
    """
    output_cols = ("missing_inputs", *SCORE_OUTPUT_COLS)
    df = require_columns(normalize_column_names(df), REQUIRED_COLS).drop(*output_cols)
    features = derive_features(_with_original(df))
    missing_count = expr(
        " + ".join(f"int({name} IS NULL OR isnan({name}))" for name in MODEL_INPUTS)
    )
    return score_table(
        features.withColumn("missing_inputs", missing_count), model
    ).select("_original.*", *output_cols)


def _with_original(df: DataFrame) -> DataFrame:
    return df.withColumn("_original", struct(*map(quoted, df.columns)))


def _invalid_columns() -> Column:
    """List the columns that failed to parse or would break evaluation. Blank attributes are missing, not invalid."""
    checks = {name: col(name).isNull() for name in (DATE, *NUMERIC_COLS, TARGET)}
    checks[TARGET] |= ~col(TARGET).isin(0, 1)
    violations = {
        name: is_invalid & is_not_blank(col("_original")[name])
        for name, is_invalid in checks.items()
    }
    return concat_matching_names({KEY: col(KEY).isNull(), **violations})
