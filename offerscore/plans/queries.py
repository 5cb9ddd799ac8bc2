"""Pipeline jobs over the tables in a data directory. Each writes to a new root in the shared scratch directory."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from offerscore.datasets import RUN_DATE, customer_features, logged_scores
from offerscore.functions.features import DERIVED_FEATURES
from offerscore.operators.columns import normalize_column_names
from offerscore.operators.metrics import METRIC_TYPES, evaluate
from offerscore.operators.runs import collect_run_dates
from offerscore.plans.backfill import backfill
from offerscore.plans.batch_score import ScoreReport, ScoringConfig, batch_score
from offerscore.plans.daily_run import run_all_stages
from offerscore.plans.extract import extract
from offerscore.plans.layout import StorageLayout
from offerscore.plans.preprocess import preprocess
from offerscore.plans.release import get_current_release, validate_and_publish
from offerscore.schema import KEY, REQUIRED_COLS, SCORE_OUTPUT_COLS, TARGET
from offerscore.sources.dated_store import KEEP_PARTITIONS
from offerscore.sources.metrics_json import read_metrics, write_reports
from offerscore.sources.model_store import load_model
from offerscore.sources.run_log import RunLog, new_run_id
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import local_table, read_table, table_path

RERUN_DATE = date(2026, 9, 6)
RUN_CLOCK = datetime.combine(RUN_DATE, time(6, 30), timezone.utc)

_RELEASES_SCHEMA = (
    "run_date date, status string, failed_inputs string, released_run_date date, released_rows bigint, "
    "released_score_sum bigint, row_count bigint, score_mean double, roc_auc double"
)


def extract_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored raw snapshot of the customer table, with the consent struct flattened into two columns."""
    root = new_scratch_path(spark, "extract")
    stored_df = extract(
        spark, table_path(data_dir, "customer_records"), root, RUN_DATE
    ).stored
    return _flatten_consent(normalize_column_names(stored_df))


def preprocess_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature table: each customer's current record with the 23 derived features."""
    root = new_scratch_path(spark, "preprocess")
    extract(spark, table_path(data_dir, "customer_records"), root, RUN_DATE)
    return preprocess(spark, root, RUN_DATE).stored.select(
        *REQUIRED_COLS, *DERIVED_FEATURES
    )


def batch_score_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch scoring and return each customer's label and four model outputs from the stored table."""
    return stored_scored_table(spark, data_dir).select(KEY, TARGET, *SCORE_OUTPUT_COLS)


def stored_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch scoring and return the attributes, features and model outputs from the stored table."""
    report = _score_features(
        spark,
        data_dir,
        new_scratch_path(spark, "score"),
        ScoringConfig(load_model(spark, data_dir)),
    )
    return report.stored.select(*REQUIRED_COLS, *DERIVED_FEATURES, *SCORE_OUTPUT_COLS)


def stored_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch scoring and read its JSON metrics back as a single row."""
    root = new_scratch_path(spark, "score")
    _score_features(spark, data_dir, root, ScoringConfig(load_model(spark, data_dir)))
    return _read_metrics_row(spark, f"{root}/output/metrics.json")


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from extraction to evaluation, and return the stored metrics."""
    root = new_scratch_path(spark, "run")
    model = load_model(spark, data_dir)
    extract_stage, *_ = run_all_stages(
        spark,
        table_path(data_dir, "customer_records"),
        root,
        RUN_DATE,
        ScoringConfig(model),
    )
    metrics_df = _read_metrics_row(
        spark, StorageLayout(spark, root).metrics_path(model.version, RUN_DATE)
    )
    raw_row_count = lit(extract_stage.rows_out).cast("bigint")
    return metrics_df.select(
        lit(RUN_DATE).alias("run_date"), raw_row_count.alias("raw_rows"), "*"
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score distribution and classification metrics for past runs, writing one JSON object per run."""
    root = new_scratch_path(spark, "metrics")
    metrics_df = evaluate(logged_scores(spark, data_dir), ["run_date"])
    return write_reports(
        metrics_df,
        "run_date",
        lambda run_date: f"{root}/run_date={run_date}/metrics.json",
    )


def run_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each past run and return the metrics history, with one row per run and non-null numeric metric."""
    run_log = RunLog(spark, new_scratch_path(spark, "run-log"))
    runs = evaluate(logged_scores(spark, data_dir), ["run_date"]).collect()
    run_log.log_metrics({new_run_id(): run.asDict() for run in runs})
    return run_log.metrics()


def run_summary_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run table after one tracked scoring run, with its name, model, paths and key metrics."""
    run_log, _ = _run_tracked_scoring(spark, data_dir)
    metric_cols = [
        f"metrics.{name}"
        for name in ("row_count", "score_mean", "roc_auc", "evaluation_status")
    ]
    return run_log.runs().select("*", *metric_cols).drop("metrics")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, model and all metrics of one tracked scoring run, read from its summary file."""
    run_log, run_id = _run_tracked_scoring(spark, data_dir)
    param_cols = [
        "run_name",
        "run_date",
        "model_name",
        "model_version",
        "model_type",
        "number_of_trees",
    ]
    summary_df = run_log.summary(run_id).select(*param_cols, "metrics.*")
    return summary_df.select("*", "confusion_matrix.*").select(
        *param_cols, *METRIC_TYPES
    )


def rerun_replaces_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the extract for one date, then summarize every date partition in the snapshot store."""
    root = new_scratch_path(spark, "rerun")
    store = StorageLayout(spark, root).raw
    store.write_dates(read_table(spark, data_dir, "raw_snapshots"))
    extract(spark, read_table(spark, data_dir, "customer_records"), root, RERUN_DATE)
    return (
        store.read_all()
        .groupBy("run_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("records"),
            count_distinct(KEY).alias("customers"),
            F.max("record_id").alias("max_record_id"),
        )
    )


def backfill_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every past raw snapshot with the production model and return the metrics."""
    snapshots_df = read_table(spark, data_dir, "raw_snapshots")
    return backfill(
        spark,
        new_scratch_path(spark, "backfill"),
        ScoringConfig(load_model(spark, data_dir)),
        snapshots=snapshots_df,
    )


def publish_checked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish each past snapshot's scores, and return the status and current release after each run."""
    layout = StorageLayout(spark, new_scratch_path(spark, "releases"))
    scoring = ScoringConfig(load_model(spark, data_dir))
    snapshots_df = read_table(spark, data_dir, "raw_snapshots")
    history = []
    for run_date in collect_run_dates(snapshots_df):
        result = validate_and_publish(
            layout, snapshots_df.where(col("run_date") == run_date), run_date, scoring
        )
        history.append(
            [
                run_date,
                result.status,
                ",".join(result.failed_inputs),
                *_summarize_current_release(layout),
            ]
        )
    return local_table(spark, history, _RELEASES_SCHEMA)


def _summarize_current_release(layout: StorageLayout) -> list:
    release = get_current_release(layout)
    if release is None:
        return [None] * 6
    [totals] = release.scores.agg(count("*"), F.sum("score")).collect()
    return [
        release.run_date,
        *totals,
        *(release.metrics[name] for name in ("row_count", "score_mean", "roc_auc")),
    ]


def _score_features(
    spark: SparkSession, data_dir: str, root: str, scoring: ScoringConfig
) -> ScoreReport:
    """Write the feature table under ``root`` and run batch scoring on it."""
    store = StorageLayout(spark, root).features
    store.write(customer_features(spark, data_dir), RUN_DATE, KEEP_PARTITIONS)
    return batch_score(
        spark,
        scoring,
        RUN_DATE,
        store.path(RUN_DATE),
        f"{root}/output",
        f"{root}/output/metrics.json",
    )


def _run_tracked_scoring(spark: SparkSession, data_dir: str) -> tuple[RunLog, str]:
    root = new_scratch_path(spark, "tracked-run")
    scoring = ScoringConfig(
        load_model(spark, data_dir),
        run_log=RunLog(spark, f"{root}/run-log"),
        now=RUN_CLOCK,
    )
    return scoring.run_log, _score_features(spark, data_dir, root, scoring).run_id


def _read_metrics_row(spark: SparkSession, path: str) -> DataFrame:
    metrics = read_metrics(spark, path)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in METRIC_TYPES.items())
    return local_table(spark, [[metrics[name] for name in METRIC_TYPES]], schema)


def _flatten_consent(df: DataFrame) -> DataFrame:
    consent_index = df.columns.index("consent")
    flag_cols = [
        col(f"consent.{channel}").alias(f"consent_{channel}")
        for channel in ("email", "phone")
    ]
    return df.select(
        *df.columns[:consent_index], *flag_cols, *df.columns[consent_index + 1 :]
    )
