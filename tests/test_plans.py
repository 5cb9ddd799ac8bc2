"""Tests for the three pipeline stages, end-to-end runs, backfills and the CLI."""

import json
import logging
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from offerscore import cli
from offerscore.operators.columns import MissingColumnsError
from offerscore.plans import daily_run, queries
from offerscore.plans.backfill import backfill
from offerscore.plans.batch_score import ScoringConfig, batch_score
from offerscore.plans.daily_run import run_all_stages
from offerscore.plans.extract import extract
from offerscore.plans.layout import StorageLayout
from offerscore.plans.preprocess import preprocess
from offerscore.plans.release import get_current_release, validate_and_publish
from offerscore.plans.sql import METRICS_REPORT, STORED_RUN_METRICS
from offerscore.schema import NUMERIC_COLS
from offerscore.sources.metrics_json import read_metrics
from offerscore.sources.model_store import save_model
from offerscore.sources.run_log import TRACKED_METRICS, RunLog
from offerscore.upkeep.customer_feed import customer_keyed_table
from tests.support import (
    INPUTS_SCHEMA,
    TWO_TREE_MODEL,
    collect_by_key,
    random_customers,
    table,
)

DAY = date(2026, 10, 6)
NEXT_DAY = date(2026, 10, 7)
SCORING = ScoringConfig(TWO_TREE_MODEL)


@pytest.fixture(scope="module")
def source(spark):
    """Forty customers with two records each, plus one row with a null customer_id."""
    rows = [
        {
            "record_id": i,
            "customer_id": i % 40 if i < 80 else None,
            "updated_at": datetime(2026, 1, 1),
            "credit_score": 640 + i,
            "campaign_response": i % 2,
            "notes": "kept as it is",
        }
        for i in range(81)
    ]
    return table(spark, "customer_records", rows)


def list_parquet_files(folder):
    return sorted(map(str, Path(folder).rglob("*.parquet")))


def test_stages_report_counts_schema_and_sample(spark, source, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "offerscore"):
        extract(spark, source, str(tmp_path), DAY)
        report = preprocess(spark, str(tmp_path), DAY)
    assert (
        "extract read 81 rows and wrote 80" in caplog.text
        and "preprocess read 80 rows and wrote 40" in caplog.text
    )
    assert "log_income: double" in caplog.text and "kept as it is" in caplog.text
    assert len(report.sample) == 10 and len(list_parquet_files(report.path)) == 5


def test_report_captures_untruncated_sample_at_any_log_level(spark, source, tmp_path):
    report = extract(
        spark, source.withColumn("notes", lit("long note " * 50)), str(tmp_path), DAY
    )
    extract(spark, source.limit(0), str(tmp_path), DAY)
    assert (report.rows_in, report.rows_out) == (81, 80)
    assert [row.notes for row in report.sample] == ["long note " * 50] * 10


def test_failed_stage_writes_nothing_and_skips_downstream_stages(
    spark, source, tmp_path
):
    with pytest.raises(MissingColumnsError, match="age, credit_score"):
        run_all_stages(
            spark, source.drop("age", "credit_score"), str(tmp_path), DAY, SCORING
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["progress", "raw"]


def fail_before_scoring(run_pipeline, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily_run, "score_folder", lambda *_, **__: 1 / 0)
        run_pipeline()


def test_interrupted_run_resumes_and_completed_run_restarts(
    spark, source, tmp_path, monkeypatch
):
    run_pipeline = partial(
        run_all_stages,
        spark,
        source,
        str(tmp_path),
        DAY,
        SCORING,
        source_id="morning load",
    )
    fail_before_scoring(run_pipeline, monkeypatch)
    files_before = list_parquet_files(tmp_path)

    stages = [stage[:4] for stage in run_pipeline()]
    assert stages == [
        ("extract", 1, 81, 80),
        ("preprocess", 1, 80, 40),
        ("score", 2, 40, 40),
    ]
    assert set(files_before) < set(list_parquet_files(tmp_path))
    metrics = read_metrics(
        spark, StorageLayout(spark, str(tmp_path)).metrics_path("two", DAY)
    )

    assert [stage.finished_in_attempt for stage in run_pipeline()] == [1, 1, 1]
    assert not set(files_before) & set(list_parquet_files(tmp_path))
    assert read_metrics(
        spark, StorageLayout(spark, str(tmp_path)).metrics_path("two", DAY)
    ) == pytest.approx(metrics)


def test_resume_reruns_stage_with_missing_success_marker(
    spark, source, tmp_path, monkeypatch
):
    run_pipeline = partial(
        run_all_stages,
        spark,
        source,
        str(tmp_path),
        DAY,
        SCORING,
        source_id="morning load",
    )
    fail_before_scoring(run_pipeline, monkeypatch)
    Path(StorageLayout(spark, str(tmp_path)).features.path(DAY), "_SUCCESS").unlink()
    assert [stage.finished_in_attempt for stage in run_pipeline()] == [1, 2, 2]


def test_different_source_with_same_schema_is_reextracted(
    spark, source, tmp_path, monkeypatch
):
    run_pipeline = partial(
        run_all_stages, spark, root=str(tmp_path), run_date=DAY, scoring=SCORING
    )
    fail_before_scoring(
        partial(run_pipeline, source.where("record_id < 9")), monkeypatch
    )
    assert run_pipeline(source)[-1][:4] == ("score", 1, 40, 40)


def test_failed_evaluation_preserves_previous_scores_and_metrics(spark, tmp_path):
    args = (
        spark,
        SCORING,
        DAY,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        f"{tmp_path}/metrics.json",
    )
    table(spark, INPUTS_SCHEMA, random_customers(30)).write.parquet(f"{tmp_path}/in")
    previous_report = batch_score(*args)
    files_before = list_parquet_files(tmp_path / "out")
    table(spark, INPUTS_SCHEMA, [{"campaign_response": 2.0}]).write.parquet(
        f"{tmp_path}/in/bad label"
    )
    with pytest.raises(Exception, match="0 or 1"):
        batch_score(*args)
    assert (
        list_parquet_files(tmp_path / "out") == files_before
        and read_metrics(spark, args[-1]) == previous_report.metrics
    )


def test_run_log_failure_only_warns(spark, tmp_path, caplog):
    table(spark, INPUTS_SCHEMA, random_customers(30)).write.parquet(
        f"{tmp_path}/in/any/depth"
    )
    (tmp_path / "blocked").write_text("a file where the run log's folder should be")
    config = replace(SCORING, run_log=RunLog(spark, f"{tmp_path}/blocked"))
    report = batch_score(
        spark,
        config,
        DAY,
        f"{tmp_path}/in",
        f"{tmp_path}/out/",
        f"{tmp_path}/metrics.json",
    )
    assert report.run_id is None and "could not be logged" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/out/scored_data.parquet").count() == 30
    assert json.loads((tmp_path / "metrics.json").read_text())["row_count"] == 30


def test_single_date_backfill_matches_full_backfill_and_preserves_other_partitions(
    spark, source, tmp_path
):
    root = str(tmp_path)
    extract(spark, source, root, DAY)
    extract(
        spark,
        source.where("record_id < 30").toDF(*map(str.upper, source.columns)),
        root,
        NEXT_DAY,
    )
    full_results = collect_by_key(backfill(spark, root, SCORING), "run_date")
    assert [
        (row.raw_rows, row.row_count) for _, row in sorted(full_results.items())
    ] == [(80, 40), (30, 30)]

    other_partition = StorageLayout(spark, root).scores("two").path(DAY)
    files_before = list_parquet_files(other_partition)
    [single_result] = backfill(spark, root, SCORING, first=NEXT_DAY).collect()
    assert (
        single_result[1:] == pytest.approx(full_results[NEXT_DAY][1:])
        and list_parquet_files(other_partition) == files_before
    )
    with pytest.raises(FileNotFoundError, match="no snapshot"):
        backfill(spark, root, SCORING, last="2020-01-01")


def test_backfill_overwrites_partition_when_snapshot_is_empty(spark, source, tmp_path):
    layout = StorageLayout(spark, str(tmp_path))
    run_all_stages(spark, source, layout.root, DAY, SCORING)
    extract(spark, source.limit(0), layout.root, DAY)
    [result] = backfill(spark, layout.root, SCORING).collect()
    assert (result.run_date, result.raw_rows, result.row_count, result.score_mean) == (
        DAY,
        0,
        0,
        None,
    )
    assert (
        layout.features.read(DAY).isEmpty() and layout.scores("two").read(DAY).isEmpty()
    )
    assert read_metrics(spark, layout.metrics_path("two", DAY))["row_count"] == 0


def test_release_is_replaced_only_after_validation_and_evaluation(
    spark, source, tmp_path
):
    layout = StorageLayout(spark, str(tmp_path))
    valid_df = source.withColumn("campaign_date", lit(DAY)).fillna(
        1, list(NUMERIC_COLS)
    )

    def publish(run_date, **overrides):
        return validate_and_publish(
            layout,
            valid_df.withColumns({k: expr(v) for k, v in overrides.items()}),
            run_date,
            SCORING,
        )

    assert publish(DAY, age="if(customer_id < 9, double('NaN'), 30)") == (
        "withheld",
        ["age"],
    )
    assert get_current_release(layout) is None
    assert publish(DAY, age="if(customer_id < 8, NULL, 30)") == ("published", [])
    with pytest.raises(Exception, match="0 or 1"):
        publish(DAY, campaign_response="2")
    release = get_current_release(layout)
    assert (
        release.run_date,
        release.metrics["row_count"],
        release.scores.where("age IS NULL").count(),
    ) == (DAY, 40, 8)
    assert (
        json.loads(Path(layout.release_status_path(DAY)).read_text())["status"]
        == "unfinished"
    )
    assert len(layout.stores()) == 3


def test_history_contains_every_non_null_metric_per_run(spark, data_dir, duck):
    history = collect_by_key(
        queries.run_metrics_long(spark, data_dir), "run_date", "metric"
    )
    runs = duck.sql(METRICS_REPORT).to_arrow_table().to_pylist()
    expected = {
        (run["run_date"], name): run[name]
        for run in runs
        for name in TRACKED_METRICS
        if run[name] is not None
    }
    assert {key: row.value for key, row in history.items()} == pytest.approx(expected)
    assert len({row.run_id for row in history.values()}) == len(runs)


def test_logged_run_matches_written_outputs(spark, data_dir, duck):
    [run] = queries.run_summary_log(spark, data_dir).collect()
    [expected] = duck.sql(STORED_RUN_METRICS).to_arrow_table().to_pylist()
    assert (run.run_name, run.number_of_trees, run.scoring_method) == (
        "scoring-2026-10-06-063000",
        100,
        "IF_ELSE",
    )
    assert run.roc_auc == pytest.approx(expected["roc_auc"])
    assert read_metrics(spark, run.metrics_path) == pytest.approx(expected)
    assert (
        spark.read.parquet(run.input_path).count()
        == spark.read.parquet(run.output_path).count()
        == run.row_count
    )


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    yield lambda command: cli.main(["--quiet", *command.split()])
    logging.getLogger("offerscore").setLevel(logging.NOTSET)


def test_cli_individual_stages_match_full_run(spark, source, tmp_path, command_line):
    source.write.parquet(f"{tmp_path}/customers")
    save_model(spark, f"{tmp_path}/models", TWO_TREE_MODEL)
    model_args = f"--models {tmp_path}/models --model-version two"
    command_line(
        f"run --run-date {DAY} --root {tmp_path}/a --source {tmp_path}/customers {model_args}"
    )

    layout = StorageLayout(spark, f"{tmp_path}/b")
    command_line(
        f"extract --run-date {DAY} --root {layout.root} --source {tmp_path}/customers --files 2"
    )
    command_line(f"preprocess --run-date {DAY} --root {layout.root} --keep-partitions")
    assert len(list_parquet_files(layout.features.root)) == 1
    path_args = f"--input {layout.features.path(DAY)} --output {tmp_path}/out --metrics {tmp_path}/metrics.json"
    command_line(
        f"score --run-date {DAY} {path_args} {model_args} --run-log {tmp_path}/log --files 1"
    )
    command_line(f"backfill --root {layout.root} {model_args} --run-log {tmp_path}/log")

    full_run_metrics = read_metrics(
        spark, StorageLayout(spark, f"{tmp_path}/a").metrics_path("two", DAY)
    )
    assert read_metrics(spark, f"{tmp_path}/metrics.json") == pytest.approx(
        full_run_metrics
    )
    assert read_metrics(spark, layout.metrics_path("two", DAY)) == pytest.approx(
        full_run_metrics
    )
    assert (
        len(list_parquet_files(layout.raw.root)) == 2
        and len(list_parquet_files(tmp_path / "out/scored_data.parquet")) == 1
    )
    logged_paths = {
        run.output_path for run in RunLog(spark, f"{tmp_path}/log").runs().collect()
    }
    assert logged_paths == {
        f"{tmp_path}/out/scored_data.parquet",
        layout.scores("two").path(DAY),
    }

    command_line(
        f"score --run-date {DAY} {path_args} {model_args} --lowest-score 0 --highest-score 10 --threshold 0"
    )
    rescaled = read_metrics(spark, f"{tmp_path}/metrics.json")
    assert (rescaled["score_max"], rescaled["prediction_rate"]) == (
        round(10 * full_run_metrics["probability_max"]),
        1,
    )


def test_cli_maintenance_commands_update_stored_runs(
    spark, source, tmp_path, command_line
):
    layout = StorageLayout(spark, f"{tmp_path}/runs")
    run_all_stages(
        spark,
        source.withColumn("campaign_response", expr("int(NULL)")),
        layout.root,
        DAY,
        SCORING,
    )
    event_time = datetime(2026, 10, 8, 12)
    deletion = {
        "change_id": 1,
        "customer_id": 7,
        "is_delete": True,
        "changed_at": event_time,
    }
    source.write.parquet(f"{tmp_path}/records")
    table(spark, "customer_feed", [deletion]).write.parquet(f"{tmp_path}/feed")
    response = {"response_id": 1, "customer_id": 8, "responded_at": event_time}
    table(spark, "response_events", [response]).write.parquet(f"{tmp_path}/responses")

    command_line(
        f"merge --table {tmp_path}/current --records {tmp_path}/records --feed {tmp_path}/feed"
    )
    assert customer_keyed_table(spark, f"{tmp_path}/current").read().count() == 39
    command_line(f"erase --root {layout.root} --feed {tmp_path}/feed")
    assert [store.read(DAY).count() for store in layout.stores()] == [78, 39, 39]
    command_line(
        f"label --root {layout.root} --responses {tmp_path}/responses --as-of 2026-12-01 --model-version two"
    )
    assert dict(
        layout.scores("two").read(DAY).groupBy("campaign_response").count().collect()
    ) == {0: 38, 1: 1}
    assert read_metrics(spark, layout.metrics_path("two", DAY))["evaluation_rows"] == 39
    save_model(spark, f"{tmp_path}/models", TWO_TREE_MODEL)
    model_args = f"--models {tmp_path}/models --model-version two"
    command_line(
        f"publish --run-date {DAY} --root {layout.root} {model_args} --max-missing-share 1"
    )
    assert get_current_release(layout).metrics["row_count"] == 39
    with pytest.raises(FileNotFoundError, match="no stored run"):
        command_line(f"erase --root {tmp_path}/mistyped --feed {tmp_path}/feed")


def test_cli_runs_catalog_queries(spark, data_dir, tmp_path, command_line):
    command_line(
        f"report evaluation.threshold_sweep --data {data_dir} --output {tmp_path}/sweep"
    )
    assert spark.read.parquet(f"{tmp_path}/sweep").count() == 900
    for name in ("evaluation.no_such_query", "plans.read_table"):
        with pytest.raises(SystemExit):
            command_line(f"report {name} --data {data_dir}")
