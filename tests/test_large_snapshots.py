"""Tests for writing snapshots that are too large to shuffle into one task per output file."""

from datetime import date, datetime
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offerscore.functions.features import DERIVED_FEATURES
from offerscore.operators.features import build_features
from offerscore.operators.scoring import score_table
from offerscore.plans import daily_run
from offerscore.plans.batch_score import ScoringConfig
from offerscore.plans.extract import extract
from offerscore.plans.layout import StorageLayout
from offerscore.plans.preprocess import preprocess
from offerscore.sources import dated_store
from offerscore.sources.scratch import get_scratch_root
from tests.support import TWO_TREE_MODEL, assert_same_rows, table

DAY = date(2026, 10, 6)


@pytest.fixture(autouse=True)
def every_table_is_large(spark, monkeypatch):
    """Force staged writes, and fail any test that shuffles rows into output files or leaves staging data behind."""

    def assert_empty(df, files, key):
        assert df.isEmpty(), f"A large table was shuffled into {files} tasks"
        return df

    monkeypatch.setattr(dated_store, "SHUFFLED_FILE_BYTES", 0)
    monkeypatch.setattr(dated_store, "spread_over_files", assert_empty)
    yield
    assert not list(Path(get_scratch_root(spark)).glob("shares-*"))


@pytest.fixture
def records(spark):
    """Return synthetic records with exact duplicates, multiple versions per customer and null customer IDs."""
    rows = [
        {
            "record_id": i,
            "customer_id": i % 700 or None,
            "updated_at": datetime(2026, 1, 1, 12, 30, 15, i),
            "annual_income": (None, nan, 1.5 * i)[i % 3],
            "campaign_response": i % 2,
            "product_codes": (None, [], ["b", None, "a"])[i % 3],
            "consent": (None, {"email": True, "phone": None})[i % 2],
            "notes": (None, "", " As It Is ")[i % 3],
        }
        for i in range(1000)
    ]
    return table(spark, "customer_records", rows + rows[1:2] * 500)


@pytest.fixture
def layout(spark, tmp_path):
    return StorageLayout(spark, str(tmp_path))


@pytest.fixture
def staged(monkeypatch):
    """Record each staged table's columns and the size in bytes of its largest partition, which one task must read."""
    table_stats = []
    write_table = dated_store.write_table

    def write_and_measure(df, path, partition_by=(), options=None):
        stored = write_table(df, path, partition_by, options)
        if partitions := [
            list(folder.glob("*.parquet")) for folder in Path(path).glob("share_*")
        ]:
            max_bytes = max(
                sum(file.stat().st_size for file in partition)
                for partition in partitions
            )
            table_stats.append((pq.read_schema(partitions[0][0]).names, max_bytes))
        return stored

    monkeypatch.setattr(dated_store, "write_table", write_and_measure)
    return table_stats


def assert_five_even_files(folder):
    row_counts = [
        pq.read_metadata(path).num_rows for path in Path(folder).glob("*.parquet")
    ]
    assert len(row_counts) == 5 and max(row_counts) < 1.6 * min(row_counts)


def test_full_run_writes_five_files_per_snapshot(spark, records, layout):
    extracted, preprocessed, scored = daily_run.run_all_stages(
        spark, records, layout.root, DAY, ScoringConfig(TWO_TREE_MODEL)
    )
    assert_five_even_files(extracted.path)
    assert_five_even_files(preprocessed.path)
    expected = records.selectExpr(
        "count(customer_id)", "count(DISTINCT customer_id)"
    ).first()
    assert (extracted.rows_out, scored.rows_out) == expected


def test_large_feature_table_contains_latest_records(spark, records, layout):
    extract(spark, records, layout.root, DAY)
    report = preprocess(spark, layout.root, DAY)
    assert_five_even_files(report.path)
    assert_same_rows(report.stored, build_features(records))


def test_derived_features_are_stored_without_being_staged(
    spark, records, layout, staged
):
    unnormalized_df = records.selectExpr(
        "*", "'outdated' AS ` Log_Income `", "record_id AS `source.row`"
    )
    extract(spark, unnormalized_df, layout.root, DAY)
    assert_five_even_files(preprocess(spark, layout.root, DAY).path)
    stored_df = layout.features.read(DAY)
    expected_df = build_features(unnormalized_df)
    _, (staged_columns, _) = staged
    assert staged_columns == [
        name for name in expected_df.columns if name not in DERIVED_FEATURES
    ]
    assert stored_df.dtypes == expected_df.dtypes
    assert_same_rows(stored_df, expected_df)


def test_run_resumes_after_staging_failure(spark, records, layout, monkeypatch):
    args = spark, records, layout.root, DAY, ScoringConfig(TWO_TREE_MODEL)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped at"):
        failing_predicate = "raise_error('stopped at ' || record_id) IS NULL"
        patch.setattr(
            "offerscore.plans.preprocess.build_features",
            lambda raw_df: raw_df.where(failing_predicate),
        )
        daily_run.run_all_stages(*args, source_id="records")
    stages = daily_run.run_all_stages(*args, source_id="records")
    assert [(stage.finished_in_attempt, stage.rows_out) for stage in stages] == [
        (1, 1498),
        (2, 699),
        (2, 699),
    ]
    assert_five_even_files(stages[1].path)


def test_run_resumed_at_scoring_stages_no_partition_larger_than_raw(
    spark, records, layout, staged, monkeypatch
):
    def fail_scoring(*_, **__):
        raise RuntimeError("stopped while scoring")

    args = spark, records.coalesce(1), layout.root, DAY, ScoringConfig(TWO_TREE_MODEL)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped while scoring"
    ):
        patch.setattr(daily_run, "score_folder", fail_scoring)
        daily_run.run_all_stages(*args, source_id="records")
    stages = daily_run.run_all_stages(*args, source_id="records")
    assert [stage.finished_in_attempt for stage in stages] == [1, 1, 2]
    (_, raw_partition_bytes), (_, feature_partition_bytes) = staged
    assert feature_partition_bytes <= raw_partition_bytes
    assert_same_rows(
        layout.scores(TWO_TREE_MODEL.version).read(DAY),
        score_table(build_features(records), TWO_TREE_MODEL),
    )


def test_large_extract_preserves_values_and_duplicates_and_empty_rerun_overwrites_it(
    spark, records, layout
):
    report = extract(spark, records, layout.root, DAY)
    assert_five_even_files(report.path)
    assert report.stored.schema == records.schema
    assert_same_rows(report.stored, records.where("customer_id IS NOT NULL"))

    empty_df_without_stats = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), records.schema
    )
    assert extract(spark, empty_df_without_stats, layout.root, DAY).rows_out == 0
    assert layout.raw.read(DAY).schema == records.schema


def test_multi_date_write_creates_five_files_per_date_and_rerun_overwrites_one_date(
    spark, layout
):
    store = layout.raw
    store.write_dates(
        spark.range(5000).selectExpr(
            "id", f"date_add(DATE'{DAY}', int(id % 5)) AS run_date"
        )
    )
    other_date_files = set(Path(store.root).rglob("*.parquet")) - set(
        Path(store.path(DAY)).iterdir()
    )
    store.write(spark.range(5000, 7000), DAY)
    assert len(store.dates()) == 5 and all(path.exists() for path in other_date_files)
    for run_date in store.dates():
        assert_five_even_files(store.path(run_date))
    assert sorted(row.id for row in store.read_all().collect()) == [
        n for n in range(7000) if n % 5 or n >= 5000
    ]
