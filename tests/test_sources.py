"""Tests for data source readers and writers."""

import json
import re
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerscore.functions.metrics import CONFUSION_COUNTS
from offerscore.operators.metrics import METRICS
from offerscore.operators.records import drop_null_keys
from offerscore.session import default_settings
from offerscore.sources import queries
from offerscore.sources.dated_store import (
    KEEP_PARTITIONS,
    DatedStore,
    spread_over_files,
)
from offerscore.sources.files import read_json, write_json
from offerscore.sources.keyed_table import KeyedTable
from offerscore.sources.metrics_json import read_metrics, write_metrics
from offerscore.sources.parquet_folder import scan_parquet_folder
from offerscore.sources.run_log import RunLog
from offerscore.sources.scratch import materialize, new_scratch_path
from offerscore.sources.warehouse import WarehouseQuery, read_source
from tests.support import TWO_TREE_MODEL, physical_plan, table

MONDAY = date(2026, 10, 5)
TUESDAY = date(2026, 10, 6)
SAMPLE_METRICS = dict.fromkeys(METRICS) | {
    "row_count": 4,
    "f1": 0.8,
    **dict(zip(CONFUSION_COUNTS, (1, 1, 0, 2))),
}


def list_part_files(folder):
    return sorted(path.name for path in Path(folder).glob("*.parquet"))


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def store(spark, tmp_path):
    store = DatedStore(spark, str(tmp_path / "store"))
    store.write_dates(
        spark.range(200).selectExpr(
            "id", f"date_add(DATE'{MONDAY}', int(id % 2)) AS run_date"
        )
    )
    return store


def test_write_creates_five_files_and_overwrites_only_target_partition(spark, store):
    files_before = list_part_files(store.path(MONDAY))
    store.write(spark.range(1000, 1100), TUESDAY)
    assert len(files_before) == len(list_part_files(store.path(TUESDAY))) == 5
    assert list_part_files(store.path(MONDAY)) == files_before and store.dates() == [
        MONDAY,
        TUESDAY,
    ]
    assert ids(store.read(TUESDAY)) == list(range(1000, 1100))


def test_file_count_defaults_to_five_and_large_input_only_warns(
    spark, data_dir, caplog
):
    small_df = spark.range(100, numPartitions=7)
    large_df = spark.range(10**10, numPartitions=7)
    unknown_size_df = spark.createDataFrame([(1,)], "id bigint")
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert {
            spread_over_files(df).rdd.getNumPartitions()
            for df in (small_df, large_df, unknown_size_df)
        } == {5}
    assert caplog.text.count("only 5 files") == 1
    assert [
        spread_over_files(small_df, num_files).rdd.getNumPartitions()
        for num_files in (KEEP_PARTITIONS, 2)
    ] == [7, 2]
    assert queries.repartition_fixed(spark, data_dir).rdd.getNumPartitions() == 5


def test_path_traversal_in_run_date_is_rejected(store):
    with pytest.raises(ValueError):
        store.path("../elsewhere")


def test_rewrite_allows_empty_partition(store):
    store.rewrite(store.read_all().where("id = 0"), [MONDAY, TUESDAY])
    assert ids(store.read_all()) == [0] and store.dates() == [MONDAY, TUESDAY]
    assert not list(Path(store.root, "_rewrites").iterdir())


def test_interrupted_rewrite_is_recovered_by_next_job(spark, store, monkeypatch):
    def truncate_partition_and_fail(self, df):
        spark.range(0).write.mode("overwrite").parquet(self.path(MONDAY))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(DatedStore, "_overwrite_dates", truncate_partition_and_fail)
        store.rewrite(store.read_all().where("id >= 10"), [MONDAY])
    with pytest.raises(RuntimeError, match="must be finished"):
        store.rewrite(store.read_all(), [MONDAY])
    store.finish_rewrites()
    assert ids(store.read(MONDAY)) == list(range(10, 200, 2))

    store.write(spark.range(3), MONDAY)
    store.finish_rewrites()
    assert ids(store.read(MONDAY)) == [0, 1, 2]


def make_versioned_df(spark, *rows):
    columns = ("id", "version", "is_delete")
    return table(
        spark,
        "id int, version int, is_delete boolean",
        [dict(zip(columns, row)) for row in rows],
    )


def test_keyed_table_keeps_latest_version_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], max_deltas=2)
    keyed_table.replace(
        make_versioned_df(spark, (1, 5, False), (2, 5, False), (None, 5, False))
    )
    keyed_table.upsert(
        make_versioned_df(spark, (1, 4, False), (2, 6, True), (None, 6, False))
    )
    keyed_table.upsert(make_versioned_df(spark, (3, None, False)))
    keyed_table.upsert(make_versioned_df(spark, (2, 5, False), (3, 1, False)))
    assert dict(keyed_table.read().collect()) == {1: 5, None: 6, 3: 1}
    assert len(keyed_table.superseded_folders()) == 3


def test_small_upserts_compact_without_base_rewrite_and_read_scans_base_once(
    spark, tmp_path, capsys
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], max_deltas=2)
    keyed_table.replace(
        spark.range(50_000).selectExpr(
            "int(id) AS id", "5 AS version", "false AS is_delete"
        )
    )
    for change in [(1, 6, False), (2, 6, True), (2, 5, False), (3, 4, False)]:
        keyed_table.upsert(make_versioned_df(spark, change))
    active_commits = sorted(
        folder.name
        for folder in tmp_path.iterdir()
        if str(folder) not in keyed_table.superseded_folders()
    )
    assert active_commits == ["commit-0000000000-base", "commit-0000000007-merged"]
    assert dict(keyed_table.read().where("id < 4").collect()) == {0: 5, 1: 6, 3: 5}
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(keyed_table.read(), capsys)
    assert (
        len(re.findall(r"\(\d+\) Scan parquet", plan)) == 2
        and len(re.findall(r"\(\d+\) \w+Join", plan)) == 1
    )


def test_keyed_table_ignores_failed_write(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    assert not keyed_table.exists()
    keyed_table.replace(make_versioned_df(spark, (1, 1, False)))
    with pytest.raises(Exception, match="stopped"):
        keyed_table.replace(
            make_versioned_df(spark, (1, 2, False))
            .repartition(2)
            .where("raise_error('stopped' || id) IS NULL")
        )
    assert dict(keyed_table.read().collect()) == {1: 1}
    keyed_table.upsert(make_versioned_df(spark, (2, 1, False)))
    assert dict(keyed_table.read().collect()) == {1: 1, 2: 1}


def test_scan_is_recursive_ignores_extension_case_and_merges_schemas(spark, tmp_path):
    files = {
        "a.parquet": {"id": [1], "amount": [10], "code": [7]},
        "sub [x]/b.PARQUET": {"extra": ["e"], "amount": [2.5], "id": [2]},
        "sub [x]/deeper/c d.Parquet": {"id": [3], "code": ["n/a"]},
        "_late/e.parquet": {"id": [4], "code": [8]},
        "_temporary/uncommitted.parquet": {"id": [6]},
        "old.parquet.bak": {"id": [5]},
    }
    for name, columns in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)
    scan = scan_parquet_folder(spark, str(tmp_path))
    df = scan.rows.select("id", "amount", "code", "extra")
    expected = [
        (1, 10.0, "7", None),
        (2, 2.5, None, "e"),
        (3, None, "n/a", None),
        (4, None, "8", None),
    ]
    assert sorted(map(tuple, df.collect())) == expected
    assert (scan.file_count, scan.row_count) == (4, 4)


@pytest.mark.parametrize("name", ["_b.parquet", ".b.parquet"])
def test_scan_raises_with_path_for_file_hidden_from_spark(spark, tmp_path, name):
    for filename in ("a.parquet", name):
        pq.write_table(pa.table({"id": [1]}), tmp_path / filename)
    with pytest.raises(ValueError, match=f"rename .*/{name}"):
        scan_parquet_folder(spark, str(tmp_path))


@pytest.mark.parametrize("below", ["", "absent"])
def test_scan_raises_with_path_for_folder_without_parquet_files(spark, tmp_path, below):
    (tmp_path / "notes.txt").write_text("no table here")
    with pytest.raises(FileNotFoundError, match=str(tmp_path / below)):
        scan_parquet_folder(spark, str(tmp_path / below))


def test_warehouse_query_reads_in_parallel_and_pushes_filters_down(spark, capsys):
    """Use Spark's bundled Derby as an embedded in-memory warehouse."""
    url = "jdbc:derby:memory:warehouse;create=true"
    spark.range(100).selectExpr(
        "id AS RECORD_ID", "nullif(id % 10, 0) AS CUSTOMER_ID"
    ).write.jdbc(url, "customers")
    query = WarehouseQuery(
        "SELECT * FROM customers", url, partition_column="RECORD_ID", connections=4
    )
    df = drop_null_keys(read_source(spark, query))
    assert (df.count(), df.rdd.getNumPartitions()) == (90, 4)
    assert "IsNotNull(CUSTOMER_ID)" in physical_plan(df, capsys)
    predicate_df = WarehouseQuery(
        query.sql, url, predicates=["RECORD_ID < 50", "RECORD_ID >= 50"]
    ).read(spark)
    assert (predicate_df.count(), predicate_df.rdd.getNumPartitions()) == (100, 2)
    assert (
        read_source(spark, WarehouseQuery(query.sql, url, serial=True)).count() == 100
    )
    with pytest.raises(ValueError, match="serial read"):
        WarehouseQuery(query.sql, url)
    assert "derby" not in repr(query)


def test_read_source_accepts_catalog_table_or_query(spark):
    spark.range(3).createOrReplaceTempView("three_rows")
    assert ids(read_source(spark, "three_rows")) == [0, 1, 2]
    assert ids(
        read_source(spark, WarehouseQuery("SELECT * FROM three_rows WHERE id > 0"))
    ) == [1, 2]


@pytest.mark.parametrize("metrics", [SAMPLE_METRICS, dict.fromkeys(METRICS)])
def test_metrics_json_round_trips_with_nested_counts_and_explicit_nulls(
    spark, tmp_path, metrics
):
    path = tmp_path / "metrics.json"
    write_metrics(spark, str(path), metrics)
    stored = json.loads(path.read_text())
    assert stored["roc_auc"] is None and "true_positive" not in stored
    assert (stored["confusion_matrix"] or {}).get("true_positive") == metrics[
        "true_positive"
    ]
    assert read_metrics(spark, str(path)) == metrics


def test_write_json_is_atomic(spark, tmp_path):
    path = str(tmp_path / "record.json")
    for number in (1, 2):
        write_json(spark, path, {"number": number})
    with pytest.raises(TypeError):
        write_json(spark, path, {("not", "a", "key"): 3})
    assert read_json(spark, path) == {"number": 2} and not list(tmp_path.glob("*.tmp*"))


def test_run_log_appends_runs_metrics_and_artifacts(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    paths = {"input_path": "in", "output_path": "out", "metrics_path": "metrics"}
    now = datetime(2026, 10, 6, 8, 30, 5, tzinfo=timezone(timedelta(hours=2)))
    first_id, second_id = (
        run_log.log_run(day, TWO_TREE_MODEL, SAMPLE_METRICS, now=now, **paths)
        for day in (MONDAY, TUESDAY)
    )
    runs = {run.run_id: run for run in run_log.runs().collect()}
    assert (
        set(runs) == {first_id, second_id}
        and runs[first_id].run_name == "scoring-2026-10-05-063005"
    )
    assert (
        runs[first_id].number_of_trees,
        runs[first_id].metrics.confusion_matrix.true_positive,
    ) == (2, 2)
    metrics_df = (
        run_log.metrics().where(f"run_id = '{first_id}'").select("metric", "value")
    )
    assert dict(metrics_df.collect()) == {"row_count": 4.0, "f1": 0.8}
    assert (
        json.loads((tmp_path / "artifacts" / second_id / "summary.json").read_text())[
            "run_date"
        ]
        == "2026-10-06"
    )


def test_scratch_data_uses_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert Path(new_scratch_path(spark, "work")).parent == checkpoint_dir
