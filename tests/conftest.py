"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerscore.datasets import customer_features
from offerscore.sources.model_store import load_model
from offerscore.sources.scratch import materialize
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so small shuffles keep eight partitions and results are merged across tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory):
    """Create a data directory from the smallest sample tables, with ``EDGE_CASE_ROWS`` appended."""
    output_dir = tmp_path_factory.mktemp("data")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in EDGE_CASE_ROWS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def model(spark, data_dir):
    """Load the production model."""
    return load_model(spark, data_dir)


@pytest.fixture(scope="session")
def features(spark, data_dir):
    """Materialize the feature table for ``data_dir`` in three partitions."""
    return materialize(customer_features(spark, data_dir).repartition(3))
