"""SparkSession builder for standalone jobs, and helpers for adjusting the config of any session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets Spark remove a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Target Parquet bytes per shuffle partition. The data is several times larger in task memory.
BYTES_PER_PARTITION = 128 * 2**20
MAX_PARTITIONS = 200_000
# Spark falls back to an estimate in the exabytes when the size is unknown.
_UNKNOWN_BYTES = 2**56


def build_session(
    name: str = "offerscore", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master, sizing and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count. Passing it to ``repartition`` prevents AQE from coalescing."""
    return int(
        spark.conf.get(_shuffle_partitions_config_key(spark), None)
        or spark.conf.get(SHUFFLE_PARTITIONS)
    )


def estimate_size_bytes(rows: DataFrame) -> int | None:
    """Return Spark's size estimate, derived from file sizes without reading data, or None if unknown."""
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < _UNKNOWN_BYTES else None


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@contextmanager
def overridden_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring any previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count to fit ``rows``; AQE coalesces small partitions."""
    spark = rows.sparkSession
    size = estimate_size_bytes(rows) or 0
    num_partitions = min(math.ceil(size / BYTES_PER_PARTITION), MAX_PARTITIONS)
    should_scale = num_partitions > get_shuffle_partitions(spark)
    return default_settings(
        spark,
        (
            {_shuffle_partitions_config_key(spark): str(num_partitions)}
            if should_scale
            else {}
        ),
    )


def _shuffle_partitions_config_key(spark: SparkSession) -> str:
    """Return the config key that sizes shuffles. ``initialPartitionNum`` only applies with AQE coalescing enabled."""
    aqe_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    coalescing_enabled = all(
        spark.conf.get(flag).lower() == "true" for flag in aqe_flags
    )
    return INITIAL_PARTITIONS if coalescing_enabled else SHUFFLE_PARTITIONS
