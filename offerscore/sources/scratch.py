"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from offerscore.session import is_local
from offerscore.sources.files import hadoop_path


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="offerscore-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it recursively on exit."""
    scratch_path = new_scratch_path(spark, label)
    try:
        yield scratch_path
    finally:
        fs, fs_path = hadoop_path(spark, scratch_path)
        fs.delete(fs_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
