"""Small-file I/O and folder listings for any file system in the cluster's Hadoop configuration."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, jpath = hadoop_path(spark, path)
    return filesystem.exists(jpath)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, jpath = hadoop_path(spark, folder)
    if not filesystem.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(jpath))


def write_json(spark: SparkSession, path: str, record: Mapping) -> None:
    """Write a JSON object to a temporary file, then rename it over ``path``. Dates are serialized as strings."""
    content = (json.dumps(record, default=str) + "\n").encode()
    filesystem, jpath = hadoop_path(spark, path)
    temp_jpath = jpath.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = filesystem.create(temp_jpath, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    context.rename(
        filesystem.makeQualified(temp_jpath), filesystem.makeQualified(jpath), options
    )


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON object from a file, or return None if the file is missing, truncated or malformed."""
    filesystem, jpath = hadoop_path(spark, path)
    if not filesystem.exists(jpath):
        return None
    stream = filesystem.open(jpath)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, since PySpark has no file system API."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath
