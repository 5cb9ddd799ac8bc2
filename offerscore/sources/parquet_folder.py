"""Recursively read the Parquet files under a folder, allowing for differences in depth, extension case and schema."""

import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from offerscore.operators.columns import union_by_name
from offerscore.sources.files import hadoop_path

log = logging.getLogger(__name__)

# Folders where Spark and ``DatedStore`` stage uncommitted output.
_STAGING_FOLDER_PATTERN = re.compile(r"_temporary|_rewrites|\.spark-staging-.*")
# File names that Spark's readers skip even when passed explicitly.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*")


class FolderScan(NamedTuple):
    """The result of a folder scan: the DataFrame with its file and row counts."""

    rows: DataFrame
    file_count: int
    row_count: int


def scan_parquet_folder(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> FolderScan:
    """Recursively read every file under ``folder`` with a ``.parquet`` extension (case-insensitive).

    Columns are matched by name as in ``union_by_name``; pass ``schema`` to skip inferring it from the footers. Only
    staging folders are excluded. Raise if no files are found, or if Spark would skip any of them as hidden.
    """
    files = sorted(_iter_parquet_files(spark, folder), key=posixpath.split)
    if not files:
        raise FileNotFoundError(f"There is no Parquet file below {folder}")
    if hidden := [
        file
        for file in files
        if _HIDDEN_FILE_PATTERN.fullmatch(posixpath.basename(file))
    ]:
        raise ValueError(
            f"Spark cannot read files whose names start with _ or a dot; rename {', '.join(hidden)}"
        )
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", file) for file in files]
    df = (
        _reader(spark).schema(schema).parquet(*paths)
        if schema
        else _read_with_merged_schema(spark, paths)
    )
    if df is None:
        groups = defaultdict(list)
        for file_schema, group in _split_by_schema(spark, paths):
            groups[file_schema] += group
        df = union_by_name(
            [
                _reader(spark).schema(file_schema).parquet(*group)
                for file_schema, group in groups.items()
            ]
        )
    scan = FolderScan(df, len(files), df.count())
    log.info(
        "Found %d Parquet files with %d rows below %s",
        scan.file_count,
        scan.row_count,
        folder,
    )
    return scan


def _iter_parquet_files(spark: SparkSession, folder: str) -> Iterator[str]:
    filesystem, root = hadoop_path(spark, folder)
    stack = [root] if filesystem.exists(root) else []
    while stack:
        for status in filesystem.listStatus(stack.pop()):
            jpath = status.getPath()
            path = jpath.toString()
            if not status.isDirectory():
                if path.lower().endswith(".parquet"):
                    yield path
            elif not _STAGING_FOLDER_PATTERN.fullmatch(posixpath.basename(path)):
                stack.append(jpath)


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _read_with_merged_schema(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Read the paths in a single scan, or return None if column types conflict. Footers are read on the executors."""
    try:
        return _reader(spark).option("mergeSchema", True).parquet(*paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def _split_by_schema(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[StructType, list[str]]]:
    """Recursively bisect a list of files with conflicting types until each group has a mergeable schema.

    Files in the same folder almost always share a schema, so split at folder boundaries where possible.
    """
    folders = [posixpath.dirname(path) for path in paths]
    midpoint = len(paths) // 2
    boundaries = [
        index for index in range(1, len(paths)) if folders[index] != folders[index - 1]
    ]
    split_index = min(
        boundaries, key=lambda index: abs(index - midpoint), default=midpoint
    )
    for group in (paths[:split_index], paths[split_index:]):
        merged = _read_with_merged_schema(spark, group)
        if merged is None:
            yield from _split_by_schema(spark, group)
        else:
            yield merged.schema, group
