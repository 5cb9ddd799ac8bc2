"""Parquet tables partitioned by run date, where writing a date overwrites only that partition."""

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import DateType, StructField, StructType

from offerscore.session import default_settings, estimate_size_bytes, overridden_setting
from offerscore.sources import files as fs
from offerscore.sources.scratch import working_folder
from offerscore.sources.tables import write_table

log = logging.getLogger(__name__)

DEFAULT_FILES = 5
# Pass as ``files`` to write one file per existing partition and avoid a shuffle.
KEEP_PARTITIONS = None
# Files above this size overload tasks and trigger a warning.
LARGE_FILE_BYTES = 2**30
# Maximum file size to write via a shuffle; shuffled rows take about three times their Parquet size.
SHUFFLED_FILE_BYTES = 16 * 2**20
# A task reads whole row groups, so small ones let the next stage use more tasks than there are files.
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "100000"}
# Concurrent writers let a task that writes to only a few partition folders skip sorting by partition.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def parse_run_date(run_date: date | str) -> date:
    """Parse a date or ISO date string. Anything else raises, since run dates are used in partition paths."""
    return date.fromisoformat(str(run_date))


def spread_over_files(
    rows: DataFrame, files: int | None = DEFAULT_FILES, key: Sequence[str] = ()
) -> DataFrame:
    """Repartition evenly into ``files`` partitions regardless of size, unless ``files`` is ``KEEP_PARTITIONS``.

    Pass a unique ``key`` if there is one. Round-robin partitioning requires a sort, and is safe only if a
    retried task produces identical rows, which nondeterministic deduplication does not guarantee.
    """
    if files is KEEP_PARTITIONS:
        return rows
    _warn_if_large_files(rows, files)
    return rows.repartition(files, *key)


@contextmanager
def _one_partition_per_file(
    rows: DataFrame, files: int | None, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Like ``spread_over_files``, but never shuffle a large table into a few tasks. Write the result inside the block.

    Rows are staged in the shared folder as one compressed bucket per output file, and each write task
    streams its own bucket. Inputs of unknown size are also staged, then shuffled if they turn out to be small.
    """
    if files is KEEP_PARTITIONS or _is_within_shuffle_limit(rows, files):
        yield spread_over_files(rows, files, key)
        return
    spark = rows.sparkSession
    bucket_col = f"share_{uuid.uuid4().hex}"
    with working_folder(spark, "shares") as folder, default_settings(
        spark, _OPEN_FILES
    ):
        bucketed = rows.withColumn(
            bucket_col, pmod(xxhash64(monotonically_increasing_id()), lit(files))
        )
        staged = write_table(
            bucketed, folder, [bucket_col], {**_SMALL_ROW_GROUPS, "compression": "zstd"}
        ).drop(bucket_col)
        bucket_dirs = [
            name for name in fs.list_names(spark, folder) if name.startswith(bucket_col)
        ]
        if not bucket_dirs or _is_within_shuffle_limit(staged, files):
            yield spread_over_files(staged, files, key)
            return
        _warn_if_large_files(staged, files)
        buckets = [
            spark.read.schema(rows.schema).parquet(f"{folder}/{name}").coalesce(1)
            for name in bucket_dirs
        ]
        # Spark would otherwise collapse a union of single-partition DataFrames into one partition.
        with overridden_setting(spark, "spark.sql.unionOutputPartitioning", "false"):
            yield reduce(lambda acc, df: acc.union(df), buckets)


def _is_within_shuffle_limit(rows: DataFrame, files: int) -> bool:
    size = estimate_size_bytes(rows)
    return size is not None and size <= files * SHUFFLED_FILE_BYTES


def _warn_if_large_files(rows: DataFrame, files: int) -> None:
    if (size := estimate_size_bytes(rows) or 0) > files * LARGE_FILE_BYTES:
        log.warning(
            "About %d GB go to only %d files; ask for more, or keep the partitions",
            size // 10**9,
            files,
        )


@dataclass(frozen=True)
class DatedStore:
    """A table partitioned as ``<root>/run_date=<date>``. Only one job at a time may write a given date or rewrite any.

    An empty store has no files to infer a schema from, so reading it requires ``empty_schema``.
    """

    spark: SparkSession
    root: str
    empty_schema: StructType | None = None

    def path(self, run_date: date | str) -> str:
        """Return the partition path for a run date."""
        return f"{self.root}/run_date={parse_run_date(run_date)}"

    def dates(self) -> list[date]:
        """Return the stored run dates in order, using only the partition folder names."""
        names = fs.list_names(self.spark, self.root)
        return [
            parse_run_date(name.removeprefix("run_date="))
            for name in names
            if name.startswith("run_date=")
        ]

    def read(self, run_date: date | str) -> DataFrame:
        """Read a single partition without listing or scanning the others."""
        return self.spark.read.parquet(self.path(run_date))

    def read_all(self, schema: StructType | None = None) -> DataFrame:
        """Read all partitions, including ``run_date``. Schemas are merged unless ``schema`` is given."""
        if self.empty_schema and not self.dates():
            return self.spark.read.schema(schema or self.empty_schema).parquet()
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(self.root).withColumn(
            "run_date", col("run_date").cast("date")
        )

    def read_by_schema(
        self, dates: Iterable[date]
    ) -> list[tuple[list[date], DataFrame]]:
        """Group the partitions by schema and return each group's dates and rows, including ``run_date``."""
        dates_by_schema = defaultdict(list)
        for run_date in dates:
            dates_by_schema[self.read(run_date).drop("run_date").schema].append(
                run_date
            )

        def read_partitions(schema: StructType, run_dates: list[date]) -> DataFrame:
            reader = self.spark.read.schema(
                StructType([*schema, StructField("run_date", DateType())])
            )
            return reader.option("basePath", self.root).parquet(
                *map(self.path, run_dates)
            )

        return [
            (run_dates, read_partitions(schema, run_dates))
            for schema, run_dates in dates_by_schema.items()
        ]

    def write(
        self,
        rows: DataFrame,
        run_date: date | str,
        files: int | None = DEFAULT_FILES,
        key: Sequence[str] = (),
        formulas: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite one partition with ``rows``, spread evenly over ``files`` files, and read it back.

        ``formulas`` maps derived columns to SQL expressions over the same row. These columns are neither shuffled nor
        staged: each write task computes them instead of reading them, and appends them after the other columns.
        """
        self.finish_rewrites()
        derived_cols = {
            name: expr(formula) for name, formula in (formulas or {}).items()
        }
        with _one_partition_per_file(
            rows.drop(*derived_cols), files, key
        ) as repartitioned:
            return write_table(
                repartitioned.withColumns(derived_cols),
                self.path(run_date),
                options=_SMALL_ROW_GROUPS,
            )

    def write_dates(
        self, rows: DataFrame, files: int = DEFAULT_FILES, key: Sequence[str] = ()
    ) -> None:
        """Overwrite every ``run_date`` partition present in ``rows`` in a single job."""
        with _one_partition_per_file(rows, files, key) as repartitioned:
            self.write_partitions(repartitioned)

    def write_partitions(
        self, rows: DataFrame, empty_dates: Iterable[date] = ()
    ) -> None:
        """Like ``write_dates``, but without a shuffle. Also overwrite ``empty_dates`` with empty partitions."""
        self.finish_rewrites()
        self._overwrite_dates(rows)
        self._write_empty(rows, empty_dates)

    def rewrite(self, rows: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite ``dates`` with rows derived from the store itself. Dates with no rows become empty partitions.

        The new rows are committed to the store's staging table before being copied over the old ones. If the job
        is interrupted in between, ``finish_rewrites`` completes the copy, so no data is lost. There is only one
        staging table, so rows staged by an interrupted job are removed by the next rewrite.
        """
        if not dates:
            return
        if self._pending_dates():
            raise RuntimeError(
                f"A stopped rewrite of {self.root} must be finished before its rows are read"
            )
        write_table(rows.where(col("run_date").isin(list(dates))), self._staged_path)
        fs.write_json(self.spark, self._pending_path, {"dates": list(dates)})
        self.finish_rewrites()
        for path in (self._staged_path, self._pending_path):
            filesystem, jpath = fs.hadoop_path(self.spark, path)
            filesystem.delete(jpath, True)

    def finish_rewrites(self) -> None:
        """Complete an interrupted, partially published rewrite. Call this before reading the input for a rewrite."""
        if dates := self._pending_dates():
            staged = self.spark.read.parquet(self._staged_path)
            self._overwrite_dates(staged)
            staged_dates = {
                row.run_date for row in staged.select("run_date").distinct().collect()
            }
            self._write_empty(staged, set(dates) - staged_dates)
            fs.write_json(self.spark, self._pending_path, {"dates": []})

    def leftovers(self) -> list[str]:
        """List staging folders orphaned by interrupted jobs. Readers ignore them, but they may hold copies of rows."""
        names = fs.list_names(self.spark, self.root)
        temp_dirs = [
            f"{self.root}/{name}"
            for name in names
            if name.startswith((".spark-staging-", "_temporary"))
        ]
        return (
            [*temp_dirs, self._staged_path]
            if fs.exists(self.spark, self._staged_path)
            else temp_dirs
        )

    @property
    def _staged_path(self) -> str:
        return f"{self.root}/_rewrites/rows"

    @property
    def _pending_path(self) -> str:
        return f"{self.root}/_rewrites/pending.json"

    def _pending_dates(self) -> list[date]:
        pending = fs.read_json(self.spark, self._pending_path)
        return (
            [parse_run_date(date_str) for date_str in pending["dates"]]
            if pending
            else []
        )

    def _write_empty(self, template_df: DataFrame, dates: Iterable[date]) -> None:
        for run_date in dates:
            write_table(template_df.drop("run_date").limit(0), self.path(run_date))

    def _overwrite_dates(self, rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.options(**_SMALL_ROW_GROUPS).partitionBy("run_date").parquet(self.root)
