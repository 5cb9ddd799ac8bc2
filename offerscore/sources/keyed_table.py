"""Upserts and deletes on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from offerscore.functions.common import quoted
from offerscore.operators.records import get_latest_rows
from offerscore.sources import files as fs


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that resolves each key to the row with the highest ``version``.

    Each write adds a numbered commit folder and modifies no others, so an upsert writes only its own rows and
    an interrupted one leaves the table unchanged. Upserts are idempotent and order-independent. A row with
    ``is_delete`` set to true is a tombstone: it hides its key and is retained so that older rows cannot restore
    it. Concurrent writers are not supported.

    Once there are ``max_deltas`` delta folders, they are compacted into one. The base is rewritten only when they
    reach ``rebase_share`` of its size, so small upserts never incur the cost of rewriting a large table.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    version: Sequence[str]
    max_deltas: int = 16
    rebase_share: float = 0.2

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._commit(df, "base")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have the same columns as the table and at most one row per key."""
        live_folders = self._live_folders()
        self._commit(df, "delta" if live_folders else "base")
        if len(live_folders) >= self.max_deltas:
            self._compact()

    def read(self, with_deleted: bool = False) -> DataFrame:
        """Return the latest row for each key. The base is scanned once and joined once to the latest changes."""
        live_folders = self._live_folders()
        if not live_folders:
            raise FileNotFoundError(f"There is no committed table at {self.path}")
        df = base = self.spark.read.parquet(live_folders[0])
        if live_folders[1:]:
            df = self._apply(self._newest_changes(live_folders[1:], base), base)
        if with_deleted or "is_delete" not in df.columns:
            return df
        return df.where("NOT is_delete").drop("is_delete")

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by later commits, which a retention job can safely delete."""
        live = self._live_folders()
        return [
            folder
            for folder in self._folders()
            if live and folder < live[-1] and folder not in live
        ]

    def _newest_changes(self, folders: Sequence[str], base: DataFrame) -> DataFrame:
        changes = self.spark.read.schema(base.schema).parquet(*folders)
        return (
            get_latest_rows(changes, self.keys, self.version)
            if folders[1:]
            else changes
        )

    def _apply(self, changes: DataFrame, base: DataFrame) -> DataFrame:
        def qualify(alias: str, column: str) -> Column:
            return col(f"{alias}.{quoted(column)}")

        def build_sort_key(alias: str) -> Column:
            return struct(
                *(qualify(alias, column) for column in ("_present", *self.version))
            )

        old, new = (df.withColumn("_present", lit(True)) for df in (base, changes))
        join_condition = [
            qualify("old", key).eqNullSafe(qualify("new", key)) for key in self.keys
        ]
        use_new = build_sort_key("new") >= build_sort_key("old")
        merged_cols = (
            when(use_new, qualify("new", name)).otherwise(qualify("old", name))
            for name in base.columns
        )
        return (
            old.alias("old")
            .join(new.alias("new"), join_condition, "full")
            .select(*merged_cols)
            .toDF(*base.columns)
        )

    def _compact(self) -> None:
        base_folder, *delta_folders = self._live_folders()
        if sum(map(self._bytes, delta_folders)) >= self.rebase_share * self._bytes(
            base_folder
        ):
            self.replace(self.read(with_deleted=True))
        else:
            self._commit(
                self._newest_changes(
                    delta_folders, self.spark.read.parquet(base_folder)
                ),
                "merged",
            )

    def _bytes(self, folder: str) -> int:
        filesystem, jpath = fs.hadoop_path(self.spark, folder)
        return filesystem.getContentSummary(jpath).getLength()

    def _commit(self, df: DataFrame, commit_type: str) -> None:
        folders = self._folders()
        commit_id = int(folders[-1].rsplit("-", 2)[1]) + 1 if folders else 0
        df.write.parquet(f"{self.path}/commit-{commit_id:010d}-{commit_type}")

    def _folders(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in fs.list_names(self.spark, self.path)
            if name.startswith("commit-")
        ]

    def _live_folders(self) -> list[str]:
        """List the latest committed base, the latest compacted delta after it, and any subsequent deltas."""
        live_folders = []
        suffixes = ("-base", "-merged", "-delta")
        for folder in reversed(self._folders()):
            if folder.endswith(suffixes) and fs.is_complete(self.spark, folder):
                live_folders.insert(0, folder)
                if folder.endswith("-base"):
                    break
                if folder.endswith("-merged"):
                    suffixes = ("-base",)
        return live_folders
