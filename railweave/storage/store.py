"""Parquet tables that support upserts by key through atomic, idempotent commits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.storage.folders import (
    exists,
    list_names,
    staged_folder,
    write_parquet_tables,
)

_HEAD = "head"


class KeyedStore:
    """Merge-on-read store with a head table of one current row per key, and optional detail tables sharing those keys.

    Each commit writes a new folder containing the changed keys. It replaces those keys atomically across
    all tables without rewriting other data. Every ``compact_every``-th commit is a full snapshot, which
    bounds the number of folders a read must open. The store never deletes data; folders older than the
    latest snapshot can be expired externally. Only a single writer is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.compact_every = compact_every

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._live_commits()
        return _version(commits[-1]) if commits else None

    def commit(self, version: int, head: DataFrame, **detail_tables: DataFrame) -> None:
        """Upsert the keys in ``head``, which must have one row per key. A no-op unless ``version`` exceeds the latest."""
        commits = self._live_commits()
        if commits and version <= _version(commits[-1]):
            return
        tables = {_HEAD: head, **detail_tables}
        should_compact = len(commits) >= self.compact_every
        if should_compact:
            tables = {
                name: df.unionByName(self.read(name).join(head, self.key, "left_anti"))
                for name, df in tables.items()
            }
        commit_type = "whole" if should_compact or not commits else "delta"
        write_parquet_tables(tables, f"{self.folder}/{version:012d}-{commit_type}")

    def read(self, table: str = _HEAD) -> DataFrame:
        """Read the current rows of the head table or the named detail table."""
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        snapshot, *deltas = commits
        base_df = self.spark.read.parquet(f"{self.folder}/{snapshot}/{table}.parquet")
        if not deltas:
            return base_df
        changed_keys = self._scan(deltas, _HEAD, base_df.select(*self.key))
        latest_versions = changed_keys.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        updates_df = self._scan(deltas, table, base_df).join(
            latest_versions, [*self.key, "_version"], "left_semi"
        )
        return (
            base_df.join(latest_versions, self.key, "left_anti")
            .unionByName(updates_df.drop("_version"))
            .select(*base_df.columns)
        )

    def committed(self, version: int) -> DataFrame:
        """Read the head rows written by one commit. A compaction commit contains all keys."""
        return self.spark.read.parquet(
            f"{self.folder}/{version:012d}-*/{_HEAD}.parquet"
        )

    def _scan(
        self, commits: list[str], table: str, template_df: DataFrame
    ) -> DataFrame:
        reader = self.spark.read.schema(template_df.schema)
        return union_all(
            reader.parquet(f"{self.folder}/{commit}/{table}.parquet").withColumn(
                "_version", F.lit(_version(commit))
            )
            for commit in commits
        )

    def _live_commits(self) -> list[str]:
        """List the latest full snapshot and the delta commits after it."""
        commits = list_names(self.spark, self.folder)
        snapshot_index = max(
            (index for index, name in enumerate(commits) if name.endswith("-whole")),
            default=0,
        )
        return commits[snapshot_index:]


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table as a ``batch`` partition, skipping it if that partition already exists."""
    target = f"{table_path}/batch={batch_id}"
    if not exists(df.sparkSession, target):
        with staged_folder(df.sparkSession, target) as staging_path:
            df.write.parquet(staging_path)


def _version(commit: str) -> int:
    return int(commit.partition("-")[0])
