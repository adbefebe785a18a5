"""A Parquet table with atomic commits, on any Hadoop file system."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopledger.operators.joins import (
    bloom_anti_join,
    bloom_semi_join,
    lookup_join,
    union_all,
)
from shopledger.sources.folders import HadoopPath, ManagedFolder
from shopledger.sources.literals import create_literal_df
from shopledger.sources.parquet import HIGH_COMPRESSION_CODEC

# Compact the table after this many upserts to bound read amplification.
MAX_UPSERTS = 32

VERSION_COLUMN = "_version"
_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Commit(NamedTuple):
    version: int
    path: str


class VersionedTable:
    """A single-writer table stored as a snapshot plus later upserts, with one folder per commit.

    A commit is visible only once its marker file exists, so a failed write leaves the previous
    version intact. An upsert writes only its own rows, and ``read`` merges them with the snapshot.

    A writer deletes its own folders once two newer snapshots exist, which gives readers time to
    finish. Superseded folders from earlier runs are never read again, but are not deleted.

    ``key`` is a column name or expression. A writer that knows which rows are pure inserts can
    speed up reads with ``may_replace``, a predicate that must be true for all other rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Column | str | None = None,
        may_replace: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self.may_replace = F.lit(True) if may_replace is None else may_replace
        self._own_folders: set[ManagedFolder] = set()

    def version(self) -> int:
        """How many times the table has been replaced or upserted; 0 if it does not exist."""
        commits = self._live_commits()
        return commits[-1].version if commits else 0

    def exists(self) -> bool:
        return self.version() > 0

    def read(self) -> DataFrame:
        return self.read_with_versions().drop(VERSION_COLUMN)

    def read_with_versions(self) -> DataFrame:
        """Return the current rows, with each row's commit version in ``VERSION_COLUMN``."""
        snapshot, *upserts = self._layers()
        if not upserts:
            return snapshot
        # Shuffle only the snapshot rows that an upsert may have replaced.
        updates = union_all(upserts).where(self.may_replace)
        merged = self._overlay([bloom_semi_join(snapshot, updates, self.key), *upserts])
        return bloom_anti_join(snapshot, updates, self.key).unionByName(merged)

    def read_matching(self, batch_df: DataFrame) -> DataFrame:
        """Return current rows for the batch's keys, plus ``bloom_semi_join`` false positives."""
        layers = [
            bloom_semi_join(layer, batch_df, self.key) for layer in self._layers()
        ]
        return self._overlay(layers).drop(VERSION_COLUMN)

    def last_written(self) -> DataFrame:
        """Return only the rows written by the latest snapshot or upsert."""
        return self._layers()[-1].drop(VERSION_COLUMN)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._snapshot(rows, self.version() + 1)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all existing rows with a matching key."""
        if self.key is None:
            raise ValueError("An upsert needs a table with a key.")
        commits = self._live_commits()
        if not commits:
            self.replace(rows)
            return
        if len(commits) > MAX_UPSERTS:
            self.compact()
        self._commit(rows, commits[-1].version + 1, _CHANGES)

    def compact(self) -> None:
        """Merge the upserts into a new snapshot, which any Parquet reader can use directly."""
        if len(self._live_commits()) > 1:
            self._snapshot(self.read().hint("rebalance"), self.version())

    def _layers(self) -> list[DataFrame]:
        reader = self.spark.read.schema(self.schema)
        layers = [
            reader.parquet(commit.path).withColumn(
                VERSION_COLUMN, F.lit(commit.version)
            )
            for commit in self._live_commits()
        ]
        return layers or [
            create_literal_df(self.spark, f"{self.schema}, {VERSION_COLUMN} int")
        ]

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        *older_layers, latest_layer = layers
        if not older_layers:
            return latest_layer
        key = F.col(self.key) if isinstance(self.key, str) else self.key
        updates = union_all(layers[1:]).where(self.may_replace)
        latest_versions = updates.groupBy(key.alias("_key")).agg(
            F.max(VERSION_COLUMN).alias("_newest")
        )
        return (
            lookup_join(
                union_all(older_layers).withColumn("_key", key),
                latest_versions,
                "_key",
                how="left",
            )
            .where(F.isnull("_newest") | (F.col("_newest") == F.col(VERSION_COLUMN)))
            .drop("_key", "_newest")
            .unionByName(latest_layer)
        )

    def _snapshot(self, rows: DataFrame, version: int) -> None:
        live_paths = {commit.path for commit in self._live_commits()}
        superseded = {
            folder for folder in self._own_folders if folder.path not in live_paths
        }
        self._commit(rows, version, _SNAPSHOT)
        for folder in superseded:
            folder.remove()
        self._own_folders -= superseded

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        """Commit ``rows`` using the table schema, filling missing columns with nulls."""
        folder = ManagedFolder(self.spark, self.folder, f"{version:010d}-{kind}")
        self._own_folders.add(folder)
        conformed_df = rows.to(StructType.fromDDL(self.schema))
        conformed_df.write.parquet(
            folder.path, mode="append", compression=HIGH_COMPRESSION_CODEC
        )
        HadoopPath(self.spark, f"{folder.path}/{_COMMIT_MARKER}").touch()

    def _live_commits(self) -> list[_Commit]:
        """List commits from the latest snapshot on. A version's snapshot sorts after its upsert."""
        commits = []
        for name in reversed(HadoopPath(self.spark, self.folder).child_names()):
            path = f"{self.folder}/{name}"
            if HadoopPath(self.spark, f"{path}/{_COMMIT_MARKER}").exists():
                version, kind, _ = name.split("-")
                commits.append(_Commit(int(version), path))
                if kind == _SNAPSHOT:
                    break
        return commits[::-1]
