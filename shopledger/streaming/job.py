"""Base class for streaming jobs: checkpointing, triggers and a RocksDB state store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopledger.model import DEFAULT_SCOPE, Scope
from shopledger.sources.parquet import BatchLog
from shopledger.sources.stored_table import VersionedTable

# These jobs have no watermark, so their state is unbounded and must stay off the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under one ``folder``.

    When restarted on the same folder, the job resumes from its checkpoints. Spark may then replay
    the last batch, so every batch write must be idempotent.

    With an ``interval`` such as ``"1 minute"`` the job runs until it is stopped. Without one it
    processes all available data and exits. ``scope`` applies to the jobs that aggregate sales.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    scope: Scope = DEFAULT_SCOPE

    @abstractmethod
    def sinks(self, *inputs: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job's streaming queries, passing ``inputs`` to ``sinks``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config at startup. User-defined settings take precedence.
        unset_keys = [
            name
            for name in _ROCKSDB_STATE_STORE_CONF
            if self.spark.conf.get(name, None) is None
        ]
        try:
            for name in unset_keys:
                self.spark.conf.set(name, _ROCKSDB_STATE_STORE_CONF[name])
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, sink in self.sinks(*inputs).items()
            ]
        finally:
            for name in unset_keys:
                self.spark.conf.unset(name)

    def run(self, *inputs: DataFrame) -> DataFrame:
        """Start the job, wait until it ends or any of its queries fails, and return its result."""
        active_queries = self.start(*inputs)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.read()

    def _table(self, name: str, schema: str, key: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)
