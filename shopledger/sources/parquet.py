"""Store result tables as Parquet, with one subfolder per table under a job's output folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopledger.concurrency import run_concurrently
from shopledger.sources.folders import HadoopPath
from shopledger.sources.literals import create_literal_df

# Used for full table copies. They consist mostly of IDs, which Snappy compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table at ``<folder>/<name>`` and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write multiple tables concurrently using ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, tables, lambda name: write_table(tables[name], folder, name)
    )


class BatchLog:
    """An append-only table partitioned by batch ID.

    Writes are idempotent: a replayed batch overwrites its partition instead of duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return a DataFrame that reads it back."""
        path = f"{self.folder}/batch_id={batch_id}"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not HadoopPath(self.spark, self.folder).exists():
            return create_literal_df(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            self.folder
        )
        return df.drop("batch_id")


def write_batches(
    batches: Mapping[BatchLog, DataFrame], batch_id: int
) -> list[DataFrame]:
    """Write to multiple logs concurrently using ``BatchLog.write``."""
    spark = next(iter(batches)).spark
    written_dfs = run_concurrently(
        spark, batches, lambda log: log.write(batches[log], batch_id)
    )
    return list(written_dfs.values())
