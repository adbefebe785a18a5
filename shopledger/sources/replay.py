"""Restore archived tables to their original files and streams so that a load can be replayed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.model import RawExport
from shopledger.operators.joins import lookup_join
from shopledger.sources.csv_tables import write_csv_tables
from shopledger.sources.dataset import Dataset
from shopledger.sources.inbox import stream_lines
from shopledger.sources.scratch import materialize, create_scratch_folder

MIN_BATCHES = 3
LINES_PER_PART = 1_000_000


def restore_export(export: RawExport, folder: str) -> None:
    """Write an archived export as five CSV tables, with each file sized for a single task."""
    # Customers is the only table whose row order affects the clean layer.
    tables = export._replace(customers=export.customers.orderBy("line_no"))._asdict()
    write_csv_tables({name: df.drop("line_no") for name, df in tables.items()}, folder)


def replay_table(dataset: Dataset, name: str) -> DataFrame:
    """Replay an archived table as a stream of multiple micro-batches.

    A table with at least ``MIN_BATCHES`` files is streamed in place. Otherwise it is first split
    into more files in a scratch folder.
    """
    df = dataset[name]
    if len(df.inputFiles()) < MIN_BATCHES:
        dataset = Dataset(dataset.spark, create_scratch_folder(dataset.spark))
        rows_per_file = math.ceil(df.count() / MIN_BATCHES)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(dataset.path(name))
    return dataset.stream(name, _files_per_batch(len(dataset[name].inputFiles())))


class RestoredInbox:
    """Archived inbox lines, restored as CSV files under ``folder``.

    Large files are split into parts, each repeating the header, to spread the write across tasks.
    Archived file names may not be valid paths, so paths use a sanitized name plus a hash.
    """

    def __init__(self, lines: DataFrame):
        self.folder = f"{create_scratch_folder(lines.sparkSession)}/inbox"
        sanitized_name = F.regexp_replace(
            F.right("file_name", F.lit(100)), "[^A-Za-z0-9.]", "_"
        )
        self._files = materialize(
            lines.groupBy("file_name").agg(
                F.concat_ws("-", sanitized_name, F.sha2("file_name", 256)).alias(
                    "file"
                ),
                F.min("line_no").alias("header_line"),
                F.ceil(F.count("*") / LINES_PER_PART).alias("parts"),
            )
        )
        all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
        assigned_part = F.array(F.pmod(F.xxhash64("line_no"), "parts"))
        is_header = F.col("line_no") == F.col("header_line")
        (
            lookup_join(lines, self._files, "file_name")
            .withColumn(
                "part", F.explode(F.when(is_header, all_parts).otherwise(assigned_part))
            )
            .repartition("file", "part")
            .sortWithinPartitions("file", "part", "line_no")
            .select("file", "part", "line_text")
            .write.partitionBy("file", "part")
            .text(self.folder, lineSep="\r\n")
        )

    def stream(self) -> DataFrame:
        """Stream the restored files in multiple micro-batches; see ``inbox.stream_lines``."""
        num_files = self._files.agg(F.sum("parts")).first()[0] or 0
        return stream_lines(
            self._files.sparkSession, self.folder, _files_per_batch(num_files)
        )

    def with_archived_names(self, df: DataFrame) -> DataFrame:
        """Map the restored paths in ``file_name`` back to the archived file names."""
        file_key = F.regexp_extract("file_name", "/file=([^/]+)/part=[^/]+/[^/]+$", 1)
        joined_df = lookup_join(
            df.withColumn("file", file_key).drop("file_name"), self._files, "file"
        )
        return joined_df.select(*df.columns)


def _files_per_batch(num_files: int) -> int:
    return max(num_files // MIN_BATCHES, 1)
