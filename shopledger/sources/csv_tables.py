"""Read and write UTF-8 CSV with headers. Quotes are escaped by doubling; backslashes are literal.

A table is a single file or a folder of files with the same header. Raw exports, which may contain
malformed records, are read by ``raw_files`` instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopledger.concurrency import run_concurrently
from shopledger.model import SHOP_TABLES, Shop
from shopledger.sources.folders import HadoopPath

_DIALECT = {"header": True, "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Keep files small, because a field containing a line break makes its file unsplittable.
    "maxRecordsPerFile": 250_000,
}
# With enforceSchema off, a file with a mismatched header fails instead of being read by position.
_READ_OPTIONS = {**_DIALECT, "enforceSchema": False}


class InputError(ValueError):
    """Raised when an input file is missing, lacks a required column or is malformed."""


def csv_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv"


def require_path(spark: SparkSession, path: str) -> str:
    if not HadoopPath(spark, path).exists():
        raise InputError(f"{path} does not exist.")
    return path


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, int]:
    """Overwrite each ``<folder>/<name>.csv`` folder and return the row count written per table.

    Nulls and empty strings both become empty fields, and timestamps are truncated to seconds.
    """

    def write_table(name: str) -> int:
        # Observe in the write stage itself, so retried tasks are counted only once.
        observation = Observation()
        df = tables[name].observe(observation, F.count("*").alias("rows"))
        df.write.options(**_WRITE_OPTIONS).csv(csv_path(folder, name), mode="overwrite")
        return observation.get["rows"]

    return run_concurrently(
        next(iter(tables.values())).sparkSession, tables, write_table
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV table with ``schema`` (all strings if omitted), failing on malformed records.

    ``multi_line`` allows line breaks in fields, but each file is then read by a single task.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=multi_line)
    return reader.csv(require_path(spark, path), schema=schema, mode="FAILFAST")


def read_shop_csv(spark: SparkSession, folder: str, multi_line: bool = False) -> Shop:
    """Read the four clean tables with their schemas. Only empty fields are null, not ``NA``."""

    def read_table(name: str) -> DataFrame:
        return read_csv(
            spark, csv_path(folder, name), SHOP_TABLES[name].schema, multi_line
        )

    return Shop(*map(read_table, Shop._fields))
