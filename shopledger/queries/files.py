"""Queries that read, audit and write CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.model import REQUIRED_COLUMNS
from shopledger.operators.joins import union_all
from shopledger.plans.clean_layer import load_inbox
from shopledger.sources.csv_tables import csv_path, read_csv, write_csv_tables
from shopledger.sources.dataset import Dataset
from shopledger.sources.inbox import audit_files
from shopledger.sources.replay import RestoredInbox
from shopledger.sources.scratch import create_scratch_folder


def csv_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable records from the inbox's customer files, using each file's header."""
    lines = Dataset(spark, data_dir)["inbox_lines"]
    inbox = RestoredInbox(lines.where(F.col("file_name").startswith("customers/")))
    records = load_inbox(
        spark, inbox.folder, create_scratch_folder(spark), REQUIRED_COLUMNS["customers"]
    )
    return inbox.with_archived_names(records)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four loaded tables as CSV and read the written fields back as strings."""
    scratch_dir = create_scratch_folder(spark)
    tables = Dataset(spark, data_dir).shop()._asdict()
    write_csv_tables(tables, scratch_dir)

    def read_written_fields(name: str) -> DataFrame:
        columns = tables[name].columns
        string_schema = ", ".join(f"{column} string" for column in columns)
        fields = [
            F.col(column).alias(f"field_{i}")
            for i, column in enumerate(columns, start=1)
        ]
        records = read_csv(
            spark, csv_path(scratch_dir, name), string_schema, multi_line=True
        )
        return records.select(F.lit(name).alias("table_name"), *fields)

    return union_all(map(read_written_fields, tables))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each inbox file for missing columns and empty, short or malformed lines."""
    return audit_files(Dataset(spark, data_dir)["inbox_lines"])
