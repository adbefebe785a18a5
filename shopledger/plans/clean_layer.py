"""Jobs that transform raw files into typed tables: cleaning, quarantine and publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.model import SHOP_TABLES, Shop
from shopledger.operators import cleaning, export_audit
from shopledger.operators.joins import union_all
from shopledger.sources import csv_tables, inbox, raw_files
from shopledger.sources.dataset import Dataset
from shopledger.sources.folders import HadoopPath
from shopledger.sources.literals import create_literal_df
from shopledger.sources.parquet import write_tables
from shopledger.sources.scratch import materialize

RECORD_COUNTS_SCHEMA = (
    "table_name string, num_records bigint, num_broken_quoting bigint, "
    "num_extra_fields bigint, num_clean bigint"
)


def build_clean_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] | None = None,
    multi_line: bool = False,
    set_aside: bool = False,
) -> DataFrame:
    """Clean the five raw CSV inputs into four CSV tables, then write and return the run summary.

    Nothing is written unless every file exists, has its required columns and has no malformed
    records. With ``set_aside``, malformed records are quarantined in ``malformed_records`` instead
    and excluded from the summary; ``record_counts`` covers both valid and malformed records.
    Existing output is overwritten. See ``raw_files`` for ``file_names`` and ``multi_line``.
    """
    paths = raw_files.export_paths(input_dir, file_names)
    output_uris = {
        HadoopPath(spark, csv_tables.csv_path(output_dir, name)).uri()
        for name in SHOP_TABLES
    }
    if any(HadoopPath(spark, path).uri() in output_uris for path in paths.values()):
        raise csv_tables.InputError(
            "The clean tables would replace the raw ones; use two folders."
        )
    raw_tables = raw_files.read_raw_tables(spark, paths, multi_line, set_aside)
    export = raw_files.get_valid_records(raw_tables)
    row_counts = csv_tables.write_csv_tables(
        cleaning.clean_export(export)._asdict(), output_dir
    )
    clean_counts = create_literal_df(
        spark, "table_name string, num_rows bigint", row_counts.items()
    )
    record_counts = [
        (
            name,
            raw.num_records,
            raw.num_broken_quoting,
            raw.num_extra_fields,
            row_counts.get(name),
        )
        for name, raw in raw_tables.items()
    ]
    reports = {
        "run_summary": cleaning.compute_cleaning_summary(export, clean_counts),
        "record_counts": create_literal_df(spark, RECORD_COUNTS_SCHEMA, record_counts),
        "malformed_records": raw_files.malformed_records(raw_tables),
    }
    return write_tables(reports, output_dir)["run_summary"]


def quarantine_rejected_rows(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    raw_order_items: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the full rows rejected by cleaning, with their reasons, and return an index of them."""
    rejected = {
        "raw_customers": export_audit.get_rejected_customers(raw_customers),
        "raw_orders": export_audit.get_rejected_orders(raw_orders, raw_customers),
        "raw_order_items": export_audit.get_rejected_order_items(raw_order_items),
    }
    return union_all(
        df.select(F.lit(name).alias("source_table"), "line_no", "reason", "raw_value")
        for name, df in write_tables(rejected, output_dir).items()
    )


def load_inbox(
    spark: SparkSession, input_dir: str, output_dir: str, required: Sequence[str]
) -> DataFrame:
    """Parse each CSV file in a directory using its own header; write and return the valid records.

    ``rejected_files`` lists the files missing a required column, and ``malformed_lines`` contains
    the unparseable lines from the remaining files.
    """
    lines = inbox.read_lines(spark, input_dir)
    layouts = materialize(inbox.infer_file_layouts(lines, required))
    records = inbox.parse_records(lines, layouts, required)
    tables = {
        "records": records.where(F.isnull("fault")).select("file_name", *required),
        "malformed_lines": records.where(F.col("fault") == "malformed").select(
            "file_name", "line_text"
        ),
        "rejected_files": layouts.select("file_name", "missing_columns").dropna(),
    }
    return write_tables(tables, output_dir)["records"]


def publish_clean_layer(
    spark: SparkSession, clean_dir: str, output_dir: str, multi_line: bool = False
) -> Shop:
    """Write the four clean CSV tables as Parquet in overwrite mode and register temp views."""
    shop = csv_tables.read_shop_csv(spark, clean_dir, multi_line)
    Dataset(spark, output_dir).write_shop(shop)
    return register_tables(spark, output_dir)


def register_tables(spark: SparkSession, folder: str) -> Shop:
    """Register ``customers``, ``orders``, ``order_items`` and ``products`` as temp views."""
    for name, df in Dataset(spark, folder).shop()._asdict().items():
        df.createOrReplaceTempView(name)
    return Shop(*map(spark.table, Shop._fields))


def register_in_catalog(spark: SparkSession, folder: str, database: str) -> None:
    """Register published tables as views in ``database`` for all sessions sharing the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, table in SHOP_TABLES.items():
        path = HadoopPath(spark, Dataset(spark, folder).path(f"shop_{name}")).uri()
        columns = [
            f"{field.name} COMMENT {_quote_literal(field.meaning)}"
            for field in table.fields
        ]
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} ({', '.join(columns)}) "
            f"COMMENT {_quote_literal(table.grain)} AS SELECT * FROM parquet.{_quote_identifier(path)}"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"
