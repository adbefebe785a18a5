"""Parquet dataset containing the loaded shop tables, an archived raw export and archived feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.model import (
    DEFAULT_SCOPE,
    PRODUCT_MEASURES,
    SHOP_TABLES,
    RawExport,
    Scope,
    Shop,
)
from shopledger.operators.sales import Sales
from shopledger.sources.folders import file_stream_reader
from shopledger.sources.parquet import write_tables


def _raw_schema(*columns: str) -> str:
    return ", ".join(["line_no bigint", *(f"{column} string" for column in columns)])


RAW_SCHEMAS = {
    "raw_customers": _raw_schema(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_orders": _raw_schema(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    ),
    "raw_order_items": _raw_schema(
        "order_id", "order_item_id", "product_id", "price", "freight_value"
    ),
    "raw_products": _raw_schema(
        "product_id", "product_category_name", *PRODUCT_MEASURES
    ),
    "category_translation": "product_category_name string, product_category_name_english string",
}
FEED_SCHEMAS = {
    "order_changes": (
        f"message_id bigint, {SHOP_TABLES['orders'].schema}, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "inbox_lines": "file_name string, line_no bigint, line_text string",
}
SCHEMAS = {
    **{f"shop_{name}": table.schema for name, table in SHOP_TABLES.items()},
    **RAW_SCHEMAS,
    **FEED_SCHEMAS,
}


class Dataset:
    """Tables stored at ``<folder>/<name>.parquet``, each as a single file or a folder of files.

    Explicit schemas avoid triggering a schema inference job. Only accessed tables need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream existing and newly arriving files from a table's folder."""
        reader = file_stream_reader(self.spark, files_per_batch)
        return reader.schema(SCHEMAS[name]).parquet(self.path(name))

    def shop(self) -> Shop:
        return Shop(*(self[f"shop_{name}"] for name in Shop._fields))

    def write_shop(self, shop: Shop) -> None:
        """Overwrite the four shop tables."""
        tables = {f"shop_{name}.parquet": df for name, df in shop._asdict().items()}
        write_tables(tables, self.folder)

    def export(self) -> RawExport:
        return RawExport(*(self[name] for name in RAW_SCHEMAS))

    def sales(self, scope: Scope = DEFAULT_SCOPE) -> Sales:
        return Sales(self["shop_orders"], self["shop_order_items"], scope)
