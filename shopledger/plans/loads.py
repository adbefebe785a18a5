"""Incremental loads that merge a new export into existing tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.concurrency import run_concurrently
from shopledger.model import (
    DEFAULT_SCOPE,
    SHOP_KEYS,
    SHOP_TABLES,
    RawExport,
    Scope,
    Shop,
)
from shopledger.operators import merges, reports
from shopledger.operators.joins import bloom_semi_join, union_all
from shopledger.operators.sales import Sales
from shopledger.plans.analysis import run_data_checks
from shopledger.sources.parquet import HIGH_COMPRESSION_CODEC, write_table
from shopledger.sources.scratch import ScratchSpace
from shopledger.sources.stored_table import VERSION_COLUMN, VersionedTable

# Merge key for each table: incoming rows replace existing rows with the same key.
MERGE_KEYS = {**SHOP_KEYS, "order_items": "order_id"}
KEPT = "kept"


class ShopStore:
    """The four shop tables, stored under one directory and updated incrementally from exports.

    All four share one versioned table, each in separate files, so a load updates them atomically.
    A load writes only the export's rows and is idempotent: reloading an export changes no values.
    Each load returns the full tables with an ``action`` column, which is ``kept`` for rows that
    the load did not touch.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        types = {
            f.name: f.data_type for table in SHOP_TABLES.values() for f in table.fields
        }
        types |= dict.fromkeys(["table_name", "action"], "string")
        schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
        keys = [
            F.when(F.col("table_name") == name, F.col(key))
            for name, key in MERGE_KEYS.items()
        ]
        merge_key = F.concat("table_name", F.lit(" "), F.coalesce(*keys))
        may_replace = ~F.col("action").eqNullSafe("inserted")
        self.rows = VersionedTable(
            spark, f"{base_dir}/rows", schema, merge_key, may_replace
        )

    def start_from(self, **initial: DataFrame) -> ShopStore:
        """Seed the named tables with initial rows. This is a no-op if the store already exists."""
        if not self.rows.exists():
            self.rows.replace(
                _union_with_table_name(initial).withColumn("action", F.lit(KEPT))
            )
        return self

    def read(self, name: str) -> DataFrame:
        return _table(self.rows.read(), name)

    def shop(self) -> Shop:
        """Return a consistent snapshot of the four tables."""
        snapshot = self.rows.read()
        return Shop(*(_table(snapshot, name) for name in Shop._fields))

    def merge_customers(self, raw_customers: DataFrame) -> DataFrame:
        return self._load("customers", merges.customer_changes, raw_customers)

    def upsert_orders(
        self, raw_orders: DataFrame, raw_customers: DataFrame
    ) -> DataFrame:
        return self._load("orders", merges.order_changes, raw_orders, raw_customers)

    def replace_order_items(self, raw_order_items: DataFrame) -> DataFrame:
        return self._load("order_items", merges.order_item_changes, raw_order_items)

    def upsert_products(
        self, raw_products: DataFrame, translation: DataFrame
    ) -> DataFrame:
        return self._load("products", merges.product_changes, raw_products, translation)

    def load_export(self, export: RawExport) -> Shop:
        """Upsert an export into all four tables atomically."""
        merged = self._upsert(
            merges.compute_export_changes(self.shop(), export)._asdict()
        )
        return Shop(*(_table(merged, name, "action") for name in Shop._fields))

    def _load(
        self, name: str, get_changes: Callable[..., DataFrame], *raw: DataFrame
    ) -> DataFrame:
        return _table(
            self._upsert({name: get_changes(self.read(name), *raw)}), name, "action"
        )

    def _upsert(self, changes: Mapping[str, DataFrame]) -> DataFrame:
        self.rows.upsert(_union_with_table_name(changes))
        action = F.when(
            F.col(VERSION_COLUMN) == self.rows.version(), F.col("action")
        ).otherwise(KEPT)
        return self.rows.read_with_versions().withColumn("action", action)


def load_and_report(
    store: ShopStore, export: RawExport, output_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Load an export, then write and return a before/after report of checks and headline KPIs.

    Violations are written to ``checks_before`` and ``checks_after``. They never fail the load or
    cause rows to be dropped.
    """
    spark = store.rows.spark
    snapshots = {"before": store.shop()}
    store.load_export(export)
    with ScratchSpace(HIGH_COMPRESSION_CODEC) as scratch:
        # Every check rescans the tables, so materialize them to run the merge-on-read only once.
        merged = scratch.keep(store.rows.read().drop("action"))
        snapshots["after"] = Shop(*(_table(merged, name) for name in Shop._fields))

        def compute_metrics(label: str) -> DataFrame:
            shop, column = snapshots[label], f"value_{label}"
            check_counts = run_data_checks(shop, f"{output_dir}/checks_{label}").toDF(
                "metric", column
            )
            scoped_orders = Sales(shop.orders, shop.order_items, scope).orders
            scoped_items = bloom_semi_join(shop.order_items, scoped_orders, "order_id")
            kpis = reports.kpi_summary(Sales(shop.orders, scoped_items, scope))
            kpi_values = kpis.select(
                *[F.col(name).cast("double") for name in kpis.columns]
            )
            return check_counts.union(kpi_values.unpivot([], None, "metric", column))

        before, after = run_concurrently(spark, snapshots, compute_metrics).values()
        return write_table(before.join(after, "metric"), output_dir, "load_report")


def _union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )


def _table(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    columns = [field.name for field in SHOP_TABLES[name].fields]
    return df.where(F.col("table_name") == name).select(*columns, *extra_columns)
