"""Queries that apply a new export or the status feed to a scratch copy of the loaded tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import hindsight, merges, status_feed
from shopledger.plans.loads import ShopStore, load_and_report
from shopledger.plans.restatement import RestatedKpis
from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.dataset import Dataset
from shopledger.sources.parquet import write_table
from shopledger.sources.scratch import create_scratch_folder


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading the export would insert, update or replace (dry run)."""
    dataset = Dataset(spark, data_dir)
    return merges.preview_load(dataset.shop(), dataset.export())


def load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into all four tables at once; return checks and KPIs before and after."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    store = ShopStore(spark, scratch_dir).start_from(**dataset.shop()._asdict())
    return load_and_report(store, dataset.export(), scratch_dir)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the export's new customers and return the table; existing ones keep their location."""
    dataset = Dataset(spark, data_dir)
    store = ShopStore(spark, create_scratch_folder(spark)).start_from(
        customers=dataset["shop_customers"]
    )
    return store.merge_customers(dataset["raw_customers"])


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export's cleaned orders and return the updated table."""
    dataset = Dataset(spark, data_dir)
    store = ShopStore(spark, create_scratch_folder(spark)).start_from(
        orders=dataset["shop_orders"]
    )
    return store.upsert_orders(dataset["raw_orders"], dataset["raw_customers"])


def replace_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all items of each exported order and return the updated table."""
    dataset = Dataset(spark, data_dir)
    store = ShopStore(spark, create_scratch_folder(spark)).start_from(
        order_items=dataset["shop_order_items"]
    )
    return cast_decimals_to_double(
        store.replace_order_items(dataset["raw_order_items"])
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export's translated products and return the updated table."""
    dataset = Dataset(spark, data_dir)
    store = ShopStore(spark, create_scratch_folder(spark)).start_from(
        products=dataset["shop_products"]
    )
    return store.upsert_products(
        dataset["raw_products"], dataset["category_translation"]
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history, with a validity interval per status."""
    history = status_feed.build_status_history(
        Dataset(spark, data_dir)["order_changes"]
    )
    return write_table(history, create_scratch_folder(spark), "order_status_history")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration in hours of each order status transition."""
    return status_feed.status_transitions(order_status_history(spark, data_dir))


def restate_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2017 monthly orders and revenue before and after late deliveries and cancellations."""
    dataset = Dataset(spark, data_dir)
    kpis = RestatedKpis(dataset.sales(), create_scratch_folder(spark))
    kpis.apply(dataset["order_changes"])
    return cast_decimals_to_double(kpis.read())


def monthly_kpis_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2017 monthly KPIs as of the first day of each month, through March 2018."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.sales()
    as_of_dates = [
        date(sales.scope.year + month // 12, month % 12 + 1, 1)
        for month in range(1, 15)
    ]
    return cast_decimals_to_double(
        hindsight.monthly_kpis_as_of(sales, dataset["order_changes"], as_of_dates)
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog of open orders and their item value, by status."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        hindsight.daily_order_backlog(
            dataset["order_changes"], dataset["shop_order_items"]
        )
    )
