"""Data quality checks on the loaded tables, and the impact of bad data on reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import checks, reconciliation
from shopledger.operators.joins import anti_join
from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.dataset import Dataset


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer IDs."""
    return checks.find_duplicate_keys(
        Dataset(spark, data_dir)["shop_customers"], "customer_id"
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order IDs."""
    return checks.find_duplicate_keys(
        Dataset(spark, data_dir)["shop_orders"], "order_id"
    )


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product IDs."""
    return checks.find_duplicate_keys(
        Dataset(spark, data_dir)["shop_products"], "product_id"
    )


def duplicate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order item keys, with the number of distinct versions of each."""
    return checks.find_duplicate_order_items(
        Dataset(spark, data_dir)["shop_order_items"]
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, order and product IDs with conflicting rows, and the columns that differ."""
    return checks.conflicting_duplicates(Dataset(spark, data_dir).shop())


def null_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a null ID, customer or date."""
    return checks.null_orders(Dataset(spark, data_dir)["shop_orders"])


def null_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a null in any column."""
    return cast_decimals_to_double(
        checks.null_order_items(Dataset(spark, data_dir)["shop_order_items"])
    )


def null_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a null ID or category."""
    return checks.null_products(Dataset(spark, data_dir)["shop_products"])


def invalid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a zero or negative price."""
    return cast_decimals_to_double(
        checks.invalid_prices(Dataset(spark, data_dir)["shop_order_items"])
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items priced above 10x or below 0.1x their product's median price."""
    return cast_decimals_to_double(
        checks.price_outliers(Dataset(spark, data_dir)["shop_order_items"])
    )


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a null or unmatched customer ID."""
    dataset = Dataset(spark, data_dir)
    return anti_join(dataset["shop_orders"], dataset["shop_customers"], "customer_id")


def items_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a null or unmatched order ID."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        anti_join(dataset["shop_order_items"], dataset["shop_orders"], "order_id")
    )


def items_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a null or unmatched product ID."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        anti_join(dataset["shop_order_items"], dataset["shop_products"], "product_id")
    )


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no items, across all years and statuses."""
    dataset = Dataset(spark, data_dir)
    return anti_join(dataset["shop_orders"], dataset["shop_order_items"], "order_id")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each loaded table."""
    return checks.count_rows(Dataset(spark, data_dir).shop()._asdict())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the full difference between total loaded item value and reported revenue."""
    return cast_decimals_to_double(
        reconciliation.build_revenue_bridge(Dataset(spark, data_dir).sales())
    )


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue dropped or double-counted by the category and state reports."""
    dataset = Dataset(spark, data_dir)
    customers = dataset["shop_customers"]
    products = dataset["shop_products"]
    return cast_decimals_to_double(
        reconciliation.kpi_reconciliation(dataset.sales(), customers, products)
    )
