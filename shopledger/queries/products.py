"""Product and category queries. Unless stated otherwise, they cover orders delivered in 2017."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import (
    category_sets,
    estimates,
    kpis,
    product_pairs,
    reports,
    trends,
)
from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.dataset import Dataset


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category, in descending order."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        kpis.category_revenue(dataset.sales(), dataset["shop_products"])
    )


def category_revenue_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category, with a display label for charts."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        reports.compute_labeled_category_revenue(
            dataset.sales(), dataset["shop_products"]
        )
    )


def top_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories per state, with their share of state revenue."""
    dataset = Dataset(spark, data_dir)
    customers = dataset["shop_customers"]
    products = dataset["shop_products"]
    return cast_decimals_to_double(
        reports.top_categories_by_state(dataset.sales(), customers, products)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products into ABC classes: A covers the first 80% of revenue, B the next 15%."""
    return cast_decimals_to_double(
        trends.compute_product_abc_classes(Dataset(spark, data_dir).sales())
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return product_pairs.products_bought_together(Dataset(spark, data_dir).sales())


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category sets purchased by at least 0.1% of customers (minimum five customers)."""
    dataset = Dataset(spark, data_dir)
    return category_sets.frequent_category_sets(
        dataset.sales(), dataset["shop_products"]
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that make up at least 0.5% of order items, across all years and statuses."""
    return estimates.find_best_sellers(Dataset(spark, data_dir)["shop_order_items"])
