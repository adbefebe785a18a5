"""Sales queries. Unless stated otherwise, they use the default scope: orders delivered in 2017."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import cube, estimates, kpis, reports, trends
from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.dataset import Dataset


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue for the year."""
    return cast_decimals_to_double(kpis.total_revenue(Dataset(spark, data_dir).sales()))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month."""
    return cast_decimals_to_double(
        kpis.compute_monthly_revenue(Dataset(spark, data_dir).sales())
    )


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by month, including orders with no items."""
    return kpis.count_monthly_orders(Dataset(spark, data_dir).sales())


def monthly_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value (AOV) by month."""
    return kpis.compute_monthly_aov(Dataset(spark, data_dir).sales())


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value by month."""
    return cast_decimals_to_double(
        reports.monthly_kpis(Dataset(spark, data_dir).sales())
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual revenue, order count, customer count and average order value as one row."""
    return cast_decimals_to_double(
        reports.kpi_summary(Dataset(spark, data_dir).sales())
    )


def non_delivered_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of the year's non-delivered orders, by status."""
    return cast_decimals_to_double(
        kpis.summarize_non_delivered_by_status(Dataset(spark, data_dir).sales())
    )


def order_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its value and customer state."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        reports.build_order_level_report(dataset.sales(), dataset["shop_customers"])
    )


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value by state, highest revenue first."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        reports.compute_sales_by_state(dataset.sales(), dataset["shop_customers"])
    )


def sales_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five months, categories and states by revenue, with their revenue share."""
    dataset = Dataset(spark, data_dir)
    customers = dataset["shop_customers"]
    products = dataset["shop_products"]
    return cast_decimals_to_double(
        reports.sales_highlights(dataset.sales(), customers, products)
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of revenue, orders and customers over year, status, state and category."""
    return cast_decimals_to_double(cube.kpi_cube(Dataset(spark, data_dir).shop()))


def revenue_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into order volume and order value effects, for all years."""
    dataset = Dataset(spark, data_dir)
    orders = dataset["shop_orders"]
    order_items = dataset["shop_order_items"]
    return cast_decimals_to_double(trends.revenue_growth_drivers(orders, order_items))


def daily_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and order counts, with rolling revenue and rolling active customers."""
    return cast_decimals_to_double(
        trends.daily_rolling_kpis(Dataset(spark, data_dir).sales())
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value quantiles for each month and for the full year."""
    return estimates.estimate_order_value_quantiles(Dataset(spark, data_dir).sales())


def sample_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of up to 200 orders per state."""
    dataset = Dataset(spark, data_dir)
    return estimates.sample_orders_by_state(dataset.sales(), dataset["shop_customers"])
