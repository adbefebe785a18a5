"""Sales KPIs. Revenue is the exact sum of item prices, or null when there are no prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import mean_amount, percentage
from shopledger.functions.periods import month_label, month_number
from shopledger.operators.sales import Sales, join_product_catalog


def aggregate_by_month(orders: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate rows by ``order_month`` (``yyyy-MM``), derived from ``order_date``."""
    return (
        orders.groupBy(month_number().alias("order_month"))
        .agg(*measures)
        .withColumn("order_month", month_label("order_month"))
    )


def total_revenue(sales: Sales) -> DataFrame:
    """Return total sales revenue as a single row."""
    return sales.priced_orders.agg(F.sum("order_value").alias("total_revenue"))


def compute_monthly_revenue(sales: Sales) -> DataFrame:
    """Compute revenue for each month with at least one sale."""
    revenue = F.sum("order_value").alias("monthly_revenue")
    return aggregate_by_month(sales.priced_orders, revenue).orderBy("order_month")


def count_monthly_orders(sales: Sales) -> DataFrame:
    """Count order rows with a non-null id per month, including orders without items."""
    return aggregate_by_month(
        sales.orders, F.count("order_id").alias("num_orders")
    ).orderBy("order_month")


def compute_monthly_aov(sales: Sales) -> DataFrame:
    """Compute monthly average order value over orders with at least one priced item."""
    aov = mean_amount("order_value").alias("avg_order_value")
    return aggregate_by_month(sales.order_values(), aov).orderBy("order_month")


def category_revenue(sales: Sales, products: DataFrame) -> DataFrame:
    """Compute revenue per category, highest first.

    Unknown products are excluded and duplicate product rows are double-counted;
    ``reconciliation.kpi_reconciliation`` quantifies both effects.
    """
    return (
        join_product_catalog(sales.product_revenue(), products, "revenue")
        .groupBy("category")
        .agg(F.sum("revenue").alias("category_revenue"))
        .orderBy(F.desc("category_revenue"), "category")
    )


def summarize_non_delivered_by_status(sales: Sales) -> DataFrame:
    """Summarize order count and value per out-of-scope status, for the year's orders with items.

    ``pct_orders`` is each status's share of these orders. Its window holds only one row per status.
    """
    status_totals = (
        sales.priced_orders_of_any_status.where(~sales.scope.has_status())
        .groupBy("order_status")
        .agg(
            F.count_distinct("order_id").alias("num_orders"),
            F.sum("order_value").alias("non_delivered_value"),
        )
    )
    total_orders = F.sum("num_orders").over(Window.partitionBy())
    return status_totals.withColumn(
        "pct_orders", percentage(F.col("num_orders"), total_orders)
    ).orderBy(F.desc("non_delivered_value"), "order_status")
