"""Customer analytics for the reporting year. Null customer IDs are grouped as one customer."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import percentage, safe_divide
from shopledger.functions.periods import month_label, month_number, ordered_before
from shopledger.operators.joins import lookup_join
from shopledger.operators.sales import (
    Sales,
    join_product_catalog,
    with_category_revenue,
)


def classify_customer_type(num_orders: Column) -> Column:
    return F.when(num_orders == 1, "one-time").otherwise("repeat")


def count_customers_by_type(sales: Sales) -> DataFrame:
    """Count one-time and repeat customers based on their order rows, larger group first."""
    type_counts = (
        sales.orders.groupBy("customer_id")
        .agg(classify_customer_type(F.count("*")).alias("customer_type"))
        .groupBy("customer_type")
        .agg(F.count("*").alias("num_customers"))
    )
    total_customers = F.sum("num_customers").over(Window.partitionBy())
    return type_counts.withColumn(
        "pct_customers", percentage(F.col("num_customers"), total_customers)
    ).orderBy(F.desc("num_customers"), "customer_type")


def get_top_customers(sales: Sales, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by revenue, breaking ties by lowest ID."""
    return (
        sales.priced_orders.groupBy("customer_id")
        .agg(F.sum("order_value").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "customer_id")
        .limit(count)
    )


def count_lapsed_customers_by_state(sales: Sales, customers: DataFrame) -> DataFrame:
    """Count customer rows per state that have orders in H1 but none in H2."""
    lapsed_customers = (
        sales.orders.groupBy("customer_id")
        .agg(F.every(ordered_before(sales.scope.midyear)).alias("first_half_only"))
        .where("first_half_only")
    )
    return (
        lookup_join(customers, lapsed_customers, "customer_id", how="left_semi")
        .groupBy("customer_state")
        .agg(F.count("*").alias("num_customers"))
        .orderBy(F.desc("num_customers"), "customer_state")
    )


def find_aov_growth_customers(sales: Sales) -> DataFrame:
    """Return customers whose average order value (AOV) is strictly higher in H2 than in H1."""
    in_first_half = ordered_before(sales.scope.midyear)
    order_value_h1 = F.when(in_first_half, F.col("order_value"))
    order_value_h2 = F.when(~in_first_half, F.col("order_value"))
    totals = (
        sales.order_values("customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum(order_value_h1).alias("revenue_h1"),
            F.count(order_value_h1).alias("orders_h1"),
            F.sum(order_value_h2).alias("revenue_h2"),
            F.count(order_value_h2).alias("orders_h2"),
        )
    )
    # Cross-multiplying decimals is exact, so rounding cannot make equal averages look like growth.
    has_aov_growth = (
        totals.revenue_h2 * totals.orders_h1 > totals.revenue_h1 * totals.orders_h2
    )
    return totals.where(has_aov_growth).select(
        "customer_id",
        safe_divide(totals.revenue_h1, totals.orders_h1).alias("avg_order_value_h1"),
        safe_divide(totals.revenue_h2, totals.orders_h2).alias("avg_order_value_h2"),
    )


def find_last_month_growth_customers(sales: Sales) -> DataFrame:
    """Return customers whose last active month has higher revenue than their previous one.

    The two months need not be consecutive. Each window partition has at most twelve rows.
    """
    latest_first = Window.partitionBy("customer_id").orderBy(F.desc("month"))
    return (
        sales.priced_orders.groupBy("customer_id", month_number().alias("month"))
        .agg(F.sum("order_value").alias("revenue"))
        .select(
            "*",
            F.lag("month").over(latest_first).alias("later_month"),
            F.lead("revenue").over(latest_first).alias("prev_month_revenue"),
        )
        .where(
            F.col("later_month").isNull()
            & (F.col("revenue") > F.col("prev_month_revenue"))
        )
        .select(
            "customer_id",
            month_label("month").alias("last_active_month"),
            F.col("revenue").alias("last_active_month_revenue"),
            "prev_month_revenue",
        )
    )


def dominant_category_customers(
    sales: Sales, products: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Return multi-category customers whose top category exceeds ``min_share`` of their revenue.

    Ties for the top category are all returned. ``pct_of_total`` is a fraction, not a percentage.
    Each window partition has one row per category that the customer bought from.
    """
    items = join_product_catalog(sales.items, products, "price")
    customer_window = Window.partitionBy("customer_id")
    spend = (
        with_category_revenue(sales.orders, items)
        .groupBy("customer_id", "category")
        .agg(F.sum("revenue").alias("revenue"))
        .select(
            "*",
            F.count("*").over(customer_window).alias("breadth"),
            F.max("revenue").over(customer_window).alias("best"),
            F.sum("revenue").over(customer_window).alias("total_revenue"),
        )
    )
    # Multiply by integers only: at this precision, Spark would round a fractional product to cents.
    share = Fraction(str(min_share))
    is_dominant = (
        spend.revenue * share.denominator > spend.total_revenue * share.numerator
    )
    return spend.where(
        (spend.breadth > 1) & (spend.revenue == spend.best) & is_dominant
    ).select(
        "customer_id",
        spend.category.alias("top_category"),
        spend.revenue.alias("top_category_revenue"),
        "total_revenue",
        safe_divide(spend.revenue, spend.total_revenue).alias("pct_of_total"),
    )
