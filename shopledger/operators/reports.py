"""Report tables for the dashboard and the workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import mean_amount, safe_divide, sum_or_zero
from shopledger.operators import kpis
from shopledger.operators.dimensions import with_category, with_state
from shopledger.operators.joins import union_all
from shopledger.operators.sales import Sales, with_category_revenue


def kpi_summary(sales: Sales) -> DataFrame:
    """Compute revenue, order count, customer count and average order value as a single row.

    Orders without items are included, so ``aov`` can be lower than the monthly averages.
    """
    return sales.valued_orders.agg(
        F.sum("order_value").alias("revenue"),
        F.count("order_id").alias("num_orders"),
        F.count_distinct("customer_id").alias("num_customers"),
    ).withColumn("aov", safe_divide(F.col("revenue"), F.col("num_orders")))


def monthly_kpis(sales: Sales) -> DataFrame:
    """Compute revenue, order count and average order value for each month with in-scope orders."""
    orders = sales.valued_orders.groupBy("order_id", "order_date").agg(
        F.sum("order_value").alias("order_value"),
        F.count("order_id").alias("order_rows"),
    )
    return kpis.aggregate_by_month(
        orders,
        F.sum("order_value").alias("monthly_revenue"),
        F.sum("order_rows").alias("num_orders"),
        mean_amount("order_value").alias("avg_order_value"),
    ).orderBy("order_month")


def compute_labeled_category_revenue(
    sales: Sales, products: DataFrame, by_category: DataFrame | None = None
) -> DataFrame:
    """Return category revenue with a chart label that replaces underscores with spaces.

    Pass a precomputed ``kpis.category_revenue`` result as ``by_category`` to reuse it.
    """
    if by_category is None:
        by_category = kpis.category_revenue(sales, products)
    return by_category.select(
        "category",
        F.translate("category", "_", " ").alias("category_label"),
        "category_revenue",
    )


def build_order_level_report(sales: Sales, customers: DataFrame) -> DataFrame:
    """Return each order that has items, with its value, once per matching customer row."""
    return (
        sales.order_values("customer_id")
        .join(customers, "customer_id")
        .select(
            "order_id", "customer_id", "customer_state", "order_date", "order_value"
        )
    )


def state_summary(order_level: DataFrame) -> DataFrame:
    """Aggregate ``build_order_level_report`` output to revenue, order count and AOV per state."""
    return (
        order_level.groupBy("customer_state")
        .agg(
            F.sum("order_value").alias("revenue"),
            F.count("*").alias("num_orders"),
            mean_amount("order_value").alias("aov"),
        )
        .orderBy(F.desc("revenue"), "customer_state")
    )


def compute_sales_by_state(sales: Sales, customers: DataFrame) -> DataFrame:
    """Return the same result as ``state_summary``, pre-aggregated to avoid join fan-out."""
    customer_totals = (
        sales.order_values("customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum("order_value").alias("revenue"),
            F.count("*").alias("orders"),
            F.count("order_value").alias("priced"),
        )
    )
    customer_row_counts = customers.groupBy("customer_id", "customer_state").count()
    revenue, num_orders, num_priced_orders = (
        F.sum(F.col(name) * F.col("count")) for name in ("revenue", "orders", "priced")
    )
    return (
        customer_totals.join(customer_row_counts, "customer_id")
        .groupBy("customer_state")
        .agg(
            revenue.alias("revenue"),
            num_orders.alias("num_orders"),
            safe_divide(revenue, num_priced_orders).alias("aov"),
        )
        .orderBy(F.desc("revenue"), "customer_state")
    )


def top_categories_by_state(
    sales: Sales, customers: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each state's top categories by revenue, with their share of the state's total.

    Sales of unknown customers or products are kept under a null state or category. Each window
    partition holds one row per category.
    """
    state_window = Window.partitionBy("customer_state")
    rank = F.row_number().over(state_window.orderBy(F.desc("revenue"), "category"))
    return (
        with_category_revenue(
            with_state(sales.orders, customers), with_category(sales.items, products)
        )
        .groupBy("customer_state", "category")
        .agg(sum_or_zero("revenue").alias("revenue"))
        .select(
            "customer_state",
            rank.alias("category_rank"),
            "category",
            "revenue",
            safe_divide(F.col("revenue"), F.sum("revenue").over(state_window)).alias(
                "state_share"
            ),
        )
        .where(F.col("category_rank") <= top_n)
    )


def sales_highlights(
    sales: Sales, customers: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top months, categories and states, with their share of each report's revenue."""
    sales = sales.shared()
    by_state = compute_sales_by_state(sales, customers)
    reports = {
        "month": kpis.compute_monthly_revenue(sales),
        "category": kpis.category_revenue(sales, products),
        "state": by_state.select("customer_state", "revenue"),
    }
    dimension_window = Window.partitionBy("dimension")
    return (
        union_all(
            report.toDF("label", "revenue").withColumn("dimension", F.lit(name))
            for name, report in reports.items()
        )
        .select(
            "dimension",
            F.row_number()
            .over(dimension_window.orderBy(F.desc("revenue"), "label"))
            .alias("place"),
            "label",
            "revenue",
            safe_divide(
                F.col("revenue"), F.sum("revenue").over(dimension_window)
            ).alias("share"),
        )
        .where(F.col("place") <= top_n)
    )
