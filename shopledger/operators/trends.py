"""Sales trends: revenue growth drivers, rolling KPIs and product ABC classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import safe_divide, sum_or_zero
from shopledger.functions.periods import month_label, month_number, order_day
from shopledger.model import DELIVERED
from shopledger.operators.joins import union_all
from shopledger.operators.ranking import with_running_totals
from shopledger.operators.retention import get_active_periods
from shopledger.operators.sales import Sales, compute_item_totals

REVENUE_WINDOW_DAYS = 7
ACTIVE_CUSTOMER_WINDOW_DAYS = 28


def revenue_growth_drivers(
    orders: DataFrame, order_items: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Decompose month-over-month revenue change into order volume and order value effects.

    The two effects sum to the change from the previous calendar month. ``year_change`` is the
    year-over-year change for the same month. Orders from all years are included.
    """
    order_months = (
        orders.where((F.col("order_status") == status) & F.isnotnull("order_date"))
        .groupBy("order_id", month_number().alias("month"))
        .agg(F.count("*").alias("order_rows"))
    )
    revenue = F.col("revenue")
    num_orders = F.col("num_orders")
    aov = F.col("aov")
    monthly_kpis = (
        order_months.join(compute_item_totals(order_items), "order_id")
        .groupBy("month")
        .agg(
            sum_or_zero(F.col("order_value") * F.col("order_rows")).alias("revenue"),
            F.count("*").alias("num_orders"),
        )
        .withColumn("aov", safe_divide(revenue, num_orders))
    )
    order_count_delta = num_orders - _lag_months(num_orders, 1)
    return monthly_kpis.select(
        month_label("month").alias("order_month"),
        revenue,
        num_orders,
        aov,
        (order_count_delta * _lag_months(aov, 1)).alias("volume_effect"),
        ((aov - _lag_months(aov, 1)) * num_orders).alias("value_effect"),
        (revenue - _lag_months(revenue, 12)).alias("year_change"),
    )


def daily_rolling_kpis(sales: Sales) -> DataFrame:
    """Compute revenue, orders, rolling totals and active customers for every day of the year.

    Active customer counts are exact without a distinct count per day. Each purchase day starts an
    activity interval that ends after 28 days or at the customer's next purchase. A running sum of
    +1/-1 deltas counts the open intervals.
    """
    day = order_day().alias("order_day")
    revenue = sales.priced_orders.select(day, F.col("order_value").alias("revenue"))
    orders = sales.orders.select(day, "order_id")

    interval_end = F.least(F.date_add("period", ACTIVE_CUSTOMER_WINDOW_DAYS), "next")
    deltas = get_active_periods(
        sales.orders.where(F.isnotnull("customer_id")), order_day()
    ).select(
        F.stack(F.lit(2), "period", F.lit(1), interval_end, F.lit(-1)).alias(
            "order_day", "spells"
        )
    )

    scope = sales.scope
    days = sales.orders.sparkSession.range(
        0, (scope.end - scope.start).days, numPartitions=1
    )
    calendar = days.select(
        F.date_add(F.lit(scope.start), days.id.cast("int")).alias("order_day")
    )

    window = Window.partitionBy(F.year("order_day")).orderBy("order_day")
    return (
        union_all([calendar, revenue, orders, deltas])
        .where(F.col("order_day") < scope.end)
        .groupBy("order_day")
        .agg(
            sum_or_zero("revenue").alias("revenue"),
            F.count("order_id").alias("num_orders"),
            sum_or_zero("spells").alias("spells"),
        )
        .select(
            "order_day",
            "revenue",
            "num_orders",
            F.sum("revenue")
            .over(window.rowsBetween(1 - REVENUE_WINDOW_DAYS, 0))
            .alias("revenue_7d"),
            F.sum("revenue").over(window).alias("revenue_ytd"),
            F.sum("spells").over(window).alias("customers_28d"),
        )
    )


def compute_product_abc_classes(
    sales: Sales, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of higher-ranked products.
    """
    products = (
        sales.product_revenue()
        .where(F.col("revenue") > 0)
        .withColumn("products", F.lit(1))
    )
    ranked = with_running_totals(
        products, ["revenue", "products"], [F.desc("revenue"), "product_id"]
    )
    scaled_preceding_revenue = (ranked.running_revenue - ranked.revenue) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < ranked.total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < ranked.total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        ranked.running_products.alias("revenue_rank"),
        safe_divide(ranked.running_revenue, ranked.total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def _lag_months(measure: Column, months: int) -> Column:
    """Lag ``measure`` by the given number of calendar months. Requires one row per ``month``."""
    return F.first(measure).over(Window.orderBy("month").rangeBetween(-months, -months))
