"""Reconcile the value of the loaded items with reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import sum_or_zero
from shopledger.functions.periods import month_label, month_number
from shopledger.operators.joins import lookup_join
from shopledger.operators.sales import Sales, compute_item_totals


def build_revenue_bridge(sales: Sales) -> DataFrame:
    """Split item counts and value into five buckets by why they do or do not count as revenue.

    The first four buckets sum to the item table totals. Reported revenue is ``counted`` plus
    ``counted_again``, the amount added by duplicate order rows.
    """
    scope = sales.scope
    orders = sales.all_orders.groupBy("order_id").agg(
        F.count_if(scope.in_year()).alias("in_year"),
        F.count_if(scope.in_year() & scope.has_status()).alias("in_scope"),
    )
    in_year = F.col("in_year")
    in_scope = F.col("in_scope")
    bucket_weights = {
        "no_order": in_year.isNull().cast("int"),
        "other_year": (in_year == 0).cast("int"),
        "not_delivered": ((in_year > 0) & (in_scope == 0)).cast("int"),
        "counted": (in_scope > 0).cast("int"),
        "counted_again": F.when(in_scope > 1, in_scope - 1),
    }
    buckets = [
        F.struct(
            F.lit(bucket).alias("bucket"),
            sum_or_zero(F.col("num_items") * weight).alias("num_items"),
            sum_or_zero(F.col("order_value") * weight).alias("item_value"),
        )
        for bucket, weight in bucket_weights.items()
    ]
    return (
        compute_item_totals(sales.all_items)
        .join(orders, "order_id", "left")
        .agg(F.array(*buckets).alias("buckets"))
        .select(F.inline("buckets"))
    )


def kpi_reconciliation(
    sales: Sales, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the monthly revenue that the category and state reports drop or double-count.

    The reports drop sales of unknown products or customers and double-count those of duplicate ids.
    State report weights are computed per order and joined to items, so each table is read once.
    """
    match_count = F.col("listings")
    revenue = F.col("revenue")
    weights = {
        "lost_revenue": match_count.isNull().cast("int"),
        "repeated_revenue": match_count - 1,
        "report_revenue": match_count,
    }
    amounts = ["revenue", *weights]
    state_weights = [F.sum(weight).alias(name) for name, weight in weights.items()]
    orders = (
        lookup_join(
            sales.orders,
            _count_rows_per_key(customers, "customer_id"),
            "customer_id",
            how="left",
        )
        .groupBy("order_id", month_number().alias("month"))
        .agg(F.struct(F.count("*").alias("revenue"), *state_weights).alias("times"))
    )
    reports = {
        "category": {name: revenue * weight for name, weight in weights.items()},
        "state": {name: F.col(name) for name in weights},
    }
    report_structs = [
        F.struct(
            F.lit(report).alias("report"),
            month_label("month").alias("order_month"),
            sum_or_zero(revenue).alias("revenue"),
            *[sum_or_zero(amount).alias(name) for name, amount in measures.items()],
        )
        for report, measures in reports.items()
    ]
    return (
        lookup_join(sales.all_items, orders, "order_id")
        .groupBy("product_id", "month")
        .agg(
            *[
                F.sum(F.col("price") * F.col("times")[name]).alias(name)
                for name in amounts
            ]
        )
        .join(_count_rows_per_key(products, "product_id"), "product_id", "left")
        .groupBy("month")
        .agg(F.array(*report_structs).alias("rows"))
        .select(F.inline("rows"))
        .withColumn("consistent", F.col("report_revenue") == revenue)
    )


def _count_rows_per_key(dimension: DataFrame, key: str) -> DataFrame:
    return dimension.groupBy(key).agg(F.count("*").alias("listings"))
