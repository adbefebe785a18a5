"""The definition of a sale, shared by all revenue metrics.

A sale is an order row joined to an item row on ``order_id``, so duplicate rows count every time.
One side is always aggregated before the join. For a key that is heavily duplicated in both tables,
the cost is then the sum of its row counts rather than their product.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import sum_or_zero
from shopledger.functions.periods import order_day
from shopledger.model import DEFAULT_SCOPE, DELIVERED, Scope
from shopledger.operators.joins import lookup_join, semi_join
from shopledger.sources.scratch import materialize


def compute_item_totals(order_items: DataFrame) -> DataFrame:
    """Compute ``order_value`` (null if all prices are null) and ``num_items`` per ``order_id``."""
    return order_items.groupBy("order_id").agg(
        F.sum("price").alias("order_value"), F.count("*").alias("num_items")
    )


def with_order_value(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Add ``order_value`` and ``num_items`` to each order row; both are null if it has no items."""
    return lookup_join(orders, compute_item_totals(order_items), "order_id", how="left")


def with_category_revenue(orders: DataFrame, categorized_items: DataFrame) -> DataFrame:
    """Return one row per order row and item ``category``, with that category's ``revenue``."""
    totals = categorized_items.groupBy("order_id", "category").agg(
        F.sum("price").alias("revenue")
    )
    return lookup_join(orders, totals, "order_id")


def get_sold_items(
    orders: DataFrame, order_items: DataFrame, *periods: Column
) -> DataFrame:
    """Return the given orders' items, with ``revenue`` as price times matching order row count.

    ``periods`` are low-cardinality order expressions, such as the month, to include in the result.
    """
    order_counts = orders.groupBy("order_id", *periods).agg(
        F.count("*").alias("order_rows")
    )
    return lookup_join(order_items, order_counts, "order_id").withColumn(
        "revenue", F.col("price") * F.col("order_rows")
    )


def join_product_catalog(
    df: DataFrame, products: DataFrame, amount_column: str
) -> DataFrame:
    """Add ``category``, multiply the amount by the catalog row count and drop unknown products."""
    catalog = products.groupBy("product_id", "category").agg(
        F.count("*").alias("product_rows")
    )
    return (
        lookup_join(df, catalog, "product_id")
        .withColumn(amount_column, F.col(amount_column) * F.col("product_rows"))
        .drop("product_rows")
    )


def filter_purchases(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return orders from any year with the given status and a non-null customer and date."""
    return orders.where(
        (F.col("order_status") == status)
        & F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
    )


class Sales:
    """Sales within a scope, exposed at the grains that the reports need."""

    def __init__(
        self, orders: DataFrame, order_items: DataFrame, scope: Scope = DEFAULT_SCOPE
    ):
        self.scope = scope
        self.all_orders = orders
        self.all_items = order_items
        self._is_shared = False
        self._sharing = threading.Lock()

    @cached_property
    def orders(self) -> DataFrame:
        """In-scope order rows, with or without items."""
        return self.all_orders.where(self.scope.in_year() & self.scope.has_status())

    @cached_property
    def items(self) -> DataFrame:
        """Item rows semi-joined to in-scope orders. Join products to these, not ``all_items``."""
        return semi_join(self.all_items, self.orders, "order_id")

    @cached_property
    def _valued_year(self) -> DataFrame:
        return with_order_value(
            self.all_orders.where(self.scope.in_year()), self.all_items
        )

    @property
    def valued_orders(self) -> DataFrame:
        """All in-scope order rows with ``order_value``, which is null for orders without items."""
        return self._valued_year.where(self.scope.has_status())

    @property
    def priced_orders_of_any_status(self) -> DataFrame:
        """Order rows in the scope's year that have items, with ``order_value``."""
        return self._valued_year.where(F.col("num_items").isNotNull())

    @property
    def priced_orders(self) -> DataFrame:
        """In-scope order rows that have items, with ``order_value``."""
        return self.priced_orders_of_any_status.where(self.scope.has_status())

    def shared(self) -> Sales:
        """Materialize the join of orders and items so that multiple reports can reuse it.

        The result contains each of the year's order rows exactly once, so ``orders`` also reads
        from it and no longer scans other years.
        """
        with self._sharing:
            if not self._is_shared:
                self._valued_year = materialize(self._valued_year)
                self.orders = self.valued_orders.select(*self.all_orders.columns)
                self._is_shared = True
        return self

    def order_values(self, *group_columns: str) -> DataFrame:
        """Sum ``order_value`` by ``order_id``, ``order_date`` and any extra ``group_columns``."""
        return self.priced_orders.groupBy("order_id", "order_date", *group_columns).agg(
            F.sum("order_value").alias("order_value")
        )

    def product_revenue(self) -> DataFrame:
        """Return ``revenue`` per non-null ``product_id``."""
        return (
            get_sold_items(
                self.orders, self.all_items.where(F.col("product_id").isNotNull())
            )
            .groupBy("product_id")
            .agg(F.sum("revenue").alias("revenue"))
        )

    def customer_profiles(self) -> DataFrame:
        """Return year-end ``recency_days``, ``num_orders`` and ``revenue`` per non-null customer."""
        return (
            self.priced_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                F.datediff(F.lit(self.scope.end), F.max(order_day())).alias(
                    "recency_days"
                ),
                F.count_distinct("order_id").alias("num_orders"),
                sum_or_zero("order_value").alias("revenue"),
            )
        )
