"""Sales metrics updated incrementally as orders and items arrive, in any order.

A stream-stream join or a per-key stateful function would send all rows of a skewed order or
customer to one task. These jobs use streaming aggregations instead, which pre-aggregate each batch
by key before the shuffle. The history stays in Spark's state store and is never scanned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopledger.functions.periods import order_day
from shopledger.operators.customers import classify_customer_type
from shopledger.operators.joins import union_all
from shopledger.operators.sales import filter_purchases
from shopledger.sources.stored_table import VersionedTable
from shopledger.streaming.job import StreamJob
from shopledger.streaming.running_sums import (
    add_to_totals,
    get_sums_before_and_after,
    with_running_sums,
)

_MONTHS = range(1, 13)


class MonthlyRevenue(StreamJob):
    """Computes monthly revenue and item counts from separate order and item streams.

    For each order id, the state holds its row count per month and its item totals. The order's
    contribution to a month is the product of the two, so each batch adds the delta of that product.
    """

    @cached_property
    def months(self) -> VersionedTable:
        return self._table(
            "months",
            "order_month string, monthly_revenue decimal(38,2), num_items bigint",
        )

    def sinks(
        self, orders: DataFrame, order_items: DataFrame
    ) -> dict[str, DataStreamWriter]:
        order_rows = orders.where(
            self.scope.in_year() & self.scope.has_status()
        ).select(
            "order_id",
            *[
                (F.month(order_day()) == m).cast("int").alias(f"rows_{m}")
                for m in _MONTHS
            ],
        )
        item_rows = order_items.select(
            "order_id",
            "price",
            F.isnotnull("price").cast("int").alias("priced"),
            F.lit(1).alias("items"),
        )
        events = union_all([order_rows, item_rows]).where(F.isnotnull("order_id"))
        updates = with_running_sums(events, ["order_id"])
        return {
            "months": updates.writeStream.outputMode("update").foreachBatch(self._add)
        }

    def read(self) -> DataFrame:
        return self.months.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        month_structs = [
            F.struct(
                F.lit(f"{self.scope.year:04d}-{month:02d}").alias("order_month"),
                F.col(f"before.rows_{month}").alias("rows_before"),
                F.col(f"after.rows_{month}").alias("rows_after"),
            )
            for month in _MONTHS
        ]

        def compute_delta(metric: str) -> Column:
            after = F.col("after")[metric] * F.col("rows_after")
            return after - F.col("before")[metric] * F.col("rows_before")

        deltas = (
            get_sums_before_and_after(batch_df, ["order_id"])
            .select("before", "after", F.inline(F.array(*month_structs)))
            .where((F.col("rows_after") > 0) & (F.col("after.items") > 0))
            .select(
                "order_month",
                F.when(F.col("after.priced") > 0, compute_delta("price")).alias(
                    "monthly_revenue"
                ),
                compute_delta("items").alias("num_items"),
            )
        )
        add_to_totals(self.months, deltas, ["order_month"], batch_id)


@dataclass
class CustomerActivity(StreamJob):
    """Tracks each customer's all-time purchase count and first, second and latest purchase times.

    A late duplicate can move an order to an earlier time, so the state must hold individual orders
    and not just aggregates. Orders are hashed by id into up to ``parts`` buckets per customer, and
    a batch rewrites only the summaries of the affected buckets. Keep ``parts`` fixed for a given
    folder, and high enough that buckets stay small for the customer with the most orders.
    """

    parts: int = 4_096

    @cached_property
    def customers(self) -> VersionedTable:
        return self._table(
            "customers",
            "part string, customer_id string, num_orders bigint, "
            "earliest array<timestamp_ntz>, latest timestamp_ntz",
            key="part",
        )

    def sinks(self, orders: DataFrame) -> dict[str, DataStreamWriter]:
        bucket = F.concat_ws(
            " ", F.pmod(F.xxhash64("order_id"), F.lit(self.parts)), "customer_id"
        )
        buckets = (
            filter_purchases(orders, self.scope.status)
            .where(F.isnotnull("order_id"))
            .groupBy("customer_id", bucket.alias("part"))
            .agg(
                F.sort_array(F.collect_set(F.struct("order_id", "order_date"))).alias(
                    "rows"
                )
            )
        )
        return {
            "customers": buckets.writeStream.outputMode("update").foreachBatch(
                self._update
            )
        }

    def read(self) -> DataFrame:
        earliest_times = F.sort_array(F.flatten(F.collect_list("earliest")))
        return (
            self.customers.read()
            .groupBy("customer_id")
            .agg(
                F.sum("num_orders").alias("num_orders"),
                F.get(earliest_times, 0).alias("first_order_at"),
                F.get(earliest_times, 1).alias("second_order_at"),
                F.max("latest").alias("last_order_at"),
            )
            .withColumn("customer_type", classify_customer_type(F.col("num_orders")))
        )

    def _update(self, buckets: DataFrame, _: int) -> None:
        def is_first_row_of_order(row: Column, index: Column) -> Column:
            return ~row.order_id.eqNullSafe(F.get("rows", index - 1).order_id)

        order_times = F.sort_array(F.filter("rows", is_first_row_of_order).order_date)
        self.customers.upsert(
            buckets.withColumn("times", order_times).select(
                "part",
                "customer_id",
                F.size("times").alias("num_orders"),
                F.slice("times", 1, 2).alias("earliest"),
                F.array_max("times").alias("latest"),
            )
        )
