"""Streaming jobs that maintain tables from the order status change feed.

There is no watermark, so late messages are never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopledger.model import FINAL_STATUSES, SHOP_TABLES
from shopledger.operators.status_feed import is_valid_message, get_latest_messages
from shopledger.sources.scratch import cached
from shopledger.sources.stored_table import VersionedTable
from shopledger.streaming.job import StreamJob
from shopledger.streaming.running_sums import (
    add_to_totals,
    get_sums_before_and_after,
    with_running_sums,
)


class CurrentOrders(StreamJob):
    """Upserts the latest status message for each order into the orders table.

    Spark's state store holds the latest messages, and a batch writes only the affected orders.
    Messages missing an order id, status or timestamp are quarantined in ``<folder>/ignored``.
    """

    @cached_property
    def orders(self) -> VersionedTable:
        schema = f"{SHOP_TABLES['orders'].schema}, changed_at timestamp_ntz"
        return self._table("orders", schema, key="order_id")

    def sinks(
        self, messages: DataFrame, initial_orders: DataFrame
    ) -> dict[str, DataStreamWriter]:
        """Build sinks for the ``messages`` stream, loading ``initial_orders`` on the first run."""
        if not self.orders.exists():
            self.orders.replace(initial_orders)
        latest_messages = get_latest_messages(
            messages, "customer_id", "order_date", "order_status", "changed_at"
        )
        invalid_messages = messages.where(~is_valid_message())
        return {
            "orders": latest_messages.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: self.orders.upsert(batch_df)
            ),
            "ignored": invalid_messages.writeStream.format("parquet").option(
                "path", f"{self.folder}/ignored"
            ),
        }

    def read(self) -> DataFrame:
        return self.orders.read()


@dataclass
class DailyStatusCounts(StreamJob):
    """Counts on-time changes, late changes and duplicate messages per day and status.

    A change is on time if any of its messages arrived within ``allowed_delay``. The state holds
    message counts per change, so a heavily duplicated message does not cause task skew.
    """

    allowed_delay: timedelta = timedelta(hours=72)
    _CHANGE = ("order_id", "order_status", "changed_at")

    @cached_property
    def counts(self) -> VersionedTable:
        return self._table(
            "daily_counts",
            "change_day date, order_status string, "
            "num_on_time bigint, num_late bigint, num_repeats bigint",
        )

    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = F.col("received_at") <= F.col("changed_at") + F.lit(
            self.allowed_delay
        )
        events = messages.where(is_valid_message()).select(
            *self._CHANGE,
            F.lit(1).alias("messages"),
            _flag(is_on_time).alias("in_time"),
        )
        updates = with_running_sums(events, self._CHANGE)
        return {
            "daily_counts": updates.writeStream.outputMode("update").foreachBatch(
                self._add
            )
        }

    def read(self) -> DataFrame:
        return self.counts.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        def compute_counts(sums: Column) -> dict[str, Column]:
            seen = _flag(sums.messages > 0)
            on_time = _flag(sums.in_time > 0)
            return {
                "num_on_time": on_time,
                "num_late": seen - on_time,
                "num_repeats": sums.messages - seen,
            }

        # A late change may be reclassified as on time, so deltas can be negative.
        before = compute_counts(F.col("before"))
        after = compute_counts(F.col("after"))
        deltas = get_sums_before_and_after(batch_df, self._CHANGE).select(
            F.col("changed_at").cast("date").alias("change_day"),
            "order_status",
            *[(after[name] - before[name]).alias(name) for name in after],
        )
        add_to_totals(self.counts, deltas, ["change_day", "order_status"], batch_id)


@dataclass
class OverdueOrders(StreamJob):
    """Tracks orders that closed, or are still open, more than ``time_limit`` after they opened.

    The current time is the feed's maximum event time, so an order can become overdue without a new
    message. ``watched`` holds open orders, orders that closed late, and the last order to change.
    """

    time_limit: timedelta = timedelta(days=30)
    _SCHEMA = "order_id string, opened_at timestamp_ntz, closed_at timestamp_ntz"

    @cached_property
    def watched(self) -> VersionedTable:
        return self._table("watched", f"{self._SCHEMA}, changed_at timestamp_ntz")

    @cached_property
    def overdue(self) -> VersionedTable:
        return self._table("overdue", self._SCHEMA)

    def sinks(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        close_time = F.when(
            F.col("order_status").isin(*FINAL_STATUSES), F.col("changed_at")
        )
        lifecycles = (
            messages.where(F.isnotnull("order_id") & F.isnotnull("changed_at"))
            .groupBy("order_id")
            .agg(
                F.min("changed_at").alias("opened_at"),
                F.min(close_time).alias("closed_at"),
                F.max("changed_at").alias("changed_at"),
            )
        )
        return {
            "overdue": lifecycles.writeStream.outputMode("update").foreachBatch(
                self._update
            )
        }

    def read(self) -> DataFrame:
        return self.overdue.read()

    def _update(self, changed_orders: DataFrame, _: int) -> None:
        deadline = F.col("opened_at") + F.lit(self.time_limit)
        with cached(changed_orders):
            unchanged_orders = self.watched.read().join(
                changed_orders, "order_id", "left_anti"
            )
            orders = unchanged_orders.unionByName(changed_orders)
            # Collect as a string to avoid conversion through Python's local time zone.
            max_event_time_str = orders.agg(F.max("changed_at").cast("string")).first()[
                0
            ]
            max_event_time = F.lit(max_event_time_str).cast("timestamp_ntz")
            is_open_or_late = F.isnull("closed_at") | (F.col("closed_at") > deadline)
            self.watched.replace(
                orders.where(is_open_or_late | (F.col("changed_at") == max_event_time))
            )
        self.overdue.replace(
            self.watched.read().where(
                F.coalesce("closed_at", max_event_time) > deadline
            )
        )


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
