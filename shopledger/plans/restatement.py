"""Incrementally restate stored monthly KPIs from the status feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import sum_or_zero
from shopledger.functions.periods import month_label, month_number
from shopledger.operators.joins import bloom_semi_join, lookup_join, union_all
from shopledger.operators.sales import Sales
from shopledger.operators.status_feed import message_sort_key, get_latest_messages
from shopledger.sources.scratch import materialize
from shopledger.sources.stored_table import VersionedTable

_STATUSES_SCHEMA = (
    "order_id string, order_status string, changed_at timestamp_ntz, message_id bigint, "
    "displaced string"
)
_MEASURES = ("rows", "orders", "revenue")
_MEASURES_SCHEMA = (
    "month int, rows_before bigint, orders_before bigint, revenue_before decimal(38,2), "
    "rows_after bigint, orders_after bigint, revenue_after decimal(38,2)"
)


class RestatedKpis:
    """Monthly orders and revenue, before and after the status changes applied so far.

    Two tables are kept in sync. ``statuses`` holds each order's latest message and previous status;
    ``figures`` is then adjusted for the orders that entered or left the scope. If a run is
    interrupted between the two writes, the next run completes the pending update first.

    Each directory is tied to one scope and one snapshot of the loaded tables. Use a new directory
    after each load.
    """

    def __init__(self, sales: Sales, state_dir: str):
        spark = sales.all_orders.sparkSession
        self.sales = sales
        self.statuses = VersionedTable(
            spark, f"{state_dir}/statuses", _STATUSES_SCHEMA, "order_id"
        )
        self.figures = VersionedTable(spark, f"{state_dir}/figures", _MEASURES_SCHEMA)

    def apply(self, messages: DataFrame) -> None:
        """Apply any batch of feed messages, ignoring stale or already applied ones."""
        self._update_figures()
        self.statuses.upsert(self._newer_statuses(messages))
        self._update_figures()

    def read(self) -> DataFrame:
        """Return one row per month with an in-scope order before or after restatement."""
        return (
            self.figures.read()
            .where((F.col("rows_before") > 0) | (F.col("rows_after") > 0))
            .select(
                month_label("month").alias("order_month"),
                "orders_before",
                "orders_after",
                "revenue_before",
                "revenue_after",
            )
        )

    def _newer_statuses(self, messages: DataFrame) -> DataFrame:
        latest_messages = get_latest_messages(
            messages, "order_status", "changed_at", "message_id"
        )
        applied_statuses = self.statuses.read_matching(messages).select(
            "order_id",
            F.col("order_status").alias("displaced"),
            message_sort_key().alias("applied"),
        )
        return (
            latest_messages.join(applied_statuses, "order_id", "left")
            .where(F.isnull("applied") | (message_sort_key() > F.col("applied")))
            .drop("applied")
        )

    def _update_figures(self) -> None:
        """Sync ``figures``: version 1 is the baseline, and version n + 1 includes n status upserts."""
        if not self.figures.exists():
            baseline = _compute_deltas(
                self.sales.orders, self.sales.all_items, F.lit(1)
            )
            self._store(_assign_deltas_to_stages(baseline, "before", "after"))
        if self.figures.version() == self.statuses.version():
            self._store(
                self.figures.read(),
                _assign_deltas_to_stages(self._latest_shift(), "after"),
            )

    def _latest_shift(self) -> DataFrame:
        scope = self.sales.scope
        status_changes = self.statuses.last_written().select(
            "order_id", "displaced", F.col("order_status").alias("new_status")
        )
        is_in_scope = F.col("new_status").eqNullSafe(scope.status)
        was_in_scope = F.coalesce("displaced", "order_status").eqNullSafe(scope.status)
        candidate_orders = bloom_semi_join(
            self.sales.all_orders.where(scope.in_year()), status_changes, "order_id"
        )
        changed_orders = materialize(
            lookup_join(candidate_orders, status_changes, "order_id").where(
                is_in_scope != was_in_scope
            )
        )
        items = bloom_semi_join(self.sales.all_items, changed_orders, "order_id")
        return _compute_deltas(
            changed_orders, items, F.when(is_in_scope, 1).otherwise(-1)
        )

    def _store(self, *dfs: DataFrame) -> None:
        combined_df = union_all(dfs)
        sums = [
            sum_or_zero(name).alias(name)
            for name in combined_df.columns
            if name != "month"
        ]
        self.figures.replace(combined_df.groupBy("month").agg(*sums))


def _compute_deltas(
    orders: DataFrame, order_items: DataFrame, sign: Column
) -> DataFrame:
    """Return the signed deltas that the orders contribute to their month's ``_MEASURES``."""
    per_order = orders.groupBy("order_id", month_number().alias("month")).agg(
        F.sum(sign).alias("rows")
    )
    counts = per_order.select(
        "month", "rows", F.when(F.isnotnull("order_id"), F.col("rows")).alias("orders")
    )
    revenue = lookup_join(order_items, per_order, "order_id").select(
        "month", (F.col("price") * F.col("rows")).alias("revenue")
    )
    return union_all([counts, revenue])


def _assign_deltas_to_stages(deltas: DataFrame, *stages: str) -> DataFrame:
    measures = [
        F.col(name).alias(f"{name}_{stage}") for stage in stages for name in _MEASURES
    ]
    return deltas.select("month", *measures)
