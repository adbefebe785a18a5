"""Point-in-time metrics reconstructed from the order status change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import mean_amount, sum_or_zero
from shopledger.functions.periods import month_label, month_number
from shopledger.model import FINAL_STATUSES
from shopledger.operators.joins import lookup_join
from shopledger.operators.sales import Sales, compute_item_totals
from shopledger.operators.status_feed import is_valid_message, message_sort_key


def monthly_kpis_as_of(
    sales: Sales, messages: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute monthly KPIs as of a few dates or timestamps, using data known strictly before each.

    An order's latest message sets the status of all its rows. Orders without a message keep their
    loaded status. The tables are joined once, regardless of the number of cutoffs.
    """
    timestamps = [
        F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        for cutoff in dict.fromkeys(cutoffs)
    ]
    known_at = F.greatest("changed_at", "received_at")
    update = F.struct(message_sort_key(), sales.scope.has_status().alias("counts"))
    latest_flags = F.array(
        *[F.max(F.when(known_at < ts, update)).counts for ts in timestamps]
    )
    status_flags = (
        messages.where(is_valid_message())
        .groupBy("order_id")
        .agg(latest_flags.alias("counts"))
    )
    orders = (
        sales.all_orders.where(sales.scope.in_year())
        .groupBy("order_id", "order_date")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(sales.scope.has_status()).alias("as_loaded"),
        )
    )
    # Consecutive lookups on the same key would share a shuffle and prevent skew join splitting.
    order_lookup = status_flags.join(
        compute_item_totals(sales.all_items), "order_id", "full"
    )
    num_in_scope = F.coalesce(
        F.get("counts", "moment").cast("int") * F.col("rows"), "as_loaded"
    )
    return (
        lookup_join(orders, order_lookup, "order_id", how="left")
        .select("*", F.posexplode(F.array(*timestamps)).alias("moment", "as_of"))
        .withColumns(
            {"counted": num_in_scope, "revenue": F.col("order_value") * num_in_scope}
        )
        .where((F.col("counted") > 0) & (F.col("order_date") < F.col("as_of")))
        .groupBy("as_of", month_number().alias("order_month"))
        .agg(
            F.sum("revenue").alias("monthly_revenue"),
            sum_or_zero(F.when(F.isnotnull("order_id"), F.col("counted"))).alias(
                "num_orders"
            ),
            mean_amount("revenue").alias("avg_order_value"),
        )
        .withColumn("order_month", month_label("order_month"))
    )


def daily_order_backlog(messages: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and value for each day and open status.

    Status entries and exits are summed as daily deltas, which avoids exploding each order to one
    row per day. Each window partition holds at most one row per day.
    """
    updates = messages.where(is_valid_message()).withColumn(
        "day", F.col("changed_at").cast("date")
    )
    status_intervals = (
        updates.groupBy("order_id", "day")
        .agg(F.max_by("order_status", message_sort_key()).alias("order_status"))
        .withColumn(
            "until", F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
        )
        .where(~F.col("order_status").isin(*FINAL_STATUSES))
    )
    transitions = F.stack(F.lit(2), "day", F.lit(1), "until", F.lit(-1)).alias(
        "day", "sign"
    )
    daily_deltas = (
        lookup_join(
            status_intervals, compute_item_totals(order_items), "order_id", how="left"
        )
        .select("order_status", "order_value", transitions)
        .where(F.isnotnull("day"))
        .groupBy("order_status", "day")
        .agg(
            F.sum("sign").alias("orders"),
            sum_or_zero(F.col("sign") * F.col("order_value")).alias("value"),
        )
    )
    running_window = Window.partitionBy("order_status").orderBy("day")
    last_day = F.coalesce(
        F.date_sub("next_move", 1), updates.agg(F.max("day")).scalar()
    )
    return (
        daily_deltas.withColumns(
            {
                "num_orders": F.sum("orders").over(running_window),
                "open_value": F.sum("value").over(running_window),
                "next_move": F.lead("day").over(running_window),
            }
        )
        .where(F.col("num_orders") > 0)
        .withColumn("last_day", last_day)
        .withColumn("backlog_day", F.explode(F.sequence("day", "last_day")))
        .select("backlog_day", "order_status", "num_orders", "open_value")
    )
