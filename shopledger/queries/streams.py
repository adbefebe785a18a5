"""Queries that run each streaming job to completion on archived data replayed in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.dataset import Dataset
from shopledger.sources.replay import RestoredInbox, replay_table
from shopledger.sources.scratch import create_scratch_folder
from shopledger.streaming.ingest import CleanOrders, ItemFileIngestJob
from shopledger.streaming.sales import CustomerActivity, MonthlyRevenue
from shopledger.streaming.status import CurrentOrders, DailyStatusCounts, OverdueOrders


def stream_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded records and rejections by reason for each order item file in the inbox."""
    lines = Dataset(spark, data_dir)["inbox_lines"]
    inbox = RestoredInbox(lines.where(F.col("file_name").startswith("order_items/")))
    part_stats = ItemFileIngestJob(spark, create_scratch_folder(spark)).run(
        inbox.stream()
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in part_stats.columns if name != "file_name"
    ]
    return cast_decimals_to_double(
        inbox.with_archived_names(part_stats).groupBy("file_name").agg(*sum_exprs)
    )


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate raw orders as they arrive."""
    dataset = Dataset(spark, data_dir)
    job = CleanOrders(spark, create_scratch_folder(spark))
    return job.run(replay_table(dataset, "raw_orders"), dataset["raw_customers"])


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first, second and latest purchase, with a repeat buyer flag."""
    orders = replay_table(Dataset(spark, data_dir), "shop_orders")
    return CustomerActivity(spark, create_scratch_folder(spark)).run(orders)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delivered revenue for 2017 from separate order and order item streams."""
    dataset = Dataset(spark, data_dir)
    orders = replay_table(dataset, "shop_orders")
    order_items = replay_table(dataset, "shop_order_items")
    return cast_decimals_to_double(
        MonthlyRevenue(spark, create_scratch_folder(spark)).run(orders, order_items)
    )


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the status change feed to the loaded orders; late events never overwrite newer ones."""
    dataset = Dataset(spark, data_dir)
    job = CurrentOrders(spark, create_scratch_folder(spark))
    return job.run(replay_table(dataset, "order_changes"), dataset["shop_orders"])


def stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of on-time, late and duplicate status change events."""
    events = replay_table(Dataset(spark, data_dir), "order_changes")
    return DailyStatusCounts(spark, create_scratch_folder(spark)).run(events)


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders open for more than 30 days, including those that receive no further events."""
    events = replay_table(Dataset(spark, data_dir), "order_changes")
    return OverdueOrders(spark, create_scratch_folder(spark)).run(events)
