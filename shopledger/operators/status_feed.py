"""Operators for the order status feed, whose messages may be late, out of order or duplicated."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.ranking import (
    RANGE_BUCKET_COLUMN,
    with_range_bucket,
    repartition_by_bucket,
    histogram_quantile,
)


def is_valid_message() -> Column:
    """Return a predicate for messages with a non-null order ID, status and change timestamp."""
    return (
        F.isnotnull("order_id")
        & F.isnotnull("order_status")
        & F.isnotnull("changed_at")
    )


def message_sort_key() -> Column:
    """Return a key that sorts messages by ``changed_at``, breaking ties by ``message_id``."""
    return F.struct("changed_at", "message_id")


def get_latest_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each order's latest valid message. Supports streaming input."""
    return (
        messages.where(is_valid_message())
        .groupBy("order_id")
        .agg(F.max_by(F.struct(*columns), message_sort_key()).alias("winner"))
        .select("order_id", "winner.*")
    )


def build_status_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per consecutive run of an order's status.

    ``valid_to`` is exclusive, and null for the current status. Runs are detected within range
    buckets and then merged across bucket boundaries, so a heavily skewed order is not sorted by a
    single task.
    """
    status_updates = (
        messages.where(is_valid_message())
        .groupBy("order_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by("order_status", "message_id").alias("order_status"))
    )
    bucket_window = Window.partitionBy(RANGE_BUCKET_COLUMN, "order_id").orderBy(
        "valid_from"
    )
    runs = (
        repartition_by_bucket(
            with_range_bucket(status_updates, "order_id", "valid_from")
        )
        .withColumn("status_before", F.lag("order_status").over(bucket_window))
        .where(~F.col("order_status").eqNullSafe(F.col("status_before")))
        .withColumn("run", F.row_number().over(bucket_window))
        .withColumn("valid_to", F.lead("valid_from").over(bucket_window))
    )
    continued = F.zeroifnull("continued")
    valid_to = F.coalesce("valid_to", "next_start")
    return (
        runs.join(
            F.broadcast(_get_bucket_boundaries(runs)),
            [RANGE_BUCKET_COLUMN, "order_id"],
            "left",
        )
        .where(F.col("run") > continued)
        .select(
            "order_id",
            (F.zeroifnull("earlier_runs") + F.col("run") - continued)
            .cast("int")
            .alias("version"),
            "order_status",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Compute the count and duration of each transition in a ``build_status_history`` result.

    Durations are truncated to whole hours. Exact quantiles are computed from a histogram with one
    row per duration, so its size is bounded by the time span of the data.
    """
    next_versions = history.select(
        "order_id",
        (history.version - 1).alias("version"),
        history.order_status.alias("to_status"),
    )
    transition_columns = ["from_status", "to_status"]
    hours = F.expr("(valid_to - valid_from) div INTERVAL 1 HOUR")
    transition_window = Window.partitionBy(*transition_columns)
    return (
        history.withColumnRenamed("order_status", "from_status")
        .join(next_versions, ["order_id", "version"])
        .groupBy(*transition_columns, hours.alias("hours"))
        .agg(F.count("*").alias("changes"))
        .withColumn(
            "no_slower", F.sum("changes").over(transition_window.orderBy("hours"))
        )
        .withColumn("in_step", F.sum("changes").over(transition_window))
        .groupBy(*transition_columns)
        .agg(
            F.sum("changes").alias("num_changes"),
            histogram_quantile("hours", "no_slower", "in_step", Fraction(1, 2)).alias(
                "median_hours"
            ),
            histogram_quantile("hours", "no_slower", "in_step", Fraction(9, 10)).alias(
                "p90_hours"
            ),
        )
    )


def _get_bucket_boundaries(runs: DataFrame) -> DataFrame:
    """Return boundary metadata for orders that span multiple buckets (at most two rows per bucket).

    ``continued`` is 1 if the bucket's first run continues the last run of the previous bucket.
    """
    bucket_stats = runs.groupBy(RANGE_BUCKET_COLUMN, "order_id").agg(
        F.count("*").alias("runs"),
        F.min_by("order_status", "run").alias("first_status"),
        F.max_by("order_status", "run").alias("last_status"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    window = Window.partitionBy("order_id").orderBy(RANGE_BUCKET_COLUMN)
    earlier_buckets = window.rowsBetween(Window.unboundedPreceding, -1)
    later_buckets = window.orderBy(F.desc(RANGE_BUCKET_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (
        F.lag("last_status").over(window).eqNullSafe(F.col("first_status"))
    )
    continued = F.col("continued")
    new_run_start = F.when(continued == 1, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return (
        bucket_stats.withColumn(
            "slices", F.count("*").over(Window.partitionBy("order_id"))
        )
        .where(F.col("slices") > 1)
        .withColumn("continued", is_continuation.cast("int"))
        .select(
            RANGE_BUCKET_COLUMN,
            "order_id",
            "continued",
            F.sum(F.col("runs") - continued)
            .over(earlier_buckets)
            .alias("earlier_runs"),
            F.min(new_run_start).over(later_buckets).alias("next_start"),
        )
    )
