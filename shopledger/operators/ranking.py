"""Exact ranks, running totals and quantiles over groups of any size.

A window function sorts each group in a single task. Here rows are instead range-partitioned into
buckets of similar size, so a large group spans many buckets. Each bucket is summed independently,
and only totals of groups that cross a bucket boundary are exchanged: at most two rows per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.sources.scratch import materialize

RANGE_BUCKET_COLUMN = "_slice"


def with_range_bucket(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``RANGE_BUCKET_COLUMN``, a bucket id that is non-decreasing along ``order``.

    Range boundaries are sampled, so the result is materialized to give all readers the same ones.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(
            RANGE_BUCKET_COLUMN, F.spark_partition_id()
        )
    )


def repartition_by_bucket(bucketed: DataFrame) -> DataFrame:
    """Repartition the output of ``with_range_bucket`` by bucket id for a window function.

    Hash partitioning would assign several buckets to some tasks.
    """
    return bucketed.repartitionById(
        max(len(bucketed.inputFiles()), 1), RANGE_BUCKET_COLUMN
    )


def with_running_totals(
    df: DataFrame,
    amounts: Sequence[str],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<amount>`` (including the current row) and ``total_<amount>`` per group.

    ``order`` must have no ties within a group. Amount and group columns must not be null.
    """
    bucketed = with_range_bucket(df, *by, *order)

    group_window = Window.partitionBy(*by)
    offset_columns = {"_slices": F.count("*").over(group_window)}
    for name in amounts:
        offset_columns[f"_earlier_{name}"] = F.sum(name).over(
            group_window.orderBy(RANGE_BUCKET_COLUMN)
        ) - F.col(name)
        offset_columns[f"_elsewhere_{name}"] = F.sum(name).over(group_window) - F.col(
            name
        )
    bucket_offsets = (
        bucketed.groupBy(RANGE_BUCKET_COLUMN, *by)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .withColumns(offset_columns)
        .where(F.col("_slices") > 1)
        .drop(*amounts)
    )

    bucket_window = Window.partitionBy(RANGE_BUCKET_COLUMN, *by).orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in amounts:
        totals[f"running_{name}"] = F.sum(name).over(running_window) + F.zeroifnull(
            f"_earlier_{name}"
        )
        totals[f"total_{name}"] = F.sum(name).over(full_window) + F.zeroifnull(
            f"_elsewhere_{name}"
        )
    return (
        repartition_by_bucket(bucketed)
        .join(F.broadcast(bucket_offsets), [RANGE_BUCKET_COLUMN, *by], "left")
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def histogram_quantile(
    value_column: str, running_rows: str, total_rows: str, probability: Fraction
) -> Column:
    """Aggregate a histogram to the smallest value with cumulative frequency >= ``probability``."""
    meets_threshold = (
        F.col(running_rows) * probability.denominator
        >= F.col(total_rows) * probability.numerator
    )
    return F.min(F.when(meets_threshold, F.col(value_column)))


def compute_exact_quantiles(
    df: DataFrame, by: str, value_column: str, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Compute ``num_rows`` and the exact discrete quantile for each named probability per group."""
    histogram = df.groupBy(by, value_column).agg(F.count("*").alias("rows"))
    quantiles = [
        histogram_quantile(
            value_column, "running_rows", "total_rows", probability
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        with_running_totals(histogram, ["rows"], order=[value_column], by=[by])
        .groupBy(by)
        .agg(F.sum("rows").alias("num_rows"), *quantiles)
    )
