"""Running sums per key in Spark's state store, and their per-batch deltas.

A streaming aggregation pre-aggregates hot keys before the shuffle and looks up only the keys in
the batch, so the cost of a batch is independent of history size. It emits only the updated sums,
so the batch's input rows are unioned in and subtracted to recover the previous sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import sum_or_zero
from shopledger.sources.stored_table import VersionedTable


def with_running_sums(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union a stream with the running sums of its non-key columns.

    Run it in update mode and pass each batch to ``get_sums_before_and_after``.
    """
    totals = _sum_by_keys(events, keys).withColumn("is_total", F.lit(True))
    return totals.unionByName(events.withColumn("is_total", F.lit(False)))


def get_sums_before_and_after(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key in the batch with structs of its sums ``before`` and ``after`` the batch."""
    before, after = [], []
    for name in batch_df.drop(*keys, "is_total").columns:
        total = F.when(F.col("is_total"), F.col(name))
        before.append(sum_or_zero(total.otherwise(-F.col(name))).alias(name))
        after.append(sum_or_zero(total).alias(name))
    return batch_df.groupBy(*keys).agg(
        F.struct(*before).alias("before"), F.struct(*after).alias("after")
    )


def add_to_totals(
    totals: VersionedTable, deltas: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Idempotently add ``deltas`` to a small table that commits exactly one version per batch."""
    if totals.version() > batch_id:
        # Spark is replaying the batch, and commits its state only if the rows are evaluated.
        deltas.write.format("noop").mode("overwrite").save()
    else:
        totals.replace(_sum_by_keys(totals.read().unionByName(deltas), keys))


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.drop(*keys).columns]
    )
