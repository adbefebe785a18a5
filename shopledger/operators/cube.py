"""OLAP cube of revenue, order counts and customer counts across the report dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import sum_or_zero
from shopledger.functions.periods import order_day
from shopledger.model import Shop
from shopledger.operators.dimensions import with_category, with_state
from shopledger.operators.joins import union_all
from shopledger.operators.sales import with_category_revenue
from shopledger.sources.scratch import materialize

# Each dimension's bit in the ``rolled_up`` bitmask, set when a row aggregates over that dimension.
DIMENSIONS = {"order_year": 8, "order_status": 4, "customer_state": 2, "category": 1}
MEASURES = ("revenue", "num_orders", "num_customers")


def kpi_cube(shop: Shop) -> DataFrame:
    """Aggregate sales of all years and statuses for every grouping set of ``DIMENSIONS``.

    Distinct counts are exact. ``DataFrame.cube`` would shuffle each sale 48 times to compute them,
    so sales are pre-aggregated and only the aggregated rows are expanded into grouping sets.
    """
    orders = with_state(shop.orders, shop.customers).withColumn(
        "order_year", F.year(order_day())
    )
    facts = materialize(
        with_category_revenue(
            orders, with_category(shop.order_items, shop.products)
        ).select("order_id", "customer_id", "revenue", *DIMENSIONS)
    )
    partial_aggs = [
        _expand_grouping_sets(
            facts.groupBy(*DIMENSIONS).agg(F.sum("revenue").alias("revenue"))
        ),
        _compute_partial_distinct_counts(facts, "order_id", "num_orders"),
        _compute_partial_distinct_counts(facts, "customer_id", "num_customers"),
    ]
    return (
        union_all(partial_aggs)
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(*[sum_or_zero(measure).alias(measure) for measure in MEASURES])
    )


def _compute_partial_distinct_counts(
    facts: DataFrame, id_column: str, measure: str
) -> DataFrame:
    """Return partial counts in ``measure`` that sum to the distinct ID count of each cube cell.

    IDs that share the same set of finest-grain cells also share the same rollups, so they are
    counted together. Each set is bounded by the cube size, regardless of how many sales an ID has.
    """
    cell_set_counts = (
        facts.where(F.isnotnull(id_column))
        .groupBy(id_column)
        .agg(F.sort_array(F.collect_set(F.struct(*DIMENSIONS))).alias("cells"))
        .groupBy("cells")
        .agg(
            F.sha2(F.to_json("cells"), 256).alias("cell_set"),
            F.count("*").alias(measure),
        )
        .select("cell_set", measure, F.inline("cells"))
    )
    return _expand_grouping_sets(cell_set_counts).distinct().drop("cell_set")


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    grouping_ids = F.sequence(F.lit(0), F.lit(sum(DIMENSIONS.values())))
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in DIMENSIONS.items()
    }
    return df.withColumn("rolled_up", F.explode(grouping_ids)).withColumns(
        masked_dimensions
    )
