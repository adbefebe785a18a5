"""Exact product co-occurrence counts for orders of any size.

Pair generation is quadratic in basket size, so three optimizations limit the work:

* Products below the minimum support cannot be in a reported pair and are pruned before pairing.
* A reported pair must occur in at least two baskets, so a large basket is paired only within its
  overlaps with other baskets, unless that would cost more than pairing the whole basket.
* Each group of products is split into tiles, and no task holds more than two of its tiles at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.operators.joins import lookup_join, semi_join, anti_join
from shopledger.operators.sales import Sales
from shopledger.sources.scratch import ScratchSpace, materialize

TILE_SIZE = 256


def products_bought_together(
    sales: Sales, min_orders: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` baskets, with their lift.

    A basket is the set of products for one in-scope order id. ``lift`` is the ratio of a pair's
    observed count to its expected count if the products were bought independently.
    """
    if min_orders < 2:
        raise ValueError(
            "min_orders must be at least 2: a single basket shows no association."
        )
    items = materialize(
        sales.items.select("order_id", "product_id").dropna().distinct()
    )
    support = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    frequent_items = lookup_join(
        items, support.where(F.col("orders") >= min_orders), "product_id"
    )
    large_baskets = materialize(
        _compute_group_sizes(frequent_items, "order_id").where(
            F.col("size") > tile_size
        )
    )

    if large_baskets.isEmpty():
        pairs = _generate_tiled_pairs(
            frequent_items, large_baskets, ["order_id"], tile_size
        )
    else:
        overlaps = _expand_low_cost_overlaps(frequent_items, large_baskets)
        overlap_keys = ["order_id", "other_order"]
        large_overlaps = _compute_group_sizes(overlaps, *overlap_keys).where(
            F.col("size") > tile_size
        )
        remaining_items = anti_join(frequent_items, overlaps, "order_id")
        pairs = _generate_tiled_pairs(
            remaining_items, large_baskets, ["order_id"], tile_size
        ).union(
            _generate_tiled_pairs(
                overlaps, large_overlaps, overlap_keys, tile_size
            ).distinct()
        )

    num_baskets = items.agg(F.count_distinct("order_id")).scalar()
    expected_orders = F.col("orders_a").cast("double") * F.col("orders_b") / num_baskets
    return (
        pairs.groupBy("product_a", "product_b", "orders_a", "orders_b")
        .agg(F.count("*").alias("num_orders"))
        .where(F.col("num_orders") >= min_orders)
        .select("product_a", "product_b", "num_orders", "orders_a", "orders_b")
        .withColumn("lift", F.col("num_orders") / expected_orders)
    )


def _compute_group_sizes(items: DataFrame, *group_keys: str) -> DataFrame:
    """Count each group's products (``size``) and their uses in other baskets (``elsewhere``)."""
    return items.groupBy(*group_keys).agg(
        F.count("*").alias("size"), F.sum(F.col("orders") - 1).alias("elsewhere")
    )


def _pair_count(size_column: str) -> Column:
    return F.col(size_column) * (F.col(size_column) - 1) / 2


def _expand_low_cost_overlaps(items: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return one row per large-basket item and ``other_order`` containing the same product.

    Only includes baskets whose overlaps are cheaper to pair than the whole basket.
    """
    candidates = large_baskets.where(F.col("elsewhere") < _pair_count("size"))
    other_items = items.select("product_id", F.col("order_id").alias("other_order"))
    with ScratchSpace() as scratch:
        overlaps = scratch.keep(
            lookup_join(
                other_items, semi_join(items, candidates, "order_id"), "product_id"
            ).where(F.col("other_order") != F.col("order_id"))
        )
        low_cost_baskets = (
            _compute_group_sizes(overlaps, "order_id", "other_order")
            .groupBy("order_id")
            .agg(F.sum(_pair_count("size")).alias("cost"))
            .join(large_baskets, "order_id")
            .where(F.col("cost") < _pair_count("size"))
        )
        return materialize(semi_join(overlaps, low_cost_baskets, "order_id"))


def _generate_tiled_pairs(
    items: DataFrame, large_groups: DataFrame, group_keys: list[str], tile_size: int
) -> DataFrame:
    """Generate each product pair once per group, in the block formed by its products' tiles."""
    tile = F.col("tile")
    partner_tile = F.col("partner")
    product = F.struct("product_id", "orders")
    blocks = (
        lookup_join(items, large_groups, *group_keys, how="left")
        .withColumn("tiles", F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1)))
        .withColumn("tile", F.pmod(F.xxhash64("product_id"), "tiles"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy(
            *group_keys, F.least(tile, partner_tile), F.greatest(tile, partner_tile)
        )
        .agg(
            F.collect_list(F.when(tile <= partner_tile, product)).alias("lower_tile"),
            F.collect_list(F.when(tile > partner_tile, product)).alias("upper_tile"),
            F.every(tile == partner_tile).alias("one_tile"),
        )
    )
    later_in_tile = F.slice("lower_tile", F.col("position") + 2, F.size("lower_tile"))
    partner_products = F.when(F.col("one_tile"), later_in_tile).otherwise(
        F.col("upper_tile")
    )
    return (
        blocks.select("*", F.posexplode("lower_tile").alias("position", "one"))
        .select("order_id", "one", F.explode(partner_products).alias("other"))
        .withColumns({"a": F.least("one", "other"), "b": F.greatest("one", "other")})
        .select(
            "order_id",
            F.col("a.product_id").alias("product_a"),
            F.col("b.product_id").alias("product_b"),
            F.col("a.orders").alias("orders_a"),
            F.col("b.orders").alias("orders_b"),
        )
    )
