"""Frequent itemset mining over the categories that each customer buys from."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import safe_divide, sum_or_zero
from shopledger.operators.dimensions import with_category
from shopledger.operators.joins import union_all
from shopledger.operators.sales import Sales, with_category_revenue
from shopledger.sources.scratch import ScratchSpace, materialize


def frequent_category_sets(
    sales: Sales,
    products: DataFrame,
    min_support: float = 0.001,
    min_customers: int = 5,
) -> DataFrame:
    """Return the category sets of any size that meet ``min_support`` and ``min_customers``.

    Each iteration extends only the frequent itemsets, by one category. Counts are pre-aggregated
    across all partitions, whereas FP-growth would build a category's entire tree in one task.
    """
    baskets = materialize(_distinct_baskets(sales, products))
    num_baskets = baskets.agg(sum_or_zero("customers")).first()[0]
    threshold = max(min_customers, math.ceil(Fraction(str(min_support)) * num_baskets))

    frequent_sets = []
    occurrences = baskets.withColumn("members", F.array().cast("array<string>"))
    with ScratchSpace() as scratch:
        while True:
            candidates = _extend_itemsets(occurrences)
            counts = candidates.groupBy("members").agg(
                F.sum("customers").alias("num_customers")
            )
            frequent_sets.append(
                materialize(counts.where(F.col("num_customers") >= threshold))
            )
            if frequent_sets[-1].isEmpty():
                break
            extendable = candidates.where(F.size("remaining") > 0)
            occurrences = scratch.keep_only(
                extendable.join(frequent_sets[-1], "members", "left_semi")
            )

    return union_all(frequent_sets).select(
        F.array_join("members", "|").alias("categories"),
        F.size("members").alias("set_size"),
        "num_customers",
        safe_divide(F.col("num_customers"), F.lit(num_baskets)).alias("support"),
    )


def _distinct_baskets(sales: Sales, products: DataFrame) -> DataFrame:
    """Return each distinct, sorted set of purchased categories with its ``customers`` count."""
    items = with_category(sales.items, products).where(F.isnotnull("category"))
    return (
        with_category_revenue(sales.orders.where(F.isnotnull("customer_id")), items)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("category")).alias("remaining"))
        .groupBy("remaining")
        .agg(F.count("*").alias("customers"))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset with each later category in its basket, so none is generated twice."""
    return occurrences.select(
        "*", F.posexplode("remaining").alias("position", "category")
    ).select(
        F.array_append("members", F.col("category")).alias("members"),
        F.slice("remaining", F.col("position") + 2, F.size("remaining")).alias(
            "remaining"
        ),
        "customers",
    )
