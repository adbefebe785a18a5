"""Approximate aggregates from sketches and samples whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.periods import month_label, month_number
from shopledger.functions.raw_text import raw_field, strip
from shopledger.operators.checks import aggregate_per_column
from shopledger.operators.dimensions import with_state
from shopledger.operators.sales import Sales
from shopledger.sources.scratch import materialize

# 2 ** 14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
ORDER_VALUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# Up to this many rows per group, Spark applies a rank filter in each task before the shuffle.
MAX_SAMPLE_PER_STATE = 1_000


def build_customer_sketches(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customers per ``order_month`` and ``customer_state``."""
    return (
        with_state(purchases, customers)
        .groupBy(month_number().alias("order_month"), "customer_state")
        .agg(
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION).alias(
                "sketch"
            )
        )
        .withColumn("order_month", month_label("order_month"))
    )


def estimate_customer_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and state, with subtotals and a grand total.

    ``sketches`` is the output of ``build_customer_sketches``. Filter it first to get totals for
    any subset of months and states.
    """
    level = F.get(
        F.lit(["month_state", "month", "state", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("order_month", "customer_state")
        .agg(
            level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("num_customers"),
        )
        .select("level", "order_month", "customer_state", "num_customers")
    )


def estimate_order_value_quantiles(sales: Sales) -> DataFrame:
    """Estimate order value quantiles per month and for ``all``. Each is an observed value."""
    probabilities = list(ORDER_VALUE_QUANTILES.values())
    order_value = F.col("order_value").cast("double")
    return (
        sales.order_values()
        .where(order_value.isNotNull())
        .withColumn("month", month_number())
        .rollup("month")
        .agg(
            F.count("*").alias("num_orders"),
            F.percentile_approx(order_value, probabilities, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select(
            F.when(F.isnull("month"), "all")
            .otherwise(month_label("month"))
            .alias("order_month"),
            "num_orders",
            *[
                F.col("values")[i].alias(name)
                for i, name in enumerate(ORDER_VALUE_QUANTILES)
            ],
        )
    )


def find_best_sellers(order_items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products on at least ``min_share`` of the item rows without counting every product.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan
    counts only the candidates, which removes false positives and gives exact counts.
    """
    items = order_items.select("product_id").where(F.isnotnull("product_id"))
    candidates = items.freqItems(["product_id"], min_share).first()[0]
    candidate_id = F.when(F.col("product_id").isin(candidates), F.col("product_id"))
    share = Fraction(min_share).limit_denominator()
    is_frequent = (
        F.col("num_items") * share.denominator >= F.col("total_items") * share.numerator
    )
    return (
        items.groupBy(candidate_id.alias("product_id"))
        .agg(F.count("*").alias("num_items"))
        .withColumn("total_items", F.sum("num_items").over(Window.partitionBy()))
        .where(F.isnotnull("product_id") & is_frequent)
    )


def profile_raw_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile raw text columns: missing, padded and approximate distinct counts, and max length.

    Each table is scanned once, and each task emits only counters and one sketch per column.
    """
    text_tables = {name: table.drop("line_no") for name, table in tables.items()}
    parsed_tables = {
        name: table.select(
            *[raw_field(column).alias(column) for column in table.columns]
        )
        for name, table in text_tables.items()
    }
    return aggregate_per_column(parsed_tables, _text_profile_aggregates)


def sample_orders_by_state(
    sales: Sales, customers: DataFrame, per_state: int = 200, seed: int = 0
) -> DataFrame:
    """Sample distinct orders uniformly within each state, adding a sampling ``weight``.

    The orders with the lowest hashes are selected, so the sample depends only on the data and the
    seed. Each task shuffles at most ``per_state`` rows per state, never the whole state.
    """
    if not 0 < per_state <= MAX_SAMPLE_PER_STATE:
        raise ValueError(f"per_state must be from 1 to {MAX_SAMPLE_PER_STATE}.")
    key_columns = ["order_id", "customer_id", "order_date"]
    orders = sales.orders.select(*key_columns).dropna().distinct()
    population = materialize(with_state(orders, customers))
    sample_window = Window.partitionBy("customer_state").orderBy(
        F.xxhash64(F.lit(seed), *key_columns), *key_columns
    )
    sample = population.withColumn("draw", F.row_number().over(sample_window)).where(
        F.col("draw") <= per_state
    )
    state_counts = population.groupBy(F.col("customer_state").alias("state")).count()
    weight = F.col("count") / F.least("count", F.lit(per_state))
    return sample.join(
        state_counts, F.col("customer_state").eqNullSafe(F.col("state"))
    ).select(*key_columns, "customer_state", weight.alias("weight"))


def _text_profile_aggregates(text: Column) -> list[Column]:
    return [
        F.count("*").alias("num_rows"),
        F.count_if(text.isNull()).alias("num_missing"),
        F.count_if(strip(text) != text).alias("num_padded"),
        F.max(F.length(text)).alias("max_length"),
        F.hll_sketch_estimate(F.hll_sketch_agg(text, SKETCH_PRECISION)).alias(
            "num_distinct"
        ),
    ]
