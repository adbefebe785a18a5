"""Tests for skew-handling operators against brute-force results on groups that span partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, groupby, pairwise
from math import ceil
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopledger import Sales
from shopledger.learning.recommendations import recommend_products
from shopledger.operators import components, joins, ranking
from shopledger.operators.product_pairs import products_bought_together
from shopledger.operators.reports import compute_sales_by_state
from shopledger.operators.status_feed import build_status_history
from shopledger.sources.dataset import SCHEMAS
from shopledger.sources.literals import create_literal_df
from tests.small_shop import build_shop
from tests.support import assert_rows, settings, table


@pytest.fixture
def many_slices(spark):
    conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def draw():
    return random.Random(3)


def make_sales(spark, baskets):
    orders = [
        (
            f"o{i}",
            "u1",
            "2017-05-05T00:00:00",
            "delivered",
            [(product, 1) for product in basket],
        )
        for i, basket in enumerate(baskets)
    ]
    shop = build_shop(spark, orders)
    return Sales(shop.orders, shop.order_items)


def test_running_totals(spark, many_slices, draw):
    groups = {
        f"g{n}": draw.choices(range(-5, 9), k=size)
        for n, size in enumerate([1, 300, 2, 40])
    }
    expected = [
        (name, i, amounts[i], running_total, sum(amounts))
        for name, amounts in groups.items()
        for i, running_total in enumerate(accumulate(amounts))
    ]
    df = create_literal_df(
        spark, "name string, place int, amount int", [row[:3] for row in expected]
    )
    assert_rows(
        ranking.with_running_totals(df, ["amount"], order=["place"], by=["name"]),
        expected,
    )


def test_exact_quantiles(spark, many_slices, draw):
    groups = {
        size: sorted(draw.choices(range(200), k=size))
        for size in [1, 2, 3, 10, 11, 900]
    }
    quantiles = {
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "largest": Fraction(1),
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    actual_df = ranking.compute_exact_quantiles(
        create_literal_df(spark, "g int, v int", rows), "g", "v", quantiles
    )
    expected = [
        (
            size,
            size,
            *(values[ceil(quantile * size) - 1] for quantile in quantiles.values()),
        )
        for size, values in groups.items()
    ]
    assert_rows(actual_df, expected)


def test_status_history_merges_runs_across_partitions(spark, many_slices, draw):
    messages, expected = [], []
    for order_id, num_runs in [("a", 2), ("b", 40), ("c", 1), ("d", 5)]:
        statuses = [
            status
            for status in draw.choices(["created", "shipped", "lost"], k=num_runs)
            for _ in range(draw.choice([1, 1, 2, 90]))
        ]
        events = [
            (datetime(2017, 1, 1) + timedelta(hours=n), s)
            for n, s in enumerate(statuses)
        ]
        messages += [
            (order_id, "c", None, status, ts.isoformat(), None) for ts, status in events
        ]
        starts = [next(run) for _, run in groupby(events, key=lambda event: event[1])]
        for version, ((start, status), (end, _)) in enumerate(
            pairwise([*starts, (None, None)]), 1
        ):
            expected.append((order_id, version, status, start, end, end is None))
    change_rows = [(i, *message) for i, message in enumerate(messages)]
    assert_rows(
        build_status_history(table(spark, "order_changes", change_rows)), expected
    )


@pytest.mark.parametrize(
    ("num_large", "min_orders"), [(0, 2), (1, 2), (3, 2), (12, 2), (12, 3)]
)
def test_product_pairs_with_skewed_basket_sizes(spark, draw, num_large, min_orders):
    product_ids = [f"p{i:02}" for i in range(60)]
    sizes = draw.choices([1, 2, 4], k=80) + draw.choices([9, 20, 35], k=num_large)
    baskets = [sorted(draw.sample(product_ids, size)) for size in sizes]
    support = Counter(product for basket in baskets for product in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in pair_support.items()
        if count >= min_orders
    ]
    assert_rows(
        products_bought_together(make_sales(spark, baskets), min_orders, 4), expected
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    pairs = [(f"a{i}", f"b{i}") for i in range(15_000)]
    large_basket = [product for pair in pairs for product in pair]
    actual_df = products_bought_together(make_sales(spark, [large_basket, *pairs]))
    assert_rows(actual_df.select("product_a", "product_b"), pairs)


def test_many_large_baskets_generate_pairs_only_from_intersections(spark):
    products = spark.range(150_000).select(
        F.col("id").cast("string").alias("product_id"), "id"
    )
    order_ids = F.array(
        F.concat(F.lit("large "), F.col("id") % 50), F.concat(F.lit("alone "), "id")
    )
    items = products.withColumn("order_id", F.explode(order_ids))
    orders = (
        items.select("order_id")
        .distinct()
        .withColumns(
            {
                "order_date": F.lit("2017-05-05").cast("timestamp_ntz"),
                "order_status": F.lit("delivered"),
            }
        )
    )
    assert_rows(products_bought_together(Sales(orders, items)), [])


@pytest.fixture
def crowd(spark):
    """Return a factory for 20,000-row shop tables with unique IDs and optional column overrides."""
    id_cols = dict.fromkeys(
        ["order_id", "customer_id", "product_id"], F.col("id").cast("string")
    )
    string_defaults = {
        "order_status": "delivered",
        "customer_state": "SP",
        "category": "gifts",
    }
    typed_cols = {
        "order_date": F.lit("2017-05-05").cast("timestamp_ntz"),
        "price": F.lit(2).cast("decimal(18,2)"),
    }
    df = spark.range(20_000).withColumns(
        id_cols
        | typed_cols
        | {name: F.lit(value) for name, value in string_defaults.items()}
    )
    return lambda name, **overrides: df.withColumns(overrides).to(
        StructType.fromDDL(SCHEMAS[name])
    )


def test_sales_by_state_handles_skewed_join_key_on_both_sides(crowd):
    hot_key = F.lit("one")
    sales = Sales(crowd("shop_orders", customer_id=hot_key), crowd("shop_order_items"))
    actual_df = compute_sales_by_state(
        sales, crowd("shop_customers", customer_id=hot_key)
    )
    assert_rows(actual_df, [("SP", 800_000_000, 400_000_000, 2)])


def test_recommendations_handle_order_id_with_many_customers_and_products(
    crowd, tmp_path
):
    order_id = F.when(F.col("id") == 0, "apart").otherwise("shared")
    sales = Sales(
        crowd("shop_orders", order_id=order_id),
        crowd("shop_order_items", order_id=order_id),
    )
    actual_df = recommend_products(
        sales, crowd("shop_products"), str(tmp_path), count=2
    )
    expected = [
        ("0", 1, "1"),
        ("0", 2, "10"),
        *((str(n), 1, "0") for n in range(1, 20_000)),
    ]
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converge_quickly_on_long_chain(
    spark, draw, monkeypatch, shuffled
):
    chain = draw.sample(range(500), 500) if shuffled else list(range(500))
    star = [(2_000, leaf) for leaf in range(1_000, 1_050)]
    edges = create_literal_df(
        spark, "a int, b int", [*pairwise(chain), *star, (7_000, 7_000)]
    )
    large_star_spy = Mock(wraps=components._large_star)
    monkeypatch.setattr(components, "_large_star", large_star_spy)
    expected = [(node, 0) for node in chain] + [
        (n, 1_000) for n in [*range(1_000, 1_050), 2_000]
    ]
    assert_rows(components.find_connected_components(edges, "a", "b"), expected)
    assert large_star_spy.call_count <= 12


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "KEY_FILTER_WORDS", 16)
    history = spark.range(10_000).select(F.nullif("id", F.lit(0)).alias("key"))
    batch = history.where("key IS NULL OR key < 50")
    candidate_keys = {
        row.key for row in joins.bloom_semi_join(history, batch, "key").collect()
    }
    assert {None, *range(1, 50)} <= candidate_keys
    assert len(candidate_keys) < 1_000
