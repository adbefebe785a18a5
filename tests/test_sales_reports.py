"""Test KPIs, customer analyses and reports against hand-calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger import Sales, Scope
from shopledger.functions.amounts import percentage
from shopledger.operators import (
    customers,
    kpis,
    reconciliation,
    reports,
    retention,
    trends,
)
from shopledger.operators.sales import filter_purchases
from tests.small_shop import build_shop
from tests.support import assert_rows

MONTHS = ["2017-01", "2017-03", "2017-06", "2017-07", "2017-12"]


@pytest.fixture(scope="module")
def shop(spark):
    return build_shop(spark)


@pytest.fixture
def sales(shop):
    return Sales(shop.orders, shop.order_items)


def make_sales(spark, orders):
    """Build ``Sales`` with one delivered order per (customer, month, items) tuple."""
    order_rows = [
        (f"o{i}", customer, f"2017-{month:02}-01T00:00:00", "delivered", items)
        for i, (customer, month, items) in enumerate(orders)
    ]
    shop = build_shop(spark, order_rows)
    return Sales(shop.orders, shop.order_items)


def test_year_filter_includes_start_and_excludes_end(sales):
    assert_rows(kpis.total_revenue(sales), [(610,)])
    assert_rows(
        kpis.compute_monthly_revenue(sales),
        zip(MONTHS, [100, 80, 100, 250, 80]),
        ordered=True,
    )


def test_scope_filters_by_year_and_status(shop):
    for scope, revenue in [
        (Scope(2018), 999),
        (Scope(2017, "shipped"), 50),
        (Scope(2016), None),
    ]:
        assert_rows(
            kpis.total_revenue(Sales(shop.orders, shop.order_items, scope)),
            [(revenue,)],
        )


def test_order_without_items_is_counted_but_excluded_from_monthly_aov(sales):
    assert_rows(kpis.count_monthly_orders(sales), zip(MONTHS, [1, 2, 1, 2, 1]))
    assert_rows(kpis.compute_monthly_aov(sales), zip(MONTHS, [100, 80, 100, 125, 80]))
    assert_rows(reports.kpi_summary(sales), [(610, 7, 5, 610 / 7)])


def test_category_revenue_is_labeled_and_sorted_descending(sales, shop):
    expected = [
        ("personal_care", "personal care", 235),
        ("home_goods", "home goods", 190),
        ("gifts", "gifts", 185),
    ]
    assert_rows(
        reports.compute_labeled_category_revenue(sales, shop.products),
        expected,
        ordered=True,
    )


def test_non_delivered_statuses_are_ranked_by_value_not_count(sales):
    expected = [
        ("canceled", 1, 100, Decimal("33.33")),
        ("shipped", 2, 50, Decimal("66.67")),
    ]
    assert_rows(kpis.summarize_non_delivered_by_status(sales), expected, ordered=True)


def test_percentage_rounds_half_up(spark):
    result = spark.range(20_001).select("id", percentage(F.col("id"), F.lit(20_000)))
    assert_rows(
        result, [(count, Decimal((count + 1) // 2) / 100) for count in range(20_001)]
    )


def test_repeat_and_lapsed_counts_include_orders_without_items(sales, shop):
    assert_rows(
        customers.count_customers_by_type(sales),
        [("one-time", 3, 60), ("repeat", 2, 40)],
    )
    assert_rows(
        customers.count_lapsed_customers_by_state(sales, shop.customers),
        [("MG", 1), ("RJ", 1)],
    )


def test_top_customers_breaks_ties_by_lowest_id(sales):
    expected = [("u1", 250), ("u3", 160), ("u2", 100)]
    assert_rows(customers.get_top_customers(sales, count=3), expected, ordered=True)


def test_growth_requires_strict_increase(sales):
    assert_rows(customers.find_aov_growth_customers(sales), [("u1", 100, 150)])
    assert_rows(
        customers.find_last_month_growth_customers(sales), [("u1", "2017-07", 150, 100)]
    )


def test_aov_growth_is_unaffected_by_floating_point_error(spark):
    orders = [("u1", month, [("p1", "0.10")]) for month in (1, 2, 3, 9)]
    assert 0.3 / 3 < 0.1
    assert_rows(customers.find_aov_growth_customers(make_sales(spark, orders)), [])


def test_month_with_only_null_prices_counts_as_active(spark):
    orders = [("u1", 1, [("p1", 1)]), ("u1", 2, [("p1", 5)]), ("u1", 3, [("p1", None)])]
    assert_rows(
        customers.find_last_month_growth_customers(make_sales(spark, orders)), []
    )


def test_dominant_category_requires_majority_share_and_multiple_categories(sales, shop):
    result = customers.dominant_category_customers(sales, shop.products)
    assert_rows(result, [("u1", "personal_care", 150, 250, 0.6)])


def test_category_half_a_cent_above_threshold_is_dominant(spark, shop):
    sales = make_sales(spark, [("u1", 1, [("p1", "28.00"), ("p2", "27.99")])])
    result = customers.dominant_category_customers(sales, shop.products)
    assert_rows(result, [("u1", "home_goods", 28, Decimal("55.99"), 28 / 55.99)])


def test_dominant_category_handles_ties_and_zero_total_from_refunds(spark, shop):
    sales = make_sales(spark, [(None, 1, [("p1", 5), ("p2", 5), ("p3", -10)])])
    expected = [(None, "home_goods", 5, 0, None), (None, "personal_care", 5, 0, None)]
    assert_rows(customers.dominant_category_customers(sales, shop.products), expected)


def test_max_prices_sum_without_precision_loss(spark):
    sales = make_sales(spark, [("u1", 1, 20 * [("p1", "9999999999999999.99")])])
    assert_rows(kpis.total_revenue(sales), [(Decimal("199999999999999999.80"),)])


def test_state_summary_aggregates_order_level_report(sales, shop):
    summary = reports.state_summary(
        reports.build_order_level_report(sales, shop.customers)
    )
    assert_rows(summary, [("SP", 410, 4, 102.5), ("RJ", 200, 2, 100)], ordered=True)


def test_revenue_bridge_reports_double_counting_from_duplicate_orders(shop):
    orders = shop.orders.where("order_id <> 'o05'").union(
        shop.orders.where("order_id = 'o01'")
    )
    sales = Sales(orders, shop.order_items)
    expected = [
        ("no_order", 1, 80),
        ("other_year", 1, 999),
        ("not_delivered", 4, 150),
        ("counted", 9, 530),
        ("counted_again", 2, 100),
    ]
    assert_rows(reconciliation.build_revenue_bridge(sales), expected)
    assert_rows(kpis.total_revenue(sales), [(630,)])


def test_customer_flow_includes_months_without_purchases(spark):
    sales = make_sales(
        spark, [("u1", 1, []), ("u2", 1, []), ("u1", 2, []), ("u2", 5, [])]
    )
    expected = [
        ("2017-01", 2, 2, 0, 0, 0),
        ("2017-02", 1, 0, 1, 0, 1),
        ("2017-03", 0, 0, 0, 0, 1),
        ("2017-04", 0, 0, 0, 0, 0),
        ("2017-05", 1, 0, 0, 1, 0),
    ]
    assert_rows(
        retention.compute_monthly_customer_flow(filter_purchases(sales.all_orders)),
        expected,
    )


def test_abc_class_changes_after_cumulative_share_reaches_threshold(spark):
    sales = make_sales(spark, [("u1", 1, [("p1", 80), ("p2", 15), ("p3", 5)])])
    expected = [("p1", 80, 1, 0.8, "A"), ("p2", 15, 2, 0.95, "B"), ("p3", 5, 3, 1, "C")]
    assert_rows(trends.compute_product_abc_classes(sales), expected)
