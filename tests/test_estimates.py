"""Tests that sketches and samples match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shopledger import Dataset, Sales
from shopledger.functions.raw_text import NULL_MARKERS
from shopledger.operators import estimates
from shopledger.queries import customers, exports, sales
from tests.support import assert_rows, connect_duckdb, collect_rows

PURCHASES_SQL = """
    SELECT order_id, customer_id, order_date,
           (SELECT min(customer_state) FROM shop_customers c WHERE c.customer_id = o.customer_id)
    FROM shop_orders o
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
"""
ORDER_VALUES_SQL = """
    SELECT strftime(order_date, '%Y-%m'), sum(price)::DOUBLE AS amount
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE order_status = 'delivered' AND year(order_date) = 2017 AND price IS NOT NULL
    GROUP BY order_id, order_date
    ORDER BY amount
"""


@pytest.fixture(params=["large_sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_approx_customer_counts(spark, data_dir):
    groups = defaultdict(set)
    for _, customer_id, order_date, state in (
        connect_duckdb(data_dir).sql(PURCHASES_SQL).fetchall()
    ):
        groups["month_state", f"{order_date:%Y-%m}", state].add(customer_id)
        groups["month", f"{order_date:%Y-%m}", None].add(customer_id)
        groups["state", None, state].add(customer_id)
        groups["all", None, None].add(customer_id)
    actual = collect_rows(customers.approx_customer_counts(spark, data_dir))
    assert len(actual) == len(groups)
    assert {row[:3]: row[3] for row in actual} == {
        key: approx_count(len(groups[key])) for key in groups
    }


def test_approx_order_value_quantiles(spark, data_dir):
    amounts_by_month = defaultdict(list)
    for month, amount in connect_duckdb(data_dir).sql(ORDER_VALUES_SQL).fetchall():
        amounts_by_month[month].append(amount)
        amounts_by_month["all"].append(amount)
    actual = sales.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row.order_month for row in actual) == sorted(amounts_by_month)
    for row in actual:
        amounts = amounts_by_month[row.order_month]
        assert row.num_orders == len(amounts)
        for name, quantile in estimates.ORDER_VALUE_QUANTILES.items():
            assert row[name] in amounts
            assert bisect_right(amounts, row[name]) >= (quantile - 0.005) * len(amounts)
            assert bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts)


def test_approx_raw_profile(spark, data_dir):
    actual = collect_rows(exports.approx_raw_profile(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) == 22
    for table_name, column, *metrics in actual:
        values = pq.read_table(f"{data_dir}/{table_name}.parquet")[column].to_pylist()
        non_nulls = [
            value for value in values if value is not None and value not in NULL_MARKERS
        ]
        assert metrics == [
            len(values),
            len(values) - len(non_nulls),
            sum(value != value.strip() for value in non_nulls),
            max(map(len, non_nulls), default=None),
            approx_count(len(set(non_nulls))),
        ]


def test_stratified_sample_represents_every_state(spark, data_dir):
    strata = defaultdict(set)
    samples_by_state = defaultdict(list)
    for order in connect_duckdb(data_dir).sql(PURCHASES_SQL).fetchall():
        if order[0] is not None and order[2].year == 2017:
            strata[order[3]].add(order)
    for row in sales.sample_orders_by_state(spark, data_dir).collect():
        samples_by_state[row.customer_state].append(row)

    assert samples_by_state.keys() == strata.keys()
    for state, stratum in strata.items():
        sample = samples_by_state[state]
        assert (
            len(sample)
            == len({row[:4] for row in sample} & stratum)
            == min(len(stratum), 200)
        )
        assert {row.weight for row in sample} == {len(stratum) / len(sample)}
        stratum_dates = sorted(order[2] for order in stratum)
        for rank, order_date in enumerate(sorted(row.order_date for row in sample)):
            quantile = rank / len(sample)
            assert (
                bisect_left(stratum_dates, order_date) / len(stratum) - 0.2 <= quantile
            )
            assert (
                quantile <= bisect_right(stratum_dates, order_date) / len(stratum) + 0.2
            )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)

    def sample_orders(orders, seed):
        scoped_sales = Sales(orders, dataset["shop_order_items"])
        return estimates.sample_orders_by_state(
            scoped_sales, dataset["shop_customers"], 5, seed
        )

    baseline = collect_rows(sample_orders(dataset["shop_orders"], seed=1))
    assert_rows(sample_orders(dataset["shop_orders"].repartition(5), seed=1), baseline)
    assert set(collect_rows(sample_orders(dataset["shop_orders"], seed=2))) != set(
        baseline
    )


def test_finds_best_sellers_at_threshold_among_many_rare_products(spark):
    # "a" accounts for exactly 0.5% of the 40,000 rows; "b" is one row below the threshold.
    product_expr = "if(id % 200 = 0, 'a', if(id % 200 = 1 AND id > 1, 'b', 'p' || id))"
    items = spark.range(0, 40_000, numPartitions=13).selectExpr(
        f"{product_expr} AS product_id"
    )
    assert_rows(estimates.find_best_sellers(items), [("a", 200, 40_000)])
