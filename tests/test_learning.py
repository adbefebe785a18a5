"""Test the models on held-out, messy and empty data, and check for data leakage."""

import itertools
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import log

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopledger import Dataset, Sales
from shopledger.learning.cancellation import predict_cancellations
from shopledger.learning.categories import predict_categories
from shopledger.learning.forecast import forecast_daily_orders, forecast_series
from shopledger.learning.lapse import predict_churn
from shopledger.learning.recommendations import PRIOR_PRODUCTS, recommend_products
from shopledger.learning.segments import segment_customers
from shopledger.operators.sales import filter_purchases
from shopledger.queries import predictions
from tests.small_shop import build_shop
from tests.support import assert_rows, connect_duckdb, collect_rows, table

BEFORE_2018 = "order_date < TIMESTAMP_NTZ '2018-01-01 00:00:00'"
LAPSES_SQL = """
    SELECT customer_id,
           count(DISTINCT order_id) FILTER (year(order_date) = 2017),
           max(year(order_date)) = 2017
    FROM shop_orders
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL
      AND order_date >= '2017-07-01' AND order_date < '2018-07-01'
    GROUP BY customer_id
    HAVING min(year(order_date)) = 2017
"""
FAILURES_SQL = """
    SELECT order_id, bool_or(order_status <> 'delivered')
    FROM shop_orders SEMI JOIN shop_order_items USING (order_id)
    WHERE order_status IN ('delivered', 'canceled', 'unavailable') AND order_date IS NOT NULL
    GROUP BY order_id
    HAVING min(order_date) >= '2018-01-01'
"""
DAILY_ORDERS_SQL = """
    SELECT state, order_date::DATE, count(*)
    FROM shop_orders
    JOIN (SELECT customer_id, min(customer_state) AS state FROM shop_customers GROUP BY ALL)
        USING (customer_id)
    WHERE order_status = 'delivered' AND state IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
"""
PURCHASED_PRODUCTS_SQL = """
    SELECT DISTINCT year(order_date), customer_id, product_id
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND product_id IS NOT NULL
"""
CATEGORIES_SQL = "SELECT product_id, min(category) FROM shop_products GROUP BY ALL"


def query_ground_truth(statement, data_dir):
    return connect_duckdb(data_dir).sql(statement).fetchall()


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg)


def get_purchased_products(year, data_dir):
    purchased = defaultdict(set)
    for order_year, customer, product in query_ground_truth(
        PURCHASED_PRODUCTS_SQL, data_dir
    ):
        if order_year == year:
            purchased[customer].add(product)
    return purchased


@pytest.mark.parametrize(
    "query",
    [
        predictions.customer_segments,
        predictions.lapse_prediction,
        predictions.daily_orders_forecast,
        predictions.missing_category_prediction,
        predictions.cancellation_risk,
        predictions.product_recommendations,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])


def test_segments_are_compact_and_centroids_are_saved(
    spark, large_sample_dir, tmp_path
):
    rows = segment_customers(
        Dataset(spark, large_sample_dir).sales(), str(tmp_path)
    ).collect()
    raw = np.array(
        [(row.recency_days, log(row.num_orders), log(row.revenue)) for row in rows]
    )
    points = (raw - raw.mean(0)) / raw.std(0)
    segments = np.array([row.segment for row in rows])
    means = np.array([points[segments == segment].mean(0) for segment in range(5)])
    distances = ((points[:, None] - means) ** 2).sum(2)

    assert (distances.argmin(1) == segments).mean() >= 0.95
    assert ((points - means[segments]) ** 2).sum() <= 0.35 * (points**2).sum()
    centroids = sorted(collect_rows(spark.read.parquet(str(tmp_path / "centres"))))
    assert np.array(centroids)[:, 1:] == pytest.approx(means, abs=0.05)
    scaling = spark.read.parquet(str(tmp_path / "scaling")).collect()
    assert [row.stddev for row in scaling] == pytest.approx(raw.std(0))


def test_identical_customers_share_a_segment(spark, tmp_path):
    orders = [
        (f"o{n}", f"u{n}", "2017-12-31T08:00:00", "delivered", [("p", 3)])
        for n in range(7)
    ]
    shop = build_shop(spark, orders)
    result = segment_customers(Sales(shop.orders, shop.order_items), str(tmp_path))
    assert_rows(result, [(f"u{n}", 1, 1, 3, 0) for n in range(7)])


@pytest.mark.parametrize("prices", [[3], [3, 9], [3, 3, 9, 27]])
def test_fewer_points_than_segments(spark, tmp_path, prices):
    orders = [
        (f"o{n}", f"u{n}", "2017-12-31T08:00:00", "delivered", [("p", price)])
        for n, price in enumerate(prices)
    ]
    shop = build_shop(spark, orders)
    result = segment_customers(
        Sales(shop.orders, shop.order_items), str(tmp_path)
    ).collect()
    assert len(result) == len(prices)
    assert len({(row.revenue, row.segment) for row in result}) == len(set(prices))


def test_churn_model_meets_auc_and_calibration_thresholds(
    spark, large_sample_dir, tmp_path
):
    orders = Dataset(spark, large_sample_dir)["shop_orders"]
    result = sorted(collect_rows(predict_churn(orders, str(tmp_path))))
    ground_truth = sorted(query_ground_truth(LAPSES_SQL, large_sample_dir))
    scores = [row[2] for row in result]
    labels = [row[2] for row in ground_truth]

    assert [row[:2] for row in result] == [row[:2] for row in ground_truth]
    assert roc_auc(scores, labels) >= 0.65
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.1)
    report = spark.read.parquet(str(tmp_path / "quality")).first()
    assert report.auc == pytest.approx(roc_auc(scores, labels), abs=1e-12)


def test_churn_model_ignores_future_orders(spark, messy_dir, tmp_path):
    orders = Dataset(spark, messy_dir)["shop_orders"]
    result = predict_churn(orders, str(tmp_path / "all"))
    assert_rows(
        result.drop("lapse_probability"),
        [row[:2] for row in query_ground_truth(LAPSES_SQL, messy_dir)],
    )
    assert_rows(
        predict_churn(orders.where(BEFORE_2018), str(tmp_path / "past")),
        collect_rows(result),
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, large_sample_dir, tmp_path
):
    result = predict_cancellations(
        Dataset(spark, large_sample_dir).shop(), str(tmp_path)
    )
    _, labels, risks = zip(*collect_rows(result))
    assert_rows(result.drop("risk"), query_ground_truth(FAILURES_SQL, large_sample_dir))
    assert roc_auc(risks, labels) >= 0.62
    assert np.mean(risks) == pytest.approx(np.mean(labels), abs=0.02)


def test_cancellation_risk_ignores_status_of_scored_orders(spark, messy_dir, tmp_path):
    shop = Dataset(spark, messy_dir).shop()
    result = predict_cancellations(shop, str(tmp_path / "real"))
    assert_rows(result.drop("risk"), query_ground_truth(FAILURES_SQL, messy_dir))

    is_scored = F.col("order_id").isin([row.order_id for row in result.collect()])
    status = F.col("order_status")
    new_status = F.when(is_scored & (status == "delivered"), "canceled").otherwise(
        status
    )
    relabeled_shop = shop._replace(
        orders=shop.orders.withColumn("order_status", new_status)
    )
    relabeled_result = predict_cancellations(relabeled_shop, str(tmp_path / "changed"))
    assert_rows(relabeled_result.drop("failed"), collect_rows(result.drop("failed")))


def test_cancellation_risk_uses_all_item_categories(spark, tmp_path):
    orders = [
        (
            f"{year}-{i}-{second_product}",
            "u1",
            f"{year}-05-05T00:00:00",
            status,
            [("p1", 5), (second_product, 5)],
        )
        for year, count in [(2017, 50), (2018, 1)]
        for i in range(count)
        for second_product, status in [("p2", "delivered"), ("p3", "canceled")]
    ]
    result = predict_cancellations(build_shop(spark, orders), str(tmp_path))
    risks = dict(collect_rows(result.select("failed", "risk")))
    assert risks[True] > 0.7 > 0.3 > risks[False]


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir, tmp_path):
    data = Dataset(spark, large_sample_dir)
    purchases = filter_purchases(data["shop_orders"])
    forecast = collect_rows(
        forecast_daily_orders(purchases, data["shop_customers"], str(tmp_path))
    )
    actuals = Counter(
        {
            row[:2]: row[2]
            for row in query_ground_truth(DAILY_ORDERS_SQL, large_sample_dir)
        }
    )

    def baseline(state, day):
        return actuals[state, date(2017, 12, 25) + timedelta(day.weekday())]

    error = sum(abs(orders - actuals[state, day]) for state, day, orders in forecast)
    assert error < sum(
        abs(baseline(state, day) - actuals[state, day]) for state, day, _ in forecast
    )
    report = spark.read.parquet(str(tmp_path / "quality")).first()
    assert report.absolute_error == pytest.approx(error)


def test_forecast_covers_all_states_and_ignores_future_orders(
    spark, messy_dir, tmp_path
):
    data = Dataset(spark, messy_dir)
    purchases = filter_purchases(data["shop_orders"])
    customers = data["shop_customers"]
    forecast = collect_rows(forecast_daily_orders(purchases, customers, str(tmp_path)))
    states = {
        state
        for state, day, _ in query_ground_truth(DAILY_ORDERS_SQL, messy_dir)
        if day.year < 2018
    }
    days = [date(2018, 1, day) for day in range(1, 29)]
    assert sorted(row[:2] for row in forecast) == [
        (s, day) for s in sorted(states) for day in days
    ]
    assert all(0 <= orders < np.inf for *_, orders in forecast)
    assert_rows(
        forecast_daily_orders(purchases.where(BEFORE_2018), customers, str(tmp_path)),
        forecast,
    )


def test_forecast_repeats_annual_peak_without_distorting_trend():
    weekly = 700.0 + 14 * np.arange(104)
    weekly[[47, 99]] *= 2
    daily = np.outer(weekly, [0.2, 0.2, 0.15, 0.15, 0.1, 0.1, 0.1]).ravel()
    assert forecast_series(daily[:364], 364) == pytest.approx(daily[364:], rel=0.001)


def test_forecast_reflects_peak_from_two_years_earlier():
    flat = np.full(728, 100.0)
    peaked = flat + 100 * (np.arange(728) < 7)
    assert forecast_series(flat, 14) == pytest.approx(np.full(14, 100))
    assert (forecast_series(peaked, 14) > 101).tolist() == 7 * [True] + 7 * [False]


def test_predicts_rare_categories_at_high_cardinality(spark, tmp_path):
    sizes = list(
        enumerate(
            itertools.product(["1", "10", "100", "1000", "10000", "100000"], repeat=4)
        )
    )
    rows = [
        (20 * n + copy, f"p{n}-{copy}", f"category {n}", *measures)
        for n, measures in sizes
        for copy in range(15 if n < 1_000 else 10)
    ]
    result = predict_categories(table(spark, "raw_products", rows), str(tmp_path))
    assert result.where("known_category = predicted_category").count() == len(rows)


def test_predicts_categories_from_product_measurements(spark, sample_dir, tmp_path):
    raw = Dataset(spark, sample_dir)["raw_products"]
    result = predict_categories(raw, str(tmp_path)).collect()
    hits = [
        row.known_category == row.predicted_category
        for row in result
        if row.known_category
    ]
    assert len({row.line_no for row in result}) == len(result) == raw.count()
    assert all(row.predicted_category for row in result)
    assert np.mean(hits) >= 0.5
    assert_rows(
        spark.read.parquet(str(tmp_path / "quality")), [(len(hits), np.mean(hits))]
    )


@pytest.mark.parametrize("num_products", [1, 2, 30])
def test_scored_product_is_excluded_from_training_data(spark, tmp_path, num_products):
    rows = [
        (3 * n + copy, f"p{n}", f"category {n}", *4 * [str(2**n)])
        for n in range(num_products)
        for copy in range(3)
    ]
    for row in predict_categories(
        table(spark, "raw_products", rows), str(tmp_path)
    ).collect():
        assert row.predicted_category != row.known_category
        assert (row.predicted_category is None) == (num_products == 1)


def test_two_products_in_single_fold_are_predicted_from_each_other(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shopledger.learning.categories.FOLDS", 1)
    rows = [
        (1, "a", "tea", "1", "?", "0", None),
        (2, None, " toys", "1e999", "-1", "2", "2"),
    ]
    result = predict_categories(table(spark, "raw_products", rows), str(tmp_path))
    assert_rows(result, [(1, "a", "tea", "toys"), (2, None, "toys", "tea")])


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir, tmp_path):
    data = Dataset(spark, large_sample_dir)
    result = collect_rows(
        recommend_products(data.sales(), data["shop_products"], str(tmp_path))
    )
    history = get_purchased_products(2017, large_sample_dir)
    holdout = get_purchased_products(2018, large_sample_dir)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def baseline(purchased):
        return [
            product
            for product in popular[: 10 + len(purchased)]
            if product not in purchased
        ][:10]

    hits = sum(product in holdout[customer] for customer, _, product in result)
    baseline_hits = sum(
        len(holdout[customer].intersection(baseline(purchased)))
        for customer, purchased in history.items()
    )
    assert hits >= 1.05 * baseline_hits
    report = spark.read.parquet(str(tmp_path / "quality"))
    assert_rows(report, [(hits, baseline_hits)])


@pytest.mark.parametrize("few_products", [3, 50])
def test_recommendations_match_brute_force_scoring(
    spark, messy_dir, tmp_path, monkeypatch, few_products
):
    monkeypatch.setattr(
        "shopledger.learning.recommendations.FEW_PRODUCTS", few_products
    )
    data = Dataset(spark, messy_dir)
    recommended = defaultdict(list)
    result = recommend_products(data.sales(), data["shop_products"], str(tmp_path))
    for customer, rank, product in sorted(collect_rows(result)):
        recommended[customer].append(product)
        assert rank == len(set(recommended[customer]))

    history = get_purchased_products(2017, messy_dir)
    get_category = dict(query_ground_truth(CATEGORIES_SQL, messy_dir)).get
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_counts = Counter(map(get_category, buyer_counts.elements()))
    assert recommended.keys() <= history.keys()
    for customer, purchased in history.items():
        affinity = Counter(
            name for name in map(get_category, purchased) if name is not None
        )
        scores = {
            product: count
            * affinity[get_category(product)]
            / category_counts[get_category(product)]
            + count * PRIOR_PRODUCTS / buyer_counts.total()
            for product, count in buyer_counts.items()
            if product not in purchased
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [scores[product] for product in recommended[customer]] == pytest.approx(
            top_scores
        )
