"""Queries that train models in a scratch directory. To persist them, use ``shopledger.learning``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.learning.cancellation import predict_cancellations
from shopledger.learning.categories import predict_categories
from shopledger.learning.forecast import forecast_daily_orders
from shopledger.learning.lapse import predict_churn
from shopledger.learning.recommendations import recommend_products
from shopledger.learning.segments import segment_customers
from shopledger.operators.sales import filter_purchases
from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.dataset import Dataset
from shopledger.sources.scratch import create_scratch_folder


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster 2017 customers into five segments by recency, frequency and monetary value."""
    return cast_decimals_to_double(
        segment_customers(
            Dataset(spark, data_dir).sales(), create_scratch_folder(spark)
        )
    )


def lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each late-2017 customer's churn probability (no purchase in H1 2018)."""
    return predict_churn(
        Dataset(spark, data_dir)["shop_orders"], create_scratch_folder(spark)
    )


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily delivered orders per state for the first 28 days of 2018."""
    dataset = Dataset(spark, data_dir)
    purchases = filter_purchases(dataset["shop_orders"])
    return forecast_daily_orders(
        purchases, dataset["shop_customers"], create_scratch_folder(spark)
    )


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw product's category from its weight and size, alongside its known category."""
    return predict_categories(
        Dataset(spark, data_dir)["raw_products"], create_scratch_folder(spark)
    )


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each closed order from 2018 on ended canceled or unavailable."""
    return predict_cancellations(
        Dataset(spark, data_dir).shop(), create_scratch_folder(spark)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products for each 2017 customer."""
    dataset = Dataset(spark, data_dir)
    return recommend_products(
        dataset.sales(), dataset["shop_products"], create_scratch_folder(spark)
    )
