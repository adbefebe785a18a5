"""Customer behaviour queries, scoped to delivered orders from 2017 unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import customers, estimates, retention
from shopledger.operators.sales import filter_purchases
from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.dataset import Dataset
from shopledger.sources.parquet import write_table
from shopledger.sources.scratch import create_scratch_folder


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of one-time and repeat customers."""
    return cast_decimals_to_double(
        customers.count_customers_by_type(Dataset(spark, data_dir).sales())
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return cast_decimals_to_double(
        customers.get_top_customers(Dataset(spark, data_dir).sales())
    )


def lapsed_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per state who purchased in the first half of the year but not the second."""
    dataset = Dataset(spark, data_dir)
    return customers.count_lapsed_customers_by_state(
        dataset.sales(), dataset["shop_customers"]
    )


def aov_growth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose average order value rose from the first half-year to the second."""
    return customers.find_aov_growth_customers(Dataset(spark, data_dir).sales())


def last_month_growth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose revenue increased between their last two active months."""
    return cast_decimals_to_double(
        customers.find_last_month_growth_customers(Dataset(spark, data_dir).sales())
    )


def dominant_category_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-category customers with more than half of their spend in one category."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        customers.dominant_category_customers(dataset.sales(), dataset["shop_products"])
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        retention.rfm_scores(Dataset(spark, data_dir).sales())
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each first-purchase-month cohort, across all years."""
    return retention.cohort_retention(
        filter_purchases(Dataset(spark, data_dir)["shop_orders"])
    )


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month, across all years."""
    return retention.compute_monthly_customer_flow(
        filter_purchases(Dataset(spark, data_dir)["shop_orders"])
    )


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase intervals in days by customer state, across all years."""
    dataset = Dataset(spark, data_dir)
    return retention.repurchase_gaps(
        filter_purchases(dataset["shop_orders"]), dataset["shop_customers"]
    )


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer counts by month and state, with totals, from stored sketches of all years."""
    dataset = Dataset(spark, data_dir)
    sketches = estimates.build_customer_sketches(
        filter_purchases(dataset["shop_orders"]), dataset["shop_customers"]
    )
    return estimates.estimate_customer_counts(
        write_table(sketches, create_scratch_folder(spark), "sketches")
    )
