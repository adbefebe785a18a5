"""Customer state and product category lookups on dimension tables that may have duplicate IDs.

Each dimension is deduplicated to the minimum non-null value per ID, so joining it never
duplicates or drops fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.joins import lookup_join


def get_customer_states(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state")
    )


def with_state(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_state``; null for an unknown customer."""
    return lookup_join(df, get_customer_states(customers), "customer_id", how="left")


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category``; null for an unknown product."""
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    return lookup_join(df, categories, "product_id", how="left")
