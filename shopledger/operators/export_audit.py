"""Audit what cleaning drops, overrides or leaves untranslated, so the export can be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import sum_or_zero
from shopledger.functions.raw_text import price_field, raw_field, timestamp_field
from shopledger.operators import cleaning
from shopledger.operators.components import find_connected_components
from shopledger.operators.joins import lookup_join, anti_join


def get_rejected_customers(raw_customers: DataFrame) -> DataFrame:
    """Return all but the first record per unique customer, with ``reason`` and ``raw_value``."""
    unique_id = raw_field("customer_unique_id")
    first_lines = raw_customers.groupBy(unique_id).agg(
        F.min("line_no").alias("line_no")
    )
    # Line numbers are unique, so this join is not skewed by customers with many records.
    return raw_customers.join(first_lines, "line_no", "left_anti").withColumns(
        {"reason": F.lit("repeated_customer"), "raw_value": unique_id}
    )


def get_rejected_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return raw orders with an invalid timestamp or an unknown customer.

    Adds ``reason`` and ``raw_value`` columns.
    """
    invalid_date = timestamp_field("order_purchase_timestamp").isNull()
    # Orders with an invalid date get a null join key, so the anti join always returns them.
    orders = raw_orders.withColumn(
        "checkout_id", F.when(~invalid_date, raw_field("customer_id"))
    )
    rejection_columns = {
        "reason": F.when(invalid_date, "invalid_order_date").otherwise(
            "unknown_customer"
        ),
        "raw_value": F.when(
            invalid_date, raw_field("order_purchase_timestamp")
        ).otherwise(F.col("checkout_id")),
    }
    return (
        anti_join(
            orders, cleaning.build_checkout_customer_map(raw_customers), "checkout_id"
        )
        .withColumns(rejection_columns)
        .drop("checkout_id")
    )


def get_rejected_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Return raw items without a positive price, with ``reason`` and ``raw_value``."""
    return raw_order_items.withColumns(
        {
            "reason": cleaning.price_rejection_reason(price_field("price")),
            "raw_value": raw_field("price"),
        }
    ).where(F.col("reason").isNotNull())


def find_untranslated_categories(
    raw_products: DataFrame, category_translation: DataFrame, raw_order_items: DataFrame
) -> DataFrame:
    """Find categories with no English translation, with product counts and clean item totals."""
    translations = cleaning.parse_translations(category_translation).where(
        F.isnotnull("english")
    )
    categorized_products = cleaning.parse_products(raw_products).where(
        F.isnotnull("raw_category")
    )
    untranslated_products = anti_join(
        categorized_products, translations, "raw_category"
    ).distinct()
    product_sales = (
        cleaning.clean_order_items(raw_order_items)
        .groupBy("product_id")
        .agg(F.count("*").alias("items"), F.sum("price").alias("value"))
    )
    return (
        untranslated_products.join(product_sales, "product_id", "left")
        .groupBy("raw_category")
        .agg(
            F.count("product_id").alias("num_products"),
            sum_or_zero("items").alias("num_items"),
            sum_or_zero("value").alias("item_value"),
        )
    )


def customer_location_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Find unique customers whose records have more than one state.

    ``kept_state`` is the state that cleaning retains. ``usual_state`` is the most frequent state,
    with ties broken by first appearance in the file.
    """
    state_counts = (
        cleaning.parse_customers(raw_customers, "line_no")
        .where(F.isnotnull("customer_id"))
        .groupBy("customer_id", "customer_state")
        .agg(F.count("*").alias("records"), F.min("line_no").alias("first_line"))
    )
    frequency_sort_key = F.when(
        F.isnotnull("customer_state"), F.struct(-F.col("records"), "first_line")
    )
    return (
        state_counts.groupBy("customer_id")
        .agg(
            F.sum("records").alias("num_rows"),
            F.count("customer_state").alias("num_states"),
            F.min_by("customer_state", "first_line").alias("kept_state"),
            F.min_by("customer_state", frequency_sort_key).alias("usual_state"),
        )
        .where(F.col("num_states") > 1)
    )


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group unique customer ids into connected components linked by shared checkout ids.

    ``group_id`` is the smallest id in the component. Only ids that share a checkout are included
    in the graph; the rest form singleton groups.
    """
    checkout_customers = cleaning.build_checkout_customer_map(raw_customers)
    shared_checkouts = (
        checkout_customers.groupBy("checkout_id")
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .where(F.col("least") < F.col("greatest"))
    )
    # Link each customer to the checkout's smallest customer id to avoid generating all pairs.
    edges = lookup_join(checkout_customers, shared_checkouts, "checkout_id")
    components = find_connected_components(edges, "customer_id", "least")
    sizes = components.groupBy("root").agg(F.count("*").alias("size"))
    groups = lookup_join(components, sizes, "root").withColumnRenamed(
        "node", "customer_unique_id"
    )
    return (
        raw_customers.select(
            raw_field("customer_unique_id").alias("customer_unique_id")
        )
        .where(F.isnotnull("customer_unique_id"))
        .distinct()
        .join(groups, "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            F.coalesce("root", "customer_unique_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
