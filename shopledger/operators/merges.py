"""Compute the change sets for upserting a new export into the loaded tables.

The rows of a change set replace all existing rows with the same key, and the ``action`` column
gives the type of change. ``plans.loads`` applies them to a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.model import RawExport, Shop
from shopledger.operators import cleaning
from shopledger.operators.joins import (
    normalize_join_key,
    bloom_semi_join,
    lookup_join,
    union_all,
)


def customer_changes(customers: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return new customers to insert. A customer's first known location is never updated."""
    customers = _prefilter_loaded_rows(
        customers, cleaning.parse_customers(raw_customers), "customer_id"
    )
    return (
        cleaning.clean_customers(raw_customers)
        .where(F.isnotnull("customer_id"))
        .join(customers.select("customer_id").distinct(), "customer_id", "left_anti")
        .withColumn("action", F.lit("inserted"))
    )


def order_changes(
    orders: DataFrame, raw_orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Return each order's last valid export row, assigned to its checkout's first customer."""
    checkout_customers = (
        cleaning.build_checkout_customer_map(raw_customers, "line_no")
        .groupBy("checkout_id")
        .agg(F.min_by("customer_id", "line_no").alias("customer_id"))
    )
    dated_orders = cleaning.parse_dated_orders(raw_orders, "line_no")
    valid_orders = cleaning.resolve_customer_ids(
        dated_orders, checkout_customers, "line_no"
    )
    value_columns = ["customer_id", "order_date", "order_status"]
    latest = _get_latest_per_key(valid_orders, "order_id", value_columns)
    return _with_upsert_action(
        latest,
        _prefilter_loaded_rows(orders, dated_orders, "order_id"),
        "order_id",
        value_columns,
    )


def order_item_changes(order_items: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Return the export's clean items. Items have no key, so they are replaced per order."""
    items = cleaning.clean_order_items(raw_order_items).where(F.isnotnull("order_id"))
    order_items = _prefilter_loaded_rows(order_items, items, "order_id")
    existing = (
        order_items.select("order_id")
        .distinct()
        .withColumn("action", F.lit("replaced"))
    )
    return lookup_join(items, existing, "order_id", how="left").fillna(
        {"action": "inserted"}
    )


def product_changes(
    products: DataFrame, raw_products: DataFrame, category_translation: DataFrame
) -> DataFrame:
    """Return each product's last export row, using the category translation that sorts first."""
    translations = (
        cleaning.parse_translations(category_translation)
        .groupBy("raw_category")
        .agg(F.min("english").alias("english"))
    )
    parsed_products = cleaning.parse_products(raw_products, "line_no")
    latest = _get_latest_per_key(parsed_products, "product_id", ["raw_category"])
    translated = lookup_join(latest, translations, "raw_category", how="left").select(
        "product_id", F.coalesce("english", "raw_category").alias("category")
    )
    products = _prefilter_loaded_rows(products, parsed_products, "product_id")
    return _with_upsert_action(translated, products, "product_id", ["category"])


def compute_export_changes(shop: Shop, export: RawExport) -> Shop:
    return Shop(
        customer_changes(shop.customers, export.customers),
        order_changes(shop.orders, export.orders, export.customers),
        order_item_changes(shop.order_items, export.order_items),
        product_changes(shop.products, export.products, export.category_translation),
    )


def preview_load(shop: Shop, export: RawExport) -> DataFrame:
    """Count the export's rows by table and action as a dry run of the load."""
    actions = union_all(
        changes.select(F.lit(name).alias("table_name"), "action")
        for name, changes in compute_export_changes(shop, export)._asdict().items()
    )
    return actions.groupBy("table_name", "action").agg(F.count("*").alias("num_rows"))


def _prefilter_loaded_rows(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Keep existing rows whose key may be in the export, to avoid shuffling the rest."""
    return bloom_semi_join(existing, incoming, normalize_join_key(key))


def _get_latest_per_key(df: DataFrame, key: str, value_columns: list[str]) -> DataFrame:
    return (
        df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.max_by(F.struct(*value_columns), "line_no").alias("last"))
        .select(key, "last.*")
    )


def _with_upsert_action(
    incoming: DataFrame, existing: DataFrame, key: str, value_columns: list[str]
) -> DataFrame:
    """Add the upsert ``action``. ``unchanged`` means the key's only existing row is identical."""
    existing_by_key = existing.groupBy(key).agg(
        F.count("*").alias("loaded_rows"),
        F.min(F.struct(*value_columns)).alias("loaded"),
    )
    action = (
        F.when(F.isnull("loaded_rows"), "inserted")
        .when(
            (F.col("loaded_rows") == 1) & (F.col("loaded") == F.struct(*value_columns)),
            "unchanged",
        )
        .otherwise("updated")
    )
    return incoming.join(existing_by_key, key, "left").select(
        key, *value_columns, action.alias("action")
    )
