"""Parse and clean a raw export into the four typed tables.

Drops do not cascade: the items of a dropped order are kept, and the data quality checks report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.amounts import sum_or_zero
from shopledger.functions.raw_text import (
    integer_field,
    price_field,
    raw_field,
    stripped_field,
    timestamp_field,
)
from shopledger.model import ORDER_STATUSES, RawExport, Shop
from shopledger.operators.joins import lookup_join, union_all

SUMMARY_METRICS = (
    "raw_customers",
    "clean_customers",
    "invalid_state_length",
    "raw_orders",
    "clean_orders",
    "invalid_status",
    "invalid_order_date",
    "raw_order_items",
    "clean_order_items",
    "invalid_price",
    "non_positive_price",
    "raw_products",
    "clean_products",
    "translated",
    "untranslated",
)


def parse_customers(raw_customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse every checkout record into typed columns.

    The export issues a new ``customer_id`` at each checkout, which is renamed to ``checkout_id``.
    The export's stable ``customer_unique_id`` becomes the canonical ``customer_id``.
    """
    return raw_customers.select(
        raw_field("customer_id").alias("checkout_id"),
        raw_field("customer_unique_id").alias("customer_id"),
        stripped_field("customer_city").alias("customer_city"),
        stripped_field("customer_state").alias("customer_state"),
        *extra_columns,
    )


def parse_orders(raw_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse every order into typed columns. ``order_date`` is null for invalid timestamps."""
    return raw_orders.select(
        raw_field("order_id").alias("order_id"),
        raw_field("customer_id").alias("checkout_id"),
        timestamp_field("order_purchase_timestamp").alias("order_date"),
        stripped_field("order_status").alias("order_status"),
        *extra_columns,
    )


def parse_order_items(raw_order_items: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse every item into typed columns. Unparseable item IDs and prices become null."""
    return raw_order_items.select(
        raw_field("order_id").alias("order_id"),
        integer_field("order_item_id").alias("order_item_id"),
        raw_field("product_id").alias("product_id"),
        price_field("price").alias("price"),
        *extra_columns,
    )


def parse_products(raw_products: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse every product, keeping its untranslated category as ``raw_category``."""
    return raw_products.select(
        raw_field("product_id").alias("product_id"),
        stripped_field("product_category_name").alias("raw_category"),
        *extra_columns,
    )


def parse_translations(category_translation: DataFrame) -> DataFrame:
    return category_translation.select(
        stripped_field("product_category_name").alias("raw_category"),
        stripped_field("product_category_name_english").alias("english"),
    )


def price_rejection_reason(price: Column) -> Column:
    """Return the rejection reason for a parsed price, or null if the price is valid."""
    return F.when(price.isNull(), "invalid_price").when(
        price <= 0, "non_positive_price"
    )


def build_checkout_customer_map(
    raw_customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Map each ``checkout_id`` to its canonical ``customer_id``, without deduplicating."""
    return (
        parse_customers(raw_customers, *extra_columns)
        .where(F.col("checkout_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("checkout_id", "customer_id", *extra_columns)
    )


def parse_dated_orders(raw_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse orders and keep those with a valid timestamp."""
    return parse_orders(raw_orders, *extra_columns).where(
        F.col("order_date").isNotNull()
    )


def resolve_customer_ids(
    orders: DataFrame, customer_map: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join parsed orders to ``customer_map`` on ``checkout_id``, yielding one clean row per match."""
    return lookup_join(orders, customer_map, "checkout_id").select(
        "order_id", "customer_id", "order_date", "order_status", *extra_columns
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Deduplicate customers, keeping the city and state from their first record in file order."""
    return (
        parse_customers(raw_customers, "line_no")
        .groupBy("customer_id")
        .agg(
            F.min_by(F.struct("customer_city", "customer_state"), "line_no").alias(
                "place"
            )
        )
        .select("customer_id", "place.*")
    )


def clean_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Resolve canonical customer IDs and drop orders that lack a customer or a valid timestamp.

    Unknown statuses are kept. A duplicate checkout duplicates its order, which the checks report.
    """
    return resolve_customer_ids(
        parse_dated_orders(raw_orders), build_checkout_customer_map(raw_customers)
    )


def clean_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Return items whose price is positive after rounding to cents."""
    return parse_order_items(raw_order_items).where(F.col("price") > 0)


def clean_products(
    raw_products: DataFrame, category_translation: DataFrame
) -> DataFrame:
    """Return one row per product and category translation, falling back to the raw name."""
    translations = parse_translations(category_translation)
    return lookup_join(
        parse_products(raw_products), translations, "raw_category", how="left"
    ).select("product_id", F.coalesce("english", "raw_category").alias("category"))


def clean_export(export: RawExport) -> Shop:
    return Shop(
        clean_customers(export.customers),
        clean_orders(export.orders, export.customers),
        clean_order_items(export.order_items),
        clean_products(export.products, export.category_translation),
    )


def compute_cleaning_summary(
    export: RawExport, clean_counts: DataFrame | None = None
) -> DataFrame:
    """Compute the ``SUMMARY_METRICS`` for an export as ``metric`` and ``value`` columns.

    A job that has written the clean tables passes their ``count_rows`` result as ``clean_counts``
    so that the summary reflects what was written. Otherwise, clean row counts are computed in the
    same pass as the error counts, without building the tables.
    """
    table_metrics = [
        _compute_customer_metrics(export),
        _compute_order_metrics(export, resolve_all=clean_counts is None),
        _compute_item_metrics(export),
        _compute_product_metrics(export),
    ]
    output_metrics = []
    if clean_counts is not None:
        table_metrics = [
            df.drop(*[f"clean_{table}" for table in Shop._fields])
            for df in table_metrics
        ]
        metric = F.concat(F.lit("clean_"), "table_name").alias("metric")
        output_metrics.append(
            clean_counts.select(metric, F.col("num_rows").alias("value"))
        )
    input_metrics = [df.unpivot([], None, "metric", "value") for df in table_metrics]
    sort_key = F.array_position(F.lit(list(SUMMARY_METRICS)), F.col("metric"))
    return union_all(output_metrics + input_metrics).orderBy(sort_key)


def _compute_customer_metrics(export: RawExport) -> DataFrame:
    return parse_customers(export.customers).agg(
        F.count("*").alias("raw_customers"),
        F.count_distinct(F.struct("customer_id")).alias("clean_customers"),
        F.count_if(~F.length("customer_state").eqNullSafe(2)).alias(
            "invalid_state_length"
        ),
    )


def _compute_order_metrics(export: RawExport, resolve_all: bool) -> DataFrame:
    """Compute order metrics, counting invalid orders once per checkout record or once if unmatched.

    Unless ``resolve_all`` is set, valid orders are pre-aggregated into one group before the
    shuffle and ``clean_orders`` is omitted.
    """
    has_valid_status = F.col("order_status").isin(*ORDER_STATUSES).eqNullSafe(True)
    has_invalid_date = F.col("order_date").isNull()
    needs_checkout = F.lit(resolve_all) | ~has_valid_status | has_invalid_date
    order_counts = (
        parse_orders(export.orders)
        .groupBy(F.when(needs_checkout, F.col("checkout_id")).alias("checkout_id"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~has_valid_status).alias("bad_statuses"),
            F.count_if(has_invalid_date).alias("bad_dates"),
        )
    )
    checkout_counts = (
        parse_customers(export.customers)
        .groupBy("checkout_id")
        .agg(F.count("*").alias("records"), F.count("customer_id").alias("owners"))
    )
    fanout = F.coalesce("records", F.lit(1))
    metrics = order_counts.join(checkout_counts, "checkout_id", "left").agg(
        sum_or_zero("orders").alias("raw_orders"),
        sum_or_zero((F.col("orders") - F.col("bad_dates")) * F.col("owners")).alias(
            "clean_orders"
        ),
        sum_or_zero(F.col("bad_statuses") * fanout).alias("invalid_status"),
        sum_or_zero(F.col("bad_dates") * fanout).alias("invalid_order_date"),
    )
    return metrics if resolve_all else metrics.drop("clean_orders")


def _compute_item_metrics(export: RawExport) -> DataFrame:
    return parse_order_items(export.order_items).agg(
        F.count("*").alias("raw_order_items"),
        F.count_if(F.col("price") > 0).alias("clean_order_items"),
        F.count_if(F.col("price").isNull()).alias("invalid_price"),
        F.count_if(F.col("price") <= 0).alias("non_positive_price"),
    )


def _compute_product_metrics(export: RawExport) -> DataFrame:
    """Compute product metrics, counting products once per translation or once if unmatched."""
    product_counts = parse_products(export.products).groupBy("raw_category").count()
    translation_counts = (
        parse_translations(export.category_translation)
        .groupBy("raw_category")
        .agg(
            F.count("english").alias("named"),
            F.count_if(F.isnull("english")).alias("unnamed"),
        )
    )
    translated = sum_or_zero(F.col("count") * F.col("named"))
    untranslated = sum_or_zero(F.col("count") * F.coalesce("unnamed", F.lit(1)))
    return product_counts.join(translation_counts, "raw_category", "left").agg(
        sum_or_zero("count").alias("raw_products"),
        (translated + untranslated).alias("clean_products"),
        translated.alias("translated"),
        untranslated.alias("untranslated"),
    )
