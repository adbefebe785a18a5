"""Data quality checks on the typed tables. Each returns its violations; an empty result passes."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.concurrency import run_concurrently
from shopledger.model import SHOP_KEYS, Shop
from shopledger.operators.joins import (
    normalize_join_key,
    bloom_semi_join,
    lookup_join,
    flag_bloom_matches,
    union_all,
    anti_join,
)
from shopledger.operators.ranking import compute_exact_quantiles
from shopledger.sources.scratch import materialize

_ORDER_NON_NULL_COLUMNS = ("order_id", "customer_id", "order_date")
_ITEM_NON_NULL_COLUMNS = ("order_id", "order_item_id", "product_id", "price")
# Maps each key to the column that flags rows where it may violate a constraint.
_SUSPECT_FLAG_COLUMNS = {key: f"_doubtful_{key}" for key in SHOP_KEYS.values()}


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate ``key`` values with their ``num_rows``. Nulls are grouped as one value."""
    return (
        df.groupBy(key).agg(F.count("*").alias("num_rows")).where(F.col("num_rows") > 1)
    )


def find_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.where(_has_null(*columns))


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as ``table_name`` and ``num_rows``."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("num_rows"))
        for name, df in tables.items()
    )


def assert_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise ``RuntimeError`` if any DataFrame in ``violations`` is non-empty."""
    failed_checks = dict(count_rows(violations).where(F.col("num_rows") > 0).collect())
    if failed_checks:
        raise RuntimeError(f"The written tables fail these checks: {failed_checks}.")


def null_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a null ID, customer or date. The status is nullable."""
    return find_null_rows(orders, *_ORDER_NON_NULL_COLUMNS)


def null_order_items(order_items: DataFrame) -> DataFrame:
    return find_null_rows(order_items, *_ITEM_NON_NULL_COLUMNS)


def null_products(products: DataFrame) -> DataFrame:
    return find_null_rows(products, "product_id", "category")


def invalid_prices(order_items: DataFrame) -> DataFrame:
    """Return items with a non-positive price. ``null_order_items`` reports null prices."""
    return order_items.where(_has_invalid_price())


def find_suspect_keys(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    needs_child: bool = False,
    at_risk: Column | None = None,
) -> DataFrame:
    """Return keys (as strings) that are null, lack a unique parent row or lack a required child.

    Only the keys are shuffled, once. Rows with any other key are neither duplicates nor orphans.
    ``at_risk`` matches rows that may be removed later. An at-risk parent counts as a duplicate,
    and an at-risk child does not satisfy ``needs_child``.
    """
    at_risk = F.lit(False) if at_risk is None else at_risk
    join_key = normalize_join_key(key).alias(key)
    all_keys = union_all(
        [
            parents.select(
                join_key, F.when(at_risk, 2).otherwise(1).alias("parent_rows")
            ),
            children.select(join_key, F.when(~at_risk, True).alias("sure_child")),
        ]
    )
    is_suspect = ~F.sum("parent_rows").eqNullSafe(1)
    if needs_child:
        is_suspect |= F.count("sure_child") == 0
    flagged_keys = all_keys.groupBy(key).agg(is_suspect.alias("doubtful"))
    return flagged_keys.where(F.isnull(key) | F.col("doubtful")).select(key)


def run_standard_checks(shop: Shop) -> dict[str, DataFrame]:
    """Run the pre-analysis checks and return their violations, keyed by check name.

    Suspect rows are materialized first to minimize the data that the checks scan and shuffle.
    """
    customers, orders, order_items, products = _find_suspect_rows(shop)

    def drop_flags(df: DataFrame) -> DataFrame:
        return df.drop(*_SUSPECT_FLAG_COLUMNS.values())

    def filter_suspects(df: DataFrame, key: str) -> DataFrame:
        return drop_flags(df.where(F.col(_SUSPECT_FLAG_COLUMNS[key])))

    def find_duplicates(df: DataFrame, key: str) -> DataFrame:
        return find_duplicate_keys(filter_suspects(df, key), key)

    def find_unmatched(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        return anti_join(filter_suspects(left, key), filter_suspects(right, key), key)

    return {
        "duplicate_customers": find_duplicates(customers, "customer_id"),
        "duplicate_orders": find_duplicates(orders, "order_id"),
        "duplicate_products": find_duplicates(products, "product_id"),
        "null_orders": null_orders(drop_flags(orders)),
        "null_order_items": null_order_items(drop_flags(order_items)),
        "null_products": null_products(shop.products),
        "invalid_prices": invalid_prices(drop_flags(order_items)),
        "orders_without_customer": find_unmatched(orders, customers, "customer_id"),
        "items_without_order": find_unmatched(order_items, orders, "order_id"),
        "items_without_product": find_unmatched(order_items, products, "product_id"),
        "orders_without_items": find_unmatched(orders, order_items, "order_id"),
    }


def aggregate_per_column(
    tables: Mapping[str, DataFrame], build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    """Evaluate ``build_aggs`` for each ``table_name`` and ``column_name``, in one scan per table."""

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(F.lit(column).alias("column_name"), *build_aggs(F.col(column)))
            for column in df.columns
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )

    return union_all(aggregate_table(name, df) for name, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per column, for reconciling copies of a table."""
    return aggregate_per_column(
        tables,
        lambda column: [
            F.count("*").alias("num_rows"),
            F.count_if(column.isNull()).alias("num_nulls"),
            F.count_distinct(column).alias("num_distinct"),
        ],
    )


def conflicting_duplicates(shop: Shop) -> DataFrame:
    """Return duplicate IDs whose rows differ, with the conflicting columns. Null counts as a value.

    Exact duplicates can be dropped, but these conflicts need manual resolution.
    """
    return union_all(
        _find_conflicts(getattr(shop, name), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in SHOP_KEYS.items()
    )


def find_duplicate_order_items(order_items: DataFrame) -> DataFrame:
    """Return duplicate order item keys. ``num_versions`` is 1 for exact duplicates."""
    return (
        order_items.where(
            F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()
        )
        .groupBy("order_id", "order_item_id")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct(F.struct("product_id", "price")).alias("num_versions"),
        )
        .where(F.col("num_rows") > 1)
    )


def price_outliers(
    order_items: DataFrame, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's exact median.

    Only positive prices are considered. Products with fewer than ``min_rows`` of them have no
    reliable baseline and are skipped.
    """
    priced_items = order_items.where(
        F.col("product_id").isNotNull() & (F.col("price") > 0)
    )
    medians = (
        compute_exact_quantiles(
            priced_items, "product_id", "price", {"median_price": Fraction(1, 2)}
        )
        .where(F.col("num_rows") >= min_rows)
        .drop("num_rows")
    )
    price = F.col("price")
    median = F.col("median_price")
    return lookup_join(priced_items, medians, "product_id").where(
        (price > median * factor) | (price * factor < median)
    )


def _has_null(*columns: str) -> Column:
    return reduce(operator.or_, map(F.isnull, columns))


def _has_invalid_price() -> Column:
    return F.col("price") <= 0


def _find_suspect_rows(shop: Shop) -> Shop:
    """Return a superset of the rows with suspect keys, flagged with ``_SUSPECT_FLAG_COLUMNS``.

    Rows are selected in one scan per table. Orders and items with invalid values are included.
    Customers and products keep only their ID.
    """
    customers, orders, order_items, products = shop
    spark = orders.sparkSession
    key_queries = {
        "customer_id": find_suspect_keys(customers, orders, "customer_id"),
        "order_id": find_suspect_keys(
            orders, order_items, "order_id", needs_child=True
        ),
        "product_id": find_suspect_keys(products, order_items, "product_id"),
    }
    suspect_keys = run_concurrently(
        spark, key_queries, lambda key: materialize(key_queries[key])
    )
    if all(df.isEmpty() for df in suspect_keys.values()):
        # Only the value checks remain, and predicate pushdown skips the valid parts of each file.
        false_flags = dict.fromkeys(_SUSPECT_FLAG_COLUMNS.values(), F.lit(False))
        return Shop(*(df.withColumns(false_flags) for df in shop))

    def select_ids(df: DataFrame, key: str) -> DataFrame:
        matches = bloom_semi_join(df, suspect_keys[key], normalize_join_key(key))
        return matches.select(key, F.lit(True).alias(_SUSPECT_FLAG_COLUMNS[key]))

    def select_rows(
        df: DataFrame, key_columns: list[str], condition: Column
    ) -> DataFrame:
        for key in key_columns:
            df = flag_bloom_matches(
                df,
                suspect_keys[key],
                normalize_join_key(key),
                _SUSPECT_FLAG_COLUMNS[key],
            )
            condition |= F.col(_SUSPECT_FLAG_COLUMNS[key])
        return df.where(condition)

    is_invalid_item = _has_null(*_ITEM_NON_NULL_COLUMNS) | _has_invalid_price()
    suspect_rows = {
        "customers": select_ids(customers, "customer_id"),
        "orders": select_rows(
            orders, ["order_id", "customer_id"], _has_null(*_ORDER_NON_NULL_COLUMNS)
        ),
        "order_items": select_rows(
            order_items, ["order_id", "product_id"], is_invalid_item
        ),
        "products": select_ids(products, "product_id"),
    }
    return Shop(
        **run_concurrently(
            spark, suspect_rows, lambda name: materialize(suspect_rows[name])
        )
    )


def _find_conflicts(df: DataFrame, key: str) -> DataFrame:
    conflicts = [
        F.when(F.min(F.struct(column)) != F.max(F.struct(column)), column)
        for column in df.columns
        if column != key
    ]
    return (
        df.where(F.isnotnull(key))
        .groupBy(F.col(key).alias("id"))
        .agg(
            F.count("*").alias("num_rows"),
            F.concat_ws(",", *conflicts).alias("disputed_columns"),
        )
        .where(F.col("disputed_columns") != "")
    )
