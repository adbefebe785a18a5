"""A star schema for BI tools, designed so that joins never drop or double-count revenue.

The ``sales`` fact table has one row per distinct order row and product, and is partitioned by order
year. It references the ``customers``, ``products`` and ``dates`` dimensions through non-null
surrogate keys. Each dimension has a member for every key in use, including unknown and null values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.periods import order_day
from shopledger.model import Shop
from shopledger.operators import checks
from shopledger.operators.joins import lookup_join, union_all, anti_join
from shopledger.sources.parquet import write_tables

DIMENSION_KEYS = {
    "customers": "customer_key",
    "products": "product_key",
    "dates": "date_key",
}


def build_sales_mart(shop: Shop, output_dir: str) -> DataFrame:
    """Overwrite the four tables, validate their join keys and return the denormalized facts."""
    facts = _build_fact_table(shop)
    path = f"{output_dir}/sales"
    writer = facts.write.option("partitionOverwriteMode", "static").partitionBy(
        "order_year"
    )
    writer.parquet(path, mode="overwrite")
    facts = facts.sparkSession.read.schema(facts.schema).parquet(path)

    products = _build_dimension(
        shop.products, facts, "product_id", "product_key", "category"
    )
    dimensions = {
        "customers": _build_dimension(
            shop.customers, facts, "customer_id", "customer_key", "customer_state"
        ),
        "products": products.withColumn(
            "category_label", F.translate("category", "_", " ")
        ),
        "dates": _build_date_dimension(facts),
    }
    dimensions = write_tables(dimensions, output_dir)

    violations = {}
    joined = facts.drop("customer_id", "product_id", "order_year")
    for name, key in DIMENSION_KEYS.items():
        violations[f"repeated_{name}"] = checks.find_duplicate_keys(
            dimensions[name], key
        )
        violations[f"sales_without_{name}"] = anti_join(facts, dimensions[name], key)
        joined = lookup_join(joined, dimensions[name], key)
    checks.assert_no_violations(violations)
    return joined.select(
        *shop.orders.columns,
        "product_id",
        "quantity",
        "revenue",
        "customer_state",
        "category",
        "category_label",
        "order_year",
        "order_month",
    )


def _surrogate_key(natural_key: Column) -> Column:
    """Return a non-null string key that is unique to each natural key value, including null."""
    return F.coalesce(F.concat(F.lit("#"), natural_key.cast("string")), F.lit("none"))


def _build_fact_table(shop: Shop) -> DataFrame:
    orders = shop.orders.groupBy(*shop.orders.columns).agg(F.count("*").alias("copies"))
    order_lines = shop.order_items.groupBy("order_id", "product_id").agg(
        F.count("*").alias("units"), F.sum("price").alias("value")
    )
    return lookup_join(orders, order_lines, "order_id").select(
        *shop.orders.columns,
        "product_id",
        (F.col("units") * F.col("copies")).alias("quantity"),
        (F.col("value") * F.col("copies")).alias("revenue"),
        _surrogate_key(F.col("customer_id")).alias("customer_key"),
        _surrogate_key(F.col("product_id")).alias("product_key"),
        _surrogate_key(order_day()).alias("date_key"),
        F.year(order_day()).alias("order_year"),
    )


def _build_dimension(
    source_df: DataFrame,
    facts: DataFrame,
    id_column: str,
    key_column: str,
    attribute: str,
) -> DataFrame:
    """Return one row per ID in the source or fact table, with its minimum ``attribute`` value."""
    known_members = source_df.where(F.isnotnull(id_column)).select(id_column, attribute)
    return (
        union_all([known_members, facts.select(id_column)])
        .groupBy(id_column)
        .agg(F.min(attribute).alias(attribute))
        .select(_surrogate_key(F.col(id_column)).alias(key_column), "*")
    )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per day of each year with sales, plus a null member if any sale is undated."""
    start, end = (
        F.make_date("order_year", F.lit(m), F.lit(d)) for m, d in [(1, 1), (12, 31)]
    )
    month = F.format_string("%04d-%02d", "order_year", F.month("day"))
    return (
        facts.select("order_year")
        .distinct()
        .withColumn("day", F.explode_outer(F.sequence(start, end)))
        .withColumn("order_month", F.when(F.isnotnull("day"), month))
        .select(_surrogate_key(F.col("day")).alias("date_key"), "*")
    )
