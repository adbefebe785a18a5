"""Product recommendations for each customer.

Most customers have bought one or two products: too few for matrix factorization, but enough to
show category affinity. A product's score for a customer is

    its share of its category's buyers x (the customer's products in that category
                                          + PRIOR_PRODUCTS x the category's share of all buyers)

Within a category the score follows popularity, and outside the customer's own categories it
follows overall popularity. The best products are therefore near the top of a few ranked product
groups (the ``shelf`` column): one per purchased category, and one of all products. Scanning each
group to a depth of the recommendation count plus the purchase count gives the exact top products
without scoring every customer-product pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import sum_or_zero
from shopledger.functions.periods import ordered_between
from shopledger.model import Scope
from shopledger.operators.dimensions import with_category
from shopledger.operators.joins import lookup_join, semi_join, union_all
from shopledger.operators.ranking import with_running_totals
from shopledger.operators.sales import Sales
from shopledger.sources.parquet import write_tables
from shopledger.sources.scratch import materialize

# Weight of the global popularity prior, expressed as a number of purchased products.
PRIOR_PRODUCTS = 6
# Customers with at most this many products share a ranking with all who have the same categories.
FEW_PRODUCTS = 50
# Rankings are paginated, so a customer who owns half the catalogue is spread over many tasks.
PAGE_SIZE = 16
# A page lookup is one (reader, page) pair. These limits bound the products scored per task.
PAGE_LOOKUPS_PER_TASK = 25_000
PAGE_LOOKUPS_PER_REPLICA = 100
_ALL_PRODUCTS = "all"


def recommend_products(
    sales: Sales, products: DataFrame, output_dir: str, count: int = 10
) -> DataFrame:
    """Recommend to each of the year's customers ``count`` products only others bought that year.

    Writes ``suggestions`` and ``quality``. The latter counts the recommendations bought in the
    following year, for both the model and a popularity baseline.
    """
    orders = _get_customer_orders(sales)
    customer_groups = materialize(_group_equivalent_customers(orders))
    purchases = materialize(
        with_category(
            _get_purchased_products(orders, customer_groups, sales.all_items), products
        )
    )
    train = purchases.where(F.col("in_year"))
    holdout = purchases.where(~F.col("in_year"))
    pages = materialize(_build_popularity_pages(train))
    recommendations = materialize(_recommend_top_products(train, pages, count))
    slots = F.posexplode("suggested").alias("slot", "product_id")
    # Lists of the same popular products compress so well that Spark would broadcast large tables.
    customer_recommendations = (
        lookup_join(customer_groups, recommendations.hint("merge"), "customer_id")
        .select(F.col("twin").alias("customer_id"), slots)
        .withColumn("slot", F.col("slot") + 1)
    )

    baseline = _recommend_by_popularity(
        semi_join(train, holdout, "customer_id"), pages, count
    )
    methods = {"model": recommendations, "baseline": baseline}
    predictions = union_all(
        df.withColumn("method", F.lit(name)) for name, df in methods.items()
    )
    hits = (
        lookup_join(holdout, predictions.hint("merge"), "customer_id")
        .where(F.array_contains("suggested", F.col("product_id")))
        .agg(
            *[
                _sum_weight_if(F.col("method") == name).alias(f"{name}_hits")
                for name in methods
            ]
        )
    )
    return write_tables(
        {"suggestions": customer_recommendations, "quality": hits}, output_dir
    )["suggestions"]


def _sum_weight_if(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("weight")))


def _get_customer_orders(sales: Sales) -> DataFrame:
    """Return each customer's distinct order ids for the year (``in_year``) and the next."""
    scope = sales.scope
    order_filter = (
        ordered_between(scope.start, Scope(scope.year + 1).end) & scope.has_status()
    )
    orders = sales.all_orders.where(order_filter).withColumn("in_year", scope.in_year())
    return orders.select("order_id", "customer_id", "in_year").dropna().distinct()


def _group_equivalent_customers(orders: DataFrame) -> DataFrame:
    """Map each customer (``twin``) to the lowest ``customer_id`` with the same order ids.

    ``weight`` is the group size. A group shares its recommendations, so the products of an order
    id shared by many customers are listed once instead of once per customer. Sets of ids are
    compared by two 64-bit hashes.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "order_id", "in_year")) for seed in (1, 2)
    ]
    histories = orders.groupBy(F.col("customer_id").alias("twin")).agg(
        F.concat_ws(" ", *hashes).alias("history")
    )
    representatives = histories.groupBy("history").agg(
        F.min("twin").alias("customer_id"), F.count("*").alias("weight")
    )
    return lookup_join(histories, representatives, "history").drop("history")


def _get_purchased_products(
    orders: DataFrame, customer_groups: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return the distinct products purchased by each customer group's representative."""
    representatives = customer_groups.where(F.col("twin") == F.col("customer_id")).drop(
        "twin"
    )
    order_products = order_items.select("order_id", "product_id").dropna().distinct()
    purchases = lookup_join(
        order_products, lookup_join(orders, representatives, "customer_id"), "order_id"
    )
    return purchases.drop("order_id").distinct()


def _explode_product_groups(df: DataFrame) -> DataFrame:
    """Emit each row once per product group (``shelf``): all products, and its category if any."""
    product_groups = F.array(
        F.lit(_ALL_PRODUCTS), F.concat(F.lit("category "), "category")
    )
    return df.withColumn("shelf", F.explode(product_groups)).where(F.isnotnull("shelf"))


def _build_popularity_pages(purchases: DataFrame) -> DataFrame:
    """Rank each group's products by descending buyer count, with ``PAGE_SIZE`` products per row."""
    popularity = purchases.groupBy("product_id", "category").agg(
        F.sum("weight").alias("buyers"), F.lit(1).alias("products")
    )
    popularity_order = [F.desc("buyers"), "product_id"]
    ranked = with_running_totals(
        _explode_product_groups(popularity),
        ["buyers", "products"],
        popularity_order,
        by=["shelf"],
    )
    rank = ranked.running_products
    entry = F.struct(
        "product_id",
        rank.alias("place"),
        (ranked.buyers / ranked.total_buyers).alias("share"),
        (ranked.buyers / purchases.agg(F.sum("weight")).scalar()).alias(
            "overall_share"
        ),
    )
    return (
        ranked.select(
            "shelf", F.ceil(rank / PAGE_SIZE).alias("page"), entry.alias("entry")
        )
        .groupBy("shelf", "page")
        .agg(F.collect_list("entry").alias("entries"))
    )


def _recommend_top_products(
    purchases: DataFrame, pages: DataFrame, count: int
) -> DataFrame:
    """Rank products once per profile key (``reader``) and pick each customer's top unpurchased.

    Customers with many products get their own key. For all others the key is a hash of their
    category list, and there are far fewer distinct lists than customers.
    """
    large_customers = (
        purchases.groupBy("customer_id").count().where(F.col("count") > FEW_PRODUCTS)
    )
    customer_key = F.concat(F.lit("customer "), "customer_id").alias("reader")
    small_customers = materialize(
        lookup_join(purchases, large_customers, "customer_id", how="left_anti")
        .groupBy("customer_id")
        .agg(
            F.collect_list("product_id").alias("products"),
            F.sort_array(F.collect_list(F.struct("category"))).alias("categories"),
        )
        .withColumn("reader", F.md5(F.to_json("categories")))
    )
    category_profiles = small_customers.select("reader", "categories").distinct()
    profile_items = union_all(
        [
            category_profiles.select("reader", F.inline("categories")),
            lookup_join(purchases, large_customers, "customer_id").select(
                customer_key, "category", "product_id"
            ),
        ]
    )
    customers = union_all(
        [small_customers, large_customers.select("customer_id", customer_key)]
    )
    unpurchased = F.coalesce(F.array_except("ranking", "products"), "ranking")
    return lookup_join(
        customers, _rank_products(profile_items, pages, count), "reader"
    ).select("customer_id", F.slice(unpurchased, 1, count).alias("suggested"))


def _recommend_by_popularity(
    purchases: DataFrame, pages: DataFrame, count: int
) -> DataFrame:
    """Recommend the most popular products each customer has not bought, ignoring categories."""
    null_category = F.lit(None).cast("string").alias("category")
    profile_items = purchases.select(
        F.col("customer_id").alias("reader"), null_category, "product_id"
    )
    return _rank_products(profile_items, pages, count).select(
        F.col("reader").alias("customer_id"),
        F.slice("ranking", 1, count).alias("suggested"),
    )


def _rank_products(profile_items: DataFrame, pages: DataFrame, count: int) -> DataFrame:
    """Rank the top products per ``reader``, excluding any ``product_id`` in its profile."""
    depth = F.col("num_held") + count
    page_lookups = (
        _explode_product_groups(profile_items)
        .groupBy("reader", "shelf")
        .agg(F.count("*").alias("num_held"))
        .withColumn("page", F.explode(F.sequence(F.lit(1), F.ceil(depth / PAGE_SIZE))))
    )
    affinity = F.when(F.col("shelf") == _ALL_PRODUCTS, 0).otherwise(
        F.col("num_held") * F.col("share")
    )
    score = affinity + F.col("overall_share") * PRIOR_PRODUCTS
    candidates = (
        _join_page_entries(materialize(page_lookups), pages)
        .select("reader", "shelf", "num_held", F.inline("entries"))
        .where(F.col("place") <= depth)
        .select("reader", "product_id", score.alias("score"))
    )
    # Spark applies the rank filter in each task before the shuffle, bounding the rows per key.
    rank_window = Window.partitionBy("reader").orderBy(F.desc("score"), "product_id")
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "product_id")))[
        "product_id"
    ]
    return (
        union_all([candidates, profile_items.select("reader", "product_id").dropna()])
        .groupBy("reader", "product_id")
        .agg(F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("held"))
        .where(~F.col("held"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= count + FEW_PRODUCTS)
        .groupBy("reader")
        .agg(ranked_ids.alias("ranking"))
    )


def _join_page_entries(page_lookups: DataFrame, pages: DataFrame) -> DataFrame:
    """Join lookups to their page's ``entries``, up to about ``PAGE_LOOKUPS_PER_TASK`` per task.

    Spark would size the tasks by the small lookup rows, not by the products they explode into.
    Lookups are heavily skewed to the first few pages, so the join is salted with one page replica
    per ``PAGE_LOOKUPS_PER_REPLICA`` lookups.
    """
    page_keys = ["shelf", "page"]
    salted_keys = ["shelf", "page", "copy"]
    shuffle_partitions = int(
        page_lookups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        math.ceil(page_lookups.count() / PAGE_LOOKUPS_PER_TASK), shuffle_partitions
    )
    replica_counts = page_lookups.groupBy(*page_keys).agg(
        F.ceil(F.count("*") / PAGE_LOOKUPS_PER_REPLICA).alias("copies")
    )
    replicas = pages.join(replica_counts, page_keys).select(
        *page_keys,
        "entries",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
    )
    return (
        lookup_join(page_lookups, replica_counts, *page_keys)
        .withColumn("copy", F.pmod(F.xxhash64("reader"), F.col("copies")))
        .repartition(num_partitions, *salted_keys)
        .join(
            replicas.repartition(num_partitions, *salted_keys).hint("shuffle_hash"),
            salted_keys,
        )
    )
