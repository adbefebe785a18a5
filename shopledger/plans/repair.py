"""Build a copy of the loaded tables that passes all data checks, and quarantine rejected rows."""

from __future__ import annotations

import os
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.concurrency import run_concurrently
from shopledger.functions.amounts import sum_or_zero
from shopledger.model import SHOP_KEYS, Shop
from shopledger.operators import checks
from shopledger.operators.joins import (
    normalize_join_key,
    bloom_anti_join,
    bloom_semi_join,
    lookup_join,
    flag_bloom_matches,
    union_all,
)
from shopledger.sources.csv_tables import InputError
from shopledger.sources.dataset import Dataset
from shopledger.sources.folders import HadoopPath
from shopledger.sources.parquet import HIGH_COMPRESSION_CODEC, write_table, write_tables
from shopledger.sources.scratch import ScratchSpace

PRIMARY_KEYS = {name: [key] for name, key in SHOP_KEYS.items()} | {
    "order_items": ["order_id", "order_item_id"]
}
# Columns that must be non-null in every table that has them.
NOT_NULL_COLUMNS = {
    "customer_id",
    "order_id",
    "order_item_id",
    "product_id",
    "order_date",
    "price",
}
UNKNOWN_CATEGORY = "unknown"


class _ValidationResult(NamedTuple):
    """A table split into known-valid rows, suspect rows retained so far, and removed rows."""

    sound: DataFrame
    still_in: DataFrame
    removed: DataFrame


def repair_shop(shop: Shop, output_dir: str) -> DataFrame:
    """Write valid rows as a dataset and rejected rows as ``removed_<table>``; return a report.

    Each row gets the first matching outcome: ``null_value``, ``invalid_price``, ``duplicate`` (the
    row that sorts first per key is kept), ``orphan``, ``no_items`` or ``kept``. Null categories of
    kept products are filled with ``unknown``. Existing output is overwritten, and the repair is
    idempotent. The input tables are not snapshotted, so they must not change during the run.
    """
    spark = shop.orders.sparkSession
    _check_inputs_outside_output(shop, output_dir)
    with ScratchSpace(HIGH_COMPRESSION_CODEC) as scratch:
        tables = {}
        for name, result in _apply_repair_rules(shop, scratch).items():
            valid_df = result.sound.unionByName(result.still_in)
            if name == "products":
                valid_df = valid_df.fillna({"category": UNKNOWN_CATEGORY})
            tables[f"shop_{name}.parquet"] = valid_df
            tables[f"removed_{name}"] = result.removed
        written = write_tables(tables, output_dir)

    repaired = Dataset(spark, output_dir).shop()
    checks.assert_no_violations(checks.run_standard_checks(repaired))
    outcomes = union_all(
        df.withColumn("table_name", F.lit(name))
        for name, valid_df in repaired._asdict().items()
        for df in (
            valid_df.withColumn("outcome", F.lit("kept")),
            written[f"removed_{name}"],
        )
    )
    report = outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("num_rows"), sum_or_zero("price").alias("item_value")
    )
    return write_table(report, output_dir, "report")


def _check_inputs_outside_output(shop: Shop, output_dir: str) -> None:
    """Raise if an input file is under an output table path, as inputs are read during the write."""

    def resolve_path(path: str) -> str:
        uri = HadoopPath(shop.orders.sparkSession, path).uri()
        return (
            os.path.realpath(uri.removeprefix("file:"))
            if uri.startswith("file:")
            else uri
        )

    output_prefixes = tuple(
        f"{resolve_path(f'{output_dir}/{table}')}/"
        for name in Shop._fields
        for table in (f"shop_{name}.parquet", f"removed_{name}")
    )
    for df in shop:
        sample_files = {
            path.rpartition("/")[0]: path for path in df.inputFiles()
        }.values()
        if any(
            f"{resolve_path(unquote(path))}/".startswith(output_prefixes)
            for path in sample_files
        ):
            raise InputError(
                "The repaired tables would replace the given ones; use two folders."
            )


def _apply_repair_rules(
    shop: Shop, scratch: ScratchSpace
) -> dict[str, _ValidationResult]:
    """Identify suspect rows by key, then apply the repair rules to those rows only."""
    spark = shop.orders.sparkSession

    def materialize_all(*tables: DataFrame) -> list[DataFrame]:
        return list(run_concurrently(spark, tables, scratch.keep).values())

    def validate_tables(
        **splits: tuple[DataFrame, DataFrame],
    ) -> list[_ValidationResult]:
        def validate_table(name: str) -> _ValidationResult:
            return _validate_and_deduplicate(
                *splits[name], getattr(shop, name).columns, PRIMARY_KEYS[name], scratch
            )

        return list(run_concurrently(spark, splits, validate_table).values())

    customers, orders, items, products = map(_flag_invalid_values, shop)
    # Duplicate composite keys share a hash, so check the hash to reduce the shuffle size.
    items = items.withColumn("_hash", F.xxhash64(*PRIMARY_KEYS["order_items"]))
    suspect_customer_ids, suspect_product_ids, duplicate_hashes = materialize_all(
        checks.find_suspect_keys(customers, _get_retained_rows(orders), "customer_id"),
        checks.find_suspect_keys(products, _get_retained_rows(items), "product_id"),
        checks.find_duplicate_keys(_get_retained_rows(items), "_hash").select("_hash"),
    )
    customers, products = validate_tables(
        customers=_split(customers, suspect_customer_ids),
        products=_split(products, suspect_product_ids),
    )
    missing_customer_ids, missing_product_ids = materialize_all(
        _find_missing_keys(suspect_customer_ids, customers),
        _find_missing_keys(suspect_product_ids, products),
    )

    at_risk = F.col("_at_risk")
    orders = _flag_at_risk_rows(orders, missing_customer_ids)
    items = _flag_at_risk_rows(items, missing_product_ids, duplicate_hashes)
    suspect_order_ids = scratch.keep(
        checks.find_suspect_keys(
            orders, items, "order_id", needs_child=True, at_risk=at_risk
        )
    )
    items = _flag_at_risk_rows(items, suspect_order_ids)
    orders, items = validate_tables(
        orders=_split(orders, suspect_order_ids),
        order_items=(items.where(~at_risk), items.where(at_risk)),
    )
    orders = _remove_by_key(orders, missing_customer_ids, "orphan", scratch)
    items = _remove_by_key(items, missing_product_ids, "orphan", scratch)
    items = _remove_orphans(items, orders, suspect_order_ids, "orphan", scratch)
    orders = _remove_orphans(orders, items, suspect_order_ids, "no_items", scratch)
    return dict(zip(Shop._fields, (customers, orders, items, products)))


def _get_retained_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.isnull("outcome")).drop("outcome")


def _get_removed_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.isnotnull("outcome"))


def _flag_invalid_values(rows: DataFrame) -> DataFrame:
    """Add the row-level validation ``outcome`` (null if valid); flag failures as ``_at_risk``."""
    columns = rows.columns
    has_null = F.array_contains(
        F.array(*[F.isnull(c) for c in columns if c in NOT_NULL_COLUMNS]), True
    )
    outcome = F.when(has_null, "null_value")
    if "price" in columns:
        outcome = outcome.when(F.col("price") <= 0, "invalid_price")
    return rows.withColumns({"outcome": outcome, "_at_risk": outcome.isNotNull()})


def _flag_at_risk_rows(rows: DataFrame, *key_tables: DataFrame) -> DataFrame:
    """Also set ``_at_risk`` on rows with a Bloom filter match in any single-column key table."""
    for keys in key_tables:
        flagged_df = flag_bloom_matches(
            rows, keys, normalize_join_key(*keys.columns), "_match"
        )
        rows = flagged_df.withColumn(
            "_at_risk", F.col("_at_risk") | F.col("_match")
        ).drop("_match")
    return rows


def _split(rows: DataFrame, suspect_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches of single-column ``suspect_keys``."""
    key = normalize_join_key(*suspect_keys.columns)
    return bloom_anti_join(rows, suspect_keys, key), bloom_semi_join(
        rows, suspect_keys, key
    )


def _validate_and_deduplicate(
    valid_df: DataFrame,
    suspect_df: DataFrame,
    columns: list[str],
    key_columns: list[str],
    scratch: ScratchSpace,
) -> _ValidationResult:
    """Remove invalid rows from ``suspect_df``, then keep the row that sorts first for each key."""
    # Materialize first so the generated IDs that distinguish identical rows are stable.
    numbered_df = scratch.keep(
        suspect_df.select(
            *columns, "outcome", F.monotonically_increasing_id().alias("row")
        )
    )
    nulls_last_key = F.struct(
        *[field for name in columns for field in (F.isnull(name), name)], "row"
    )
    first_row_ids = (
        _get_retained_rows(numbered_df)
        .groupBy(*key_columns)
        .agg(F.when(F.count("*") > 1, F.min(nulls_last_key).row).alias("least"))
        .where(F.isnotnull("least"))
    )
    duplicate_outcome = F.when(F.col("row") != F.col("least"), "duplicate")
    classified_df = scratch.keep(
        lookup_join(numbered_df, first_row_ids, *key_columns, how="left").select(
            *columns, F.coalesce("outcome", duplicate_outcome).alias("outcome")
        )
    )
    return _ValidationResult(
        valid_df.select(*columns),
        _get_retained_rows(classified_df),
        _get_removed_rows(classified_df),
    )


def _find_missing_keys(suspect_keys: DataFrame, table: _ValidationResult) -> DataFrame:
    """Return the ``suspect_keys`` that have no match in ``table.still_in``."""
    (key,) = suspect_keys.columns
    retained_keys = table.still_in.select(
        normalize_join_key(key).alias(key), F.lit(True).alias("found")
    )
    key_counts = (
        union_all([suspect_keys, retained_keys])
        .groupBy(key)
        .agg(F.count("found").alias("num_rows"))
    )
    return key_counts.where(F.col("num_rows") == 0).select(key)


def _remove_by_key(
    table: _ValidationResult, keys: DataFrame, outcome: str, scratch: ScratchSpace
) -> _ValidationResult:
    """Remove the ``still_in`` rows matching single-column ``keys``, tagged with ``outcome``."""
    outcomes = keys.withColumn("outcome", F.lit(outcome))
    classified_df = scratch.keep(
        lookup_join(table.still_in, outcomes, *keys.columns, how="left")
    )
    return _ValidationResult(
        table.sound,
        _get_retained_rows(classified_df),
        table.removed.unionByName(_get_removed_rows(classified_df)),
    )


def _remove_orphans(
    table: _ValidationResult,
    related_table: _ValidationResult,
    suspect_keys: DataFrame,
    outcome: str,
    scratch: ScratchSpace,
) -> _ValidationResult:
    """Remove the ``still_in`` rows unmatched in ``related_table.still_in``, tagged with ``outcome``.

    The single-column ``suspect_keys`` must contain every unmatched key.
    """
    return _remove_by_key(
        table,
        scratch.keep(_find_missing_keys(suspect_keys, related_table)),
        outcome,
        scratch,
    )
