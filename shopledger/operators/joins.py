"""Skew-resistant join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Maximum number of 64-bit words in the Bloom filter used by ``bloom_semi_join``.
KEY_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` aggregated to few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no later step relies on the join's partitioning. A plain join to an aggregate
    reuses the aggregate's partitioning, which prevents the split. Joining on re-encoded keys
    forces the join to use its own shuffles. Spark can still broadcast a small side.

    Null keys never match. Returns the columns of ``rows``, then the non-key columns of ``lookup``.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = []
    for key, alias in aliases.items():
        is_integral = all(
            isinstance(df.schema[key].dataType, IntegralType) for df in (rows, lookup)
        )
        encode_key = F.bitwise_not if is_integral else _as_bytes
        conditions.append(encode_key(key) == encode_key(alias))
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose key exists in ``other``. The key may be skewed on both sides."""
    return lookup_join(rows, other.select(key).distinct(), key, how="left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or does not exist in ``other``."""
    return lookup_join(rows, other.select(key).distinct(), key, how="left_anti")


def bloom_semi_join(
    history: DataFrame, batch: DataFrame, key: Column | str
) -> DataFrame:
    """Return all rows of ``history`` whose key is in ``batch``, plus possible false positives.

    Use this to prefilter a large history before joining it to a much smaller batch. The batch keys
    are broadcast as a bounded-size Bloom filter, so the history is scanned but not shuffled.
    """
    return _join_bloom_filter(history, batch, key, "left_semi")


def bloom_anti_join(
    history: DataFrame, batch: DataFrame, key: Column | str
) -> DataFrame:
    """Return the rows of ``history`` that ``bloom_semi_join`` excludes."""
    return _join_bloom_filter(history, batch, key, "left_anti")


def flag_bloom_matches(
    history: DataFrame, batch: DataFrame, key: Column | str, flag_column: str
) -> DataFrame:
    """Add ``flag_column`` to ``history``, true for rows that ``bloom_semi_join`` would return.

    Flags can be combined to filter on several keys in a single scan.
    """
    flagged = _join_bloom_filter(history, batch, key, "left").withColumn(
        flag_column, F.isnotnull("_word")
    )
    return flagged.drop("_word", "_bits")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def normalize_join_key(key: str) -> Column:
    """Cast the key to string so it hashes consistently across tables with different key types."""
    return F.col(key).cast("string")


def _join_bloom_filter(
    history: DataFrame, batch: DataFrame, key: Column | str, how: str
) -> DataFrame:
    word_index = F.pmod(F.xxhash64(key), F.lit(KEY_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(key), F.lit(64))
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return history.join(F.broadcast(bloom_filter), may_match, how)


def _as_bytes(key: str) -> Column:
    return normalize_join_key(key).cast("binary")
