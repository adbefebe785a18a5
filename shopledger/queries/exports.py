"""Queries that clean the raw export and audit rejected rows, conflicts and missing translations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import cleaning, estimates, export_audit
from shopledger.plans import clean_layer
from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.dataset import RAW_SCHEMAS, Dataset
from shopledger.sources.scratch import create_scratch_folder


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unique customer, with the location from their first checkout record."""
    return cleaning.clean_customers(Dataset(spark, data_dir)["raw_customers"])


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map orders to unique customers, dropping those that lack a customer or a valid timestamp."""
    dataset = Dataset(spark, data_dir)
    return cleaning.clean_orders(dataset["raw_orders"], dataset["raw_customers"])


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order items, dropping those with an unparseable or non-positive price."""
    return cast_decimals_to_double(
        cleaning.clean_order_items(Dataset(spark, data_dir)["raw_order_items"])
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their English category, falling back to the raw name if untranslated."""
    dataset = Dataset(spark, data_dir)
    return cleaning.clean_products(
        dataset["raw_products"], dataset["category_translation"]
    )


def etl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen summary counts from a dry run of cleaning the export."""
    return cleaning.compute_cleaning_summary(Dataset(spark, data_dir).export())


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected raw row with its table, line, rejection reason and invalid field."""
    dataset = Dataset(spark, data_dir)
    return clean_layer.quarantine_rejected_rows(
        dataset["raw_customers"],
        dataset["raw_orders"],
        dataset["raw_order_items"],
        create_scratch_folder(spark),
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untranslated category names, with the products and item value they affect."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        export_audit.find_untranslated_categories(
            dataset["raw_products"],
            dataset["category_translation"],
            dataset["raw_order_items"],
        )
    )


def customer_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting states, showing the retained and the most frequent state."""
    return export_audit.customer_location_conflicts(
        Dataset(spark, data_dir)["raw_customers"]
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unique customer IDs into identity groups linked by shared checkout IDs."""
    return export_audit.customer_identity_groups(
        Dataset(spark, data_dir)["raw_customers"]
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing and padded values, max length and approximate cardinality."""
    dataset = Dataset(spark, data_dir)
    return estimates.profile_raw_tables({name: dataset[name] for name in RAW_SCHEMAS})
