"""Table schemas and business definitions shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.periods import ordered_between

# Valid order statuses, in lifecycle order.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
DELIVERED = "delivered"
FAILED_STATUSES = ("canceled", "unavailable")
FINAL_STATUSES = (DELIVERED, *FAILED_STATUSES)


@dataclass(frozen=True)
class Scope:
    """Reporting filter that selects orders by calendar year and exact status."""

    year: int = 2017
    status: str = DELIVERED

    @property
    def start(self) -> date:
        return date(self.year, 1, 1)

    @property
    def midyear(self) -> date:
        """The first day of the second half of the year."""
        return date(self.year, 7, 1)

    @property
    def end(self) -> date:
        """The exclusive end date: January 1 of the following year."""
        return date(self.year + 1, 1, 1)

    def in_year(self) -> Column:
        return ordered_between(self.start, self.end)

    def has_status(self) -> Column:
        return F.col("order_status") == self.status


DEFAULT_SCOPE = Scope()


class Shop(NamedTuple):
    """The four typed tables. Keys are not enforced; the data quality checks validate them."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    products: DataFrame


# Intended primary key of each table. Order items have no reliable key.
SHOP_KEYS = {"customers": "customer_id", "orders": "order_id", "products": "product_id"}


class RawExport(NamedTuple):
    """The five files of a raw export, with every field read as a string.

    When a result depends on file order, the table needs a ``line_no`` column: any sortable value
    that is unique within the table.
    """

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    category_translation: DataFrame


# Required columns of each export file. All other columns are optional.
REQUIRED_COLUMNS = {
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
    ),
    "orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("order_id", "order_item_id", "product_id", "price"),
    "products": ("product_id", "product_category_name"),
    "category_translation": ("product_category_name", "product_category_name_english"),
}
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


class FieldSpec(NamedTuple):
    name: str
    data_type: str
    meaning: str


class TableSpec(NamedTuple):
    """Definition of a typed table, used to generate its schema and the data dictionary."""

    grain: str
    note: str
    fields: tuple[FieldSpec, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


SHOP_TABLES = {
    "customers": TableSpec(
        grain="One row per real customer.",
        note="A customer who gave several addresses keeps the first one in the export.",
        fields=(
            FieldSpec(
                "customer_id", "string", "The real customer, stable across checkouts."
            ),
            FieldSpec("customer_city", "string", "City, as the customer wrote it."),
            FieldSpec("customer_state", "string", "State, normally a two-letter code."),
        ),
    ),
    "orders": TableSpec(
        grain="One row per order.",
        note="Holds every year and status. Reports count one year of delivered orders.",
        fields=(
            FieldSpec("order_id", "string", "The order."),
            FieldSpec("customer_id", "string", "The real customer who placed it."),
            FieldSpec(
                "order_date",
                "timestamp_ntz",
                "Time of purchase on the shop's own clock.",
            ),
            FieldSpec(
                "order_status",
                "string",
                f"Normally one of: {', '.join(ORDER_STATUSES)}.",
            ),
        ),
    ),
    "order_items": TableSpec(
        grain="One row per unit sold; there is no quantity.",
        note="Revenue is the sum of item prices. Shipping is never revenue.",
        fields=(
            FieldSpec("order_id", "string", "The order that holds the unit."),
            FieldSpec("order_item_id", "int", "Position of the unit in its order."),
            FieldSpec("product_id", "string", "The product sold."),
            FieldSpec("price", "decimal(18,2)", "Price of the unit, without shipping."),
        ),
    ),
    "products": TableSpec(
        grain="One row per product.",
        note="A category that has no translation keeps its name from the export.",
        fields=(
            FieldSpec("product_id", "string", "The product."),
            FieldSpec(
                "category",
                "string",
                "English category name, words joined by underscores.",
            ),
        ),
    ),
}
