"""Build the source datasets for the dashboard and the spreadsheet workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.model import SHOP_TABLES, FieldSpec, TableSpec
from shopledger.operators import kpis, reports
from shopledger.operators.sales import Sales
from shopledger.sources.csv_tables import write_csv_tables
from shopledger.sources.literals import create_literal_df
from shopledger.sources.parquet import write_tables
from shopledger.sources.scratch import materialize

WORKBOOK_SHEETS = {
    "order_level": TableSpec(
        grain="One row per order in scope that has items and a known customer.",
        note="A customer who is stored twice doubles their orders here; the data checks list them.",
        fields=(
            FieldSpec("order_id", "string", "The order."),
            FieldSpec("customer_id", "string", "The real customer who placed it."),
            FieldSpec("customer_state", "string", "The state of that customer."),
            FieldSpec(
                "order_date",
                "timestamp_ntz",
                "Time of purchase on the shop's own clock.",
            ),
            FieldSpec(
                "order_value", "decimal(38,2)", "Sum of the order's item prices."
            ),
        ),
    ),
    "state_summary": TableSpec(
        grain="One row per state on the order-level sheet.",
        note="Revenue and orders add up to those of the order-level sheet.",
        fields=(
            FieldSpec(
                "customer_state",
                "string",
                "The state; empty for customers without one.",
            ),
            FieldSpec("revenue", "decimal(38,2)", "Sum of the order values."),
            FieldSpec(
                "num_orders", "bigint", "Number of rows on the order-level sheet."
            ),
            FieldSpec("aov", "double", "Average order value, unrounded."),
        ),
    ),
}


def refresh_dashboard(
    sales: Sales, products: DataFrame, output_dir: str, kpis_dir: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite and return the datasets for the KPI cards and four charts, all in the same scope.

    If ``run_core_kpis`` has written results for the same sales to ``kpis_dir``, the charts reuse
    them instead of recomputing the metrics.
    """
    sales = sales.shared()

    def load_or_compute_kpi(name: str, kpi_df: DataFrame) -> DataFrame:
        if kpis_dir is None:
            return kpi_df
        stored_df = kpi_df.sparkSession.read.schema(kpi_df.schema).parquet(
            f"{kpis_dir}/{name}"
        )
        if "order_month" not in stored_df.columns:
            return stored_df
        # File read order is not guaranteed. One partition is enough to sort at most twelve months.
        return stored_df.coalesce(1).sortWithinPartitions("order_month")

    revenue_by_category = load_or_compute_kpi(
        "category_revenue", kpis.category_revenue(sales, products)
    )
    revenue_by_label = (
        reports.compute_labeled_category_revenue(sales, products, revenue_by_category)
        .groupBy("category_label")
        .agg(F.sum("category_revenue").alias("category_revenue"))
    )
    datasets = {
        "cards": reports.kpi_summary(sales),
        "revenue_by_month": load_or_compute_kpi(
            "monthly_revenue", kpis.compute_monthly_revenue(sales)
        ),
        "orders_by_month": load_or_compute_kpi(
            "monthly_orders", kpis.count_monthly_orders(sales)
        ),
        "aov_by_month": load_or_compute_kpi(
            "monthly_aov", kpis.compute_monthly_aov(sales)
        ),
        "revenue_by_category": revenue_by_label,
    }
    return write_tables(datasets, output_dir)


def export_workbook(sales: Sales, customers: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the three sheets as CSV tables and return the state summary."""
    order_level = materialize(reports.build_order_level_report(sales, customers))
    sheets = {
        "order_level": order_level,
        "state_summary": reports.state_summary(order_level),
        "data_dictionary": data_dictionary(order_level.sparkSession),
    }
    write_csv_tables(sheets, output_dir)
    return sheets["state_summary"]


def data_dictionary(spark: SparkSession) -> DataFrame:
    """List every column of the typed tables and sheets with its description, grain and notes."""
    schema = (
        "table_name string, column_name string, data_type string, meaning string, "
        "grain string, business_note string"
    )
    entries = [
        (name, *field, table.grain, table.note)
        for name, table in (SHOP_TABLES | WORKBOOK_SHEETS).items()
        for field in table.fields
    ]
    return create_literal_df(spark, schema, entries)
