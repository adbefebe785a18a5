"""Analysis jobs on the typed tables: data quality checks, sales KPIs and customer analysis.

Each job overwrites its result tables under ``output_dir`` and leaves its inputs unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopledger.model import Shop
from shopledger.operators import checks, kpis
from shopledger.operators import customers as behaviour
from shopledger.operators.sales import Sales
from shopledger.sources.literals import create_literal_df
from shopledger.sources.parquet import write_table, write_tables


def run_data_checks(shop: Shop, output_dir: str) -> DataFrame:
    """Write each check's violations, then write and return a summary of their counts.

    The summary includes each table's row count as ``rows_<table>``. Violations never fail the job.
    """
    violations = checks.run_standard_checks(shop)
    observations = {name: Observation() for name in violations}
    count = F.count("*").alias("rows")
    write_tables(
        {
            name: df.observe(observations[name], count)
            for name, df in violations.items()
        },
        output_dir,
    )
    counts = [
        (name, observation.get["rows"]) for name, observation in observations.items()
    ]
    counts_df = create_literal_df(
        shop.orders.sparkSession, "check_name string, num_rows bigint", counts
    )
    table_sizes = checks.count_rows(
        {f"rows_{name}": df for name, df in shop._asdict().items()}
    )
    return write_table(counts_df.union(table_sizes), output_dir, "summary")


def run_core_kpis(
    sales: Sales, products: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write and return the six sales KPI tables."""
    sales = sales.shared()
    results = {
        "total_revenue": kpis.total_revenue(sales),
        "monthly_revenue": kpis.compute_monthly_revenue(sales),
        "monthly_orders": kpis.count_monthly_orders(sales),
        "category_revenue": kpis.category_revenue(sales, products),
        "monthly_aov": kpis.compute_monthly_aov(sales),
        "non_delivered_by_status": kpis.summarize_non_delivered_by_status(sales),
    }
    return write_tables(results, output_dir)


def run_customer_analysis(
    sales: Sales, customers: DataFrame, products: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write and return the six customer behaviour tables."""
    sales = sales.shared()
    results = {
        "repeat_customers": behaviour.count_customers_by_type(sales),
        "top_customers": behaviour.get_top_customers(sales),
        "lapsed_customers_by_state": behaviour.count_lapsed_customers_by_state(
            sales, customers
        ),
        "aov_growth_customers": behaviour.find_aov_growth_customers(sales),
        "last_month_growth_customers": behaviour.find_last_month_growth_customers(
            sales
        ),
        "dominant_category_customers": behaviour.dominant_category_customers(
            sales, products
        ),
    }
    return write_tables(results, output_dir)
