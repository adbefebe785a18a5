"""End-to-end jobs run in a scratch directory. To persist their output, use ``shopledger.plans``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.checks import profile_columns
from shopledger.plans import analysis, clean_layer, mart, repair, reporting, workflow
from shopledger.queries.shapes import unpivot_reports, cast_decimals_to_double
from shopledger.sources.csv_tables import write_csv_tables
from shopledger.sources.dataset import Dataset
from shopledger.sources.replay import restore_export
from shopledger.sources.scratch import create_scratch_folder

CARD_TITLES = {
    "revenue": "Revenue",
    "num_orders": "Orders",
    "num_customers": "Customers",
    "aov": "AOV",
}


def build_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-CSV cleaning job on the archived export and return the run summary."""
    scratch_dir = create_scratch_folder(spark)
    restore_export(Dataset(spark, data_dir).export(), f"{scratch_dir}/raw")
    return clean_layer.build_clean_layer(
        spark, f"{scratch_dir}/raw", f"{scratch_dir}/clean", multi_line=True
    )


def publish_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's CSV files into named SQL tables and profile each published column."""
    scratch_dir = create_scratch_folder(spark)
    write_csv_tables(Dataset(spark, data_dir).shop()._asdict(), f"{scratch_dir}/clean")
    published = clean_layer.publish_clean_layer(
        spark, f"{scratch_dir}/clean", f"{scratch_dir}/tables", multi_line=True
    )
    return profile_columns(published._asdict())


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data checks and return violation counts per check and row counts per table."""
    return analysis.run_data_checks(
        Dataset(spark, data_dir).shop(), create_scratch_folder(spark)
    )


def repair_loaded_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the shop tables that passes all checks, and count kept and removed rows."""
    return cast_decimals_to_double(
        repair.repair_shop(
            Dataset(spark, data_dir).shop(), create_scratch_folder(spark)
        )
    )


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales facts with customer, product and date dimensions, and return them joined."""
    return cast_decimals_to_double(
        mart.build_sales_mart(
            Dataset(spark, data_dir).shop(), create_scratch_folder(spark)
        )
    )


def run_core_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six sales KPIs and return all metrics in long format."""
    dataset = Dataset(spark, data_dir)
    results = analysis.run_core_kpis(
        dataset.sales(), dataset["shop_products"], create_scratch_folder(spark)
    )
    results["total_revenue"] = results["total_revenue"].withColumn(
        "period", F.lit("all")
    )
    return unpivot_reports(results, "label")


def run_customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six customer analyses and return all metrics in long format."""
    dataset = Dataset(spark, data_dir)
    results = analysis.run_customer_analysis(
        dataset.sales(),
        dataset["shop_customers"],
        dataset["shop_products"],
        create_scratch_folder(spark),
    )
    return unpivot_reports(results, "subject", "detail")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard datasets and return all displayed metrics in long format."""
    dataset = Dataset(spark, data_dir)
    visuals = reporting.refresh_dashboard(
        dataset.sales(), dataset["shop_products"], create_scratch_folder(spark)
    )
    visuals["card"] = visuals.pop("cards").withColumnsRenamed(CARD_TITLES)
    label = F.when(F.col("report") == "card", F.col("measure")).otherwise(
        F.col("label")
    )
    return unpivot_reports(visuals, "label").select(
        F.col("report").alias("visual"), label.alias("label"), "value"
    )


def export_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workbook's three sheets, and return its state summary."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        reporting.export_workbook(
            dataset.sales(), dataset["shop_customers"], create_scratch_folder(spark)
        )
    )


def raw_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived export's CSV files and return the monthly KPIs."""
    scratch_dir = create_scratch_folder(spark)
    restore_export(Dataset(spark, data_dir).export(), f"{scratch_dir}/raw")
    return cast_decimals_to_double(
        workflow.raw_to_reports(
            spark, f"{scratch_dir}/raw", f"{scratch_dir}/out", multi_line=True
        )
    )
