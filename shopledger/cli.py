"""Clean, check and analyse an online shop's data with Spark."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopledger.learning import (
    cancellation,
    categories,
    forecast,
    lapse,
    recommendations,
    segments,
)
from shopledger.model import DEFAULT_SCOPE, RawExport, Scope
from shopledger.operators.checks import count_rows
from shopledger.operators.sales import filter_purchases
from shopledger.plans import analysis, clean_layer, reporting, workflow
from shopledger.plans.loads import ShopStore, load_and_report
from shopledger.plans.mart import build_sales_mart
from shopledger.plans.repair import repair_shop
from shopledger.plans.restatement import RestatedKpis
from shopledger.queries import get_all_queries
from shopledger.session import session_builder
from shopledger.sources import csv_tables, inbox, raw_files
from shopledger.sources.dataset import Dataset
from shopledger.sources.parquet import write_table
from shopledger.streaming.ingest import CleanOrders, ItemFileIngestJob
from shopledger.streaming.sales import CustomerActivity, MonthlyRevenue
from shopledger.streaming.status import CurrentOrders, DailyStatusCounts, OverdueOrders

CommandOutput = DataFrame | Mapping[str, DataFrame]

# Job name -> (job class, streaming source tables, static tables).
STREAMS = {
    "clean-orders": (CleanOrders, ["raw_orders"], ["raw_customers"]),
    "customer-activity": (CustomerActivity, ["shop_orders"], []),
    "monthly-revenue": (MonthlyRevenue, ["shop_orders", "shop_order_items"], []),
    "current-orders": (CurrentOrders, ["order_changes"], ["shop_orders"]),
    "daily-status-counts": (DailyStatusCounts, ["order_changes"], []),
    "overdue-orders": (OverdueOrders, ["order_changes"], []),
}
MODELS: dict[str, Callable[[Dataset, str, Scope], DataFrame]] = {
    "segments": lambda dataset, path, scope: segments.segment_customers(
        dataset.sales(scope), path
    ),
    "lapse": lambda dataset, path, scope: lapse.predict_churn(
        dataset["shop_orders"], path, scope
    ),
    "cancellation": lambda dataset, path, scope: cancellation.predict_cancellations(
        dataset.shop(), path, scope
    ),
    "forecast": lambda dataset, path, scope: forecast.forecast_daily_orders(
        filter_purchases(dataset["shop_orders"], scope.status),
        dataset["shop_customers"],
        path,
        scope.end,
    ),
    "categories": lambda dataset, path, _: categories.predict_categories(
        dataset["raw_products"], path
    ),
    "recommendations": lambda dataset, path, scope: recommendations.recommend_products(
        dataset.sales(scope), dataset["shop_products"], path
    ),
}


def run(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Clean, publish, check, analyse and report. Resumes an interrupted run."""
    return workflow.raw_to_reports(
        spark,
        args.raw,
        args.output,
        _build_scope(args),
        dict(args.file),
        args.multi_line,
        args.set_aside,
    )


def clean(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Clean the five raw CSV files into four CSV tables."""
    return clean_layer.build_clean_layer(
        spark, args.raw, args.output, dict(args.file), args.multi_line, args.set_aside
    )


def quarantine(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Quarantine the raw rows rejected during cleaning, with their rejection reasons."""
    export = _read_export(spark, args, keep_text=True)
    rejected_df = clean_layer.quarantine_rejected_rows(
        export.customers, export.orders, export.order_items, args.output
    )
    return rejected_df.groupBy("source_table", "reason").count()


def publish(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Load the four clean CSV tables into a dataset folder of typed tables."""
    published = clean_layer.publish_clean_layer(
        spark, args.clean, args.output, args.multi_line
    )
    if args.database:
        clean_layer.register_in_catalog(spark, args.output, args.database)
    return count_rows(published._asdict())


def check(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Run the data quality checks and save the results."""
    return analysis.run_data_checks(Dataset(spark, args.data).shop(), args.output)


def repair(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Write a dataset that passes all checks, and save the rejected rows with their reasons."""
    return repair_shop(Dataset(spark, args.data).shop(), args.output)


def mart(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Write sales facts with customer, product and date dimensions."""
    return build_sales_mart(Dataset(spark, args.data).shop(), args.output)


def kpis(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Compute the six sales KPI tables."""
    dataset = Dataset(spark, args.data)
    return analysis.run_core_kpis(
        dataset.sales(_build_scope(args)), dataset["shop_products"], args.output
    )


def customers(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Compute the six customer behaviour tables."""
    dataset = Dataset(spark, args.data)
    return analysis.run_customer_analysis(
        dataset.sales(_build_scope(args)),
        dataset["shop_customers"],
        dataset["shop_products"],
        args.output,
    )


def dashboard(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Refresh the datasets for the dashboard's cards and charts."""
    dataset = Dataset(spark, args.data)
    return reporting.refresh_dashboard(
        dataset.sales(_build_scope(args)), dataset["shop_products"], args.output
    )


def workbook(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Export the order-level sheet, the state summary and the data dictionary as CSV."""
    dataset = Dataset(spark, args.data)
    return reporting.export_workbook(
        dataset.sales(_build_scope(args)), dataset["shop_customers"], args.output
    )


def load(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Incrementally merge a raw export into the existing tables in the output folder."""
    export = _read_export(spark, args)
    store = ShopStore(spark, args.output)
    if args.start_from:
        store.start_from(**Dataset(spark, args.start_from).shop()._asdict())
    results = {}
    if args.report:
        results["report"] = load_and_report(
            store, export, args.output, _build_scope(args)
        )
    else:
        store.load_export(export)
    if args.publish:
        Dataset(spark, args.publish).write_shop(store.shop())
    return results | {
        "changes": store.rows.last_written().groupBy("table_name", "action").count()
    }


def restate(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Restate the stored monthly KPIs from the order status change feed."""
    dataset = Dataset(spark, args.data)
    restated_kpis = RestatedKpis(dataset.sales(_build_scope(args)), args.output)
    restated_kpis.apply(dataset["order_changes"])
    return restated_kpis.read()


def stream(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Run a streaming job that updates a table as Parquet files land in a dataset's tables."""
    dataset = Dataset(spark, args.data)
    job_class, streaming_tables, static_tables = STREAMS[args.job]
    return job_class(spark, args.output, args.interval, _build_scope(args)).run(
        *[dataset.stream(name, args.files_per_batch) for name in streaming_tables],
        *[dataset[name] for name in static_tables],
    )


def ingest(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Ingest item CSV files from a landing folder exactly once."""
    lines_df = inbox.stream_lines(spark, args.inbox, args.files_per_batch)
    return ItemFileIngestJob(spark, args.output, args.interval).run(lines_df)


def train(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Train a model and save its predictions and evaluation metrics."""
    return MODELS[args.model](
        Dataset(spark, args.data), args.output, _build_scope(args)
    )


def query(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Run a predefined query. Use the "queries" command to list them."""
    result_df = get_all_queries()[args.name](spark, args.data)
    return write_table(result_df, args.save, args.name) if args.save else result_df


def sql(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Run Spark SQL on the customers, orders, order_items and products tables."""
    clean_layer.register_tables(spark, args.data)
    return spark.sql(args.statement)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in get_all_queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return 0
    try:
        results = args.action(session_builder().getOrCreate(), args)
    except csv_tables.InputError as error:
        print(error, file=sys.stderr)
        return 1
    tables = results if isinstance(results, Mapping) else {args.command: results}
    for name, df in tables.items():
        print(name)
        df.show(args.rows, truncate=False)
    return 0


def _build_scope(args: Namespace) -> Scope:
    return Scope(args.year, args.status)


def _read_export(
    spark: SparkSession, args: Namespace, keep_text: bool = False
) -> RawExport:
    paths = raw_files.export_paths(args.raw, dict(args.file))
    tables = raw_files.read_raw_tables(
        spark, paths, args.multi_line, args.set_aside, keep_text
    )
    write_table(raw_files.malformed_records(tables), args.output, "malformed_records")
    return raw_files.get_valid_records(tables)


def _table_and_file(text: str) -> tuple[str, str]:
    table, separator, file_name = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected TABLE=FILE")
    return table, file_name


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "raw": {"help": "folder of the five raw CSV files"},
        "clean": {"help": "folder of the four clean CSV tables"},
        "data": {"help": "dataset folder of Parquet tables"},
        "inbox": {"help": "folder in which item CSV files land"},
        "output": {"help": "folder for the results"},
        "job": {"choices": STREAMS},
        "model": {"choices": MODELS},
        "name": {"choices": get_all_queries(), "metavar": "name"},
        "statement": {},
        "--save": {
            "metavar": "FOLDER",
            "help": "keep the result as Parquet below this folder",
        },
        "--database": {"help": "also name the tables in this database of the catalog"},
        "--start-from": {
            "metavar": "DATA",
            "help": "dataset that the first load starts from",
        },
        "--publish": {
            "metavar": "DATA",
            "help": "also write the merged tables as a dataset",
        },
        "--year": {
            "type": int,
            "default": DEFAULT_SCOPE.year,
            "help": "default: %(default)s",
        },
        "--status": {"default": DEFAULT_SCOPE.status, "help": "default: %(default)s"},
        "--rows": {
            "type": int,
            "default": 20,
            "help": "rows to print (default: %(default)s)",
        },
        "--interval": {
            "help": 'keep running, with a batch every "1 minute" or the like'
        },
        "--files-per-batch": {
            "type": int,
            "default": 1_000,
            "help": "default: %(default)s",
        },
        "--multi-line": {
            "action": "store_true",
            "help": "quoted fields may hold line breaks",
        },
        "--set-aside": {
            "action": "store_true",
            "help": "keep malformed records apart and go on",
        },
        "--report": {
            "action": "store_true",
            "help": "compare checks and KPIs before and after",
        },
        "--file": {
            "type": _table_and_file,
            "action": "append",
            "default": [],
            "metavar": "TABLE=FILE",
            "help": "a raw file that is not named TABLE.csv",
        },
    }
    scope_args = ["--year", "--status"]
    trigger_args = ["--interval", "--files-per-batch"]
    reader_args = ["--file", "--multi-line", "--set-aside"]
    command_args = {
        run: ["raw", "output", *reader_args, *scope_args],
        clean: ["raw", "output", *reader_args],
        quarantine: ["raw", "output", *reader_args],
        publish: ["clean", "output", "--database", "--multi-line"],
        check: ["data", "output"],
        repair: ["data", "output"],
        mart: ["data", "output"],
        kpis: ["data", "output", *scope_args],
        customers: ["data", "output", *scope_args],
        dashboard: ["data", "output", *scope_args],
        workbook: ["data", "output", *scope_args],
        load: [
            "raw",
            "output",
            *reader_args,
            "--start-from",
            "--publish",
            "--report",
            *scope_args,
        ],
        restate: ["data", "output", *scope_args],
        stream: ["job", "data", "output", *trigger_args, *scope_args],
        ingest: ["inbox", "output", *trigger_args],
        train: ["model", "data", "output", *scope_args],
        query: ["name", "data", "--save"],
        sql: ["data", "statement"],
    }
    parser = ArgumentParser(prog="shopledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arg_names in command_args.items():
        subparser = subparsers.add_parser(handler.__name__, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        for name in [*arg_names, "--rows"]:
            subparser.add_argument(name, **arg_specs[name])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser
