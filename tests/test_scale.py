"""Test query scalability: hot keys are split across tasks, and scans and shuffles are bounded."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopledger.cli import STREAMS
from shopledger.learning.categories import predict_categories
from shopledger.learning.recommendations import recommend_products
from shopledger.model import PRODUCT_MEASURES, SHOP_TABLES, Shop
from shopledger.operators.sales import Sales
from shopledger.plans import reporting
from shopledger.plans.repair import repair_shop
from shopledger.queries import get_all_queries, sales
from shopledger.sources.dataset import RAW_SCHEMAS, SCHEMAS, Dataset
from shopledger.sources.literals import create_literal_df
from tests.small_shop import build_shop
from tests.support import assert_rows, collect_rows, settings

QUERIES = get_all_queries()
# Lower Spark's thresholds so that small tables are planned and partitioned like large ones.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
# For each scenario, the columns where a single hot key accounts for a third of the table's rows.
SKEWED_COLUMNS = {
    "popular ids": {
        "shop_orders": ["customer_id"],
        "shop_order_items": ["order_id", "product_id"],
        "order_changes": ["order_id"],
        "raw_customers": ["customer_unique_id"],
        "raw_orders": ["customer_id", "order_id"],
        "raw_order_items": ["order_id", "product_id"],
    },
    "repeated keys": {
        "shop_customers": ["customer_id"],
        "shop_orders": ["order_id"],
        "shop_products": ["product_id"],
        "raw_customers": ["customer_id"],
        "raw_products": ["product_id"],
    },
    "both sides": {
        "shop_customers": ["customer_id"],
        "shop_orders": ["customer_id", "order_id"],
        "shop_order_items": ["order_id", "product_id"],
        "shop_products": ["product_id"],
    },
}
# For each scenario, the queries that join, group or sort by one of its skewed columns.
SKEW_SENSITIVE_QUERIES = {
    "popular ids": [
        "category_revenue",
        "customer_location_conflicts",
        "customer_segments",
        "etl_summary",
        "kpi_cube",
        "order_status_history",
        "price_outliers",
        "product_recommendations",
        "products_bought_together",
        "quarantine_rejected_rows",
        "replace_order_items",
        "repurchase_gaps",
        "run_customer_analysis",
        "sample_orders_by_state",
        "stream_customer_activity",
        "stream_item_files",
        "upsert_orders",
    ],
    "repeated keys": [
        "clean_orders",
        "customer_identity_groups",
        "export_workbook",
        "kpi_summary",
        "restate_monthly_kpis",
        "run_data_checks",
        "stream_monthly_revenue",
        "total_revenue",
    ],
    "both sides": [
        "cancellation_risk",
        "category_revenue",
        "daily_orders_forecast",
        "kpi_reconciliation",
        "lapse_prediction",
        "monthly_kpis",
        "monthly_kpis_as_of",
        "repair_loaded_layer",
        "state_summary",
    ],
}
# Without skew, a task reads 3% of its stage's rows. A hot key sends it a third of one join side.
MAX_TASK_SHARE = 0.135
# Smaller stages hold aggregates per month, state or category, which do not grow with the input.
MIN_STAGE_ROWS = 10_000


@pytest.fixture(scope="module")
def hot_dir(request, large_sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    for name in SCHEMAS:
        table = pq.read_table(Path(large_sample_dir) / f"{name}.parquet")
        for offset, column in enumerate(SKEWED_COLUMNS[request.param].get(name, [])):
            is_hot = pa.array(np.arange(len(table)) % 3 == offset)
            values = pc.if_else(is_hot, table[column][len(table) // 2], table[column])
            table = table.set_column(table.column_names.index(column), column, values)
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(8):
            pq.write_table(
                table[part::8], data_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(data_dir)


@pytest.fixture
def task_ends(spark, event_log_dir):
    """Return a function that runs an action and collects its task-end events."""
    wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def capture_events(action):
        wait_for_events()
        with next(event_log_dir.glob("[!.]*")).open("rb") as log:
            log.seek(0, 2)
            action()
            wait_for_events()
            events = [
                json.loads(line) for line in log if b'"SparkListenerTaskEnd"' in line
            ]
        return [event for event in events if "Task Metrics" in event]

    return capture_events


@pytest.fixture
def rows_read(task_ends):
    """Return a function that runs an action and counts the input rows it scans."""

    def measure(action):
        events = task_ends(action)
        return sum(
            event["Task Metrics"]["Input Metrics"]["Records Read"] for event in events
        )

    return measure


@pytest.fixture
def shuffled_rows(spark, task_ends, monkeypatch):
    """Return a function that runs a query and lists shuffle records read per task, by stage."""
    monkeypatch.setattr("shopledger.sources.replay.LINES_PER_PART", 100)

    def measure(build_df):
        stages = {}
        with settings(spark, SCALED_DOWN_CONF):
            for event in task_ends(
                lambda: build_df().write.format("noop").mode("overwrite").save()
            ):
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                stages.setdefault(event["Stage ID"], []).append(records_read)
        return list(stages.values())

    return measure


@pytest.fixture
def largest_task_share(shuffled_rows):
    """Return a function that measures the largest share of a large stage's rows read by one task."""

    def measure(build_df):
        large_stages = [
            tasks for tasks in shuffled_rows(build_df) if sum(tasks) >= MIN_STAGE_ROWS
        ]
        assert large_stages, "No stage was large enough to measure."
        return max(max(tasks) / sum(tasks) for tasks in large_stages)

    return measure


@pytest.mark.parametrize(
    ("hot_dir", "name"),
    [
        (scenario, name)
        for scenario, names in SKEW_SENSITIVE_QUERIES.items()
        for name in names
    ],
    indirect=["hot_dir"],
)
def test_hot_keys_do_not_cause_task_skew(spark, hot_dir, largest_task_share, name):
    assert largest_task_share(lambda: QUERIES[name](spark, hot_dir)) < MAX_TASK_SHARE


def test_hot_product_is_scored_across_tasks(
    spark, tmp_path, largest_task_share, monkeypatch
):
    monkeypatch.setattr("shopledger.learning.categories.SHARE_ROWS", 100)
    is_hot = F.col("id") % 3 == 0
    products = spark.range(30_000, numPartitions=8).select(
        F.col("id").alias("line_no"),
        F.when(is_hot, "hot").otherwise(F.col("id").cast("string")).alias("product_id"),
        F.when(is_hot, "hot")
        .otherwise(F.expr("string(id % 20)"))
        .alias("product_category_name"),
        *[F.expr("string(id % 20 + 1)").alias(name) for name in PRODUCT_MEASURES],
    )
    assert (
        largest_task_share(lambda: predict_categories(products, str(tmp_path)))
        < MAX_TASK_SHARE
    )


@pytest.mark.parametrize("hot_dir", ["popular ids"], indirect=True)
def test_plain_join_remains_skewed(spark, hot_dir, largest_task_share, monkeypatch):
    monkeypatch.setattr("shopledger.operators.joins._as_bytes", F.col)
    share = largest_task_share(lambda: QUERIES["category_revenue"](spark, hot_dir))
    assert share > 2 * MAX_TASK_SHARE


@pytest.mark.parametrize(
    "name",
    ["clean-orders", "customer-activity", "daily-status-counts", "monthly-revenue"],
)
def test_small_micro_batch_does_not_rescan_history(
    spark, sample_dir, tmp_path, task_ends, name
):
    job, stream_tables, static_tables = STREAMS[name]
    source = Dataset(spark, sample_dir)
    landing = Dataset(spark, str(tmp_path))

    def measure_batch(start, end):
        for table in stream_tables:
            Path(landing.path(table)).mkdir(exist_ok=True)
            batch = pq.read_table(source.path(table))[start:end]
            pq.write_table(batch, f"{landing.path(table)}/{start}.parquet")
        inputs = [landing.stream(table, 1) for table in stream_tables] + [
            source[t] for t in static_tables
        ]
        events = task_ends(lambda: job(spark, str(tmp_path / "job")).run(*inputs))
        return sum(
            event["Task Metrics"]["Input Metrics"]["Records Read"] for event in events
        )

    first_reads = measure_batch(0, 100)
    _ = measure_batch(200, None)
    last_reads = measure_batch(100, 200)
    # Allow for differences between the two 100-row batches and for rereading daily or monthly totals.
    result = job(spark, str(tmp_path / "job")).read()
    assert (
        0
        < last_reads
        <= first_reads
        + 100
        + (0 if "customer_id" in result.columns else result.count())
    )


@pytest.mark.parametrize(
    "name",
    [
        "dominant_category_customers",
        "frequent_category_sets",
        "top_categories_by_state",
    ],
)
def test_items_out_of_scope_are_shuffled_only_once(
    spark, tmp_path, shuffled_rows, name
):
    data = Dataset(spark, str(tmp_path))
    shop = build_shop(spark)
    orphan_items = spark.range(30_000).selectExpr(
        "string(id)", "1", "'p1'", "CAST(1 AS decimal(18,2))"
    )
    data.write_shop(shop._replace(order_items=shop.order_items.union(orphan_items)))
    assert (
        sum(map(sum, shuffled_rows(lambda: QUERIES[name](spark, data.folder)))) < 31_000
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("kpi_summary", 2),
        ("monthly_kpis", 2),
        ("kpi_reconciliation", 4),
        ("etl_summary", 6),
    ],
)
def test_summary_scans_each_table_once_per_key(spark, sample_dir, capsys, name, scans):
    QUERIES[name](spark, sample_dir).explain()
    assert capsys.readouterr().out.count("FileScan") == scans


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    sales.monthly_revenue(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(order_date,2017-01-01T00:00)" in plan
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,price:decimal(18,2)>" in plan


def make_valid_shop(spark, size):
    """Build a valid shop where each customer has one order for one distinct product."""
    columns = {
        "customers": ["id", "'alto'", "'SP'"],
        "orders": ["id", "id", "TIMESTAMP_NTZ '2017-03-01'", "'delivered'"],
        "order_items": ["id", "1", "id", "CAST(1 AS decimal(18,2))"],
        "products": ["id", "'tea'"],
    }
    ids = spark.range(size).selectExpr("string(id) AS id")
    names = {
        name: [field.name for field in table.fields]
        for name, table in SHOP_TABLES.items()
    }
    return Shop(
        **{name: ids.selectExpr(*columns[name]).toDF(*names[name]) for name in columns}
    )


def make_invalid_shop(spark, size):
    """Build a valid shop, then drop customer 1 and product 3 and duplicate order 2."""
    shop = make_valid_shop(spark, size)
    return shop._replace(
        customers=shop.customers.where("customer_id != '1'"),
        orders=shop.orders.union(shop.orders.where("order_id = '2'")),
        products=shop.products.where("product_id != '3'"),
    )


def test_recommendation_candidate_fan_out_is_bounded_per_task(
    spark, tmp_path, task_ends
):
    items = spark.range(4_000).selectExpr(
        "string(id % 1000) AS order_id", "string(pmod(hash(id), 2400)) AS product_id"
    )
    products = spark.range(2_400).selectExpr(
        "string(id) AS product_id", "string(id % 100) AS category"
    )
    purchases = Sales(make_valid_shop(spark, 1_000).orders, items)
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        events = task_ends(
            lambda: recommend_products(purchases, products, str(tmp_path))
        )
    assert spark.read.parquet(str(tmp_path / "suggestions")).count() == 10_000
    rows_added_per_task = [
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        - metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in (event["Task Metrics"] for event in events)
    ]
    # More than 50 candidate products are scored for each of the 1,000 customers.
    assert max(rows_added_per_task) < 10_000


def test_small_load_shuffles_mostly_existing_keys(spark, tmp_path, shuffled_rows):
    size, data = 10_000, Dataset(spark, str(tmp_path))
    data.write_shop(make_valid_shop(spark, size))
    export_rows = {"raw_order_items": [(1, "7", "1", "unlisted", "5.00", "0")]}
    for name in RAW_SCHEMAS:
        create_literal_df(
            spark, SCHEMAS[name], export_rows.get(name, [])
        ).write.parquet(data.path(name))
    load = cache(lambda: QUERIES["load_export"](spark, data.folder))
    # Before and after the load: six key columns for the checks, and five steps for the KPIs.
    assert sum(map(sum, shuffled_rows(load))) < 23 * size
    metrics = {metric: values for metric, *values in load().collect()}
    assert metrics["revenue"] == [size, size + 4]
    assert metrics["rows_order_items"] == [size, size]
    assert metrics["items_without_product"] == [0, 1]


def test_load_does_not_rescan_tables_per_check(spark, tmp_path, rows_read):
    size, data = 10_000, Dataset(spark, str(tmp_path))
    data.write_shop(make_invalid_shop(spark, size))
    for name in RAW_SCHEMAS:
        create_literal_df(spark, SCHEMAS[name]).write.parquet(data.path(name))
    load = cache(lambda: QUERIES["load_export"](spark, data.folder))
    # Four tables are written and read back. Before and after the load: six key columns, four
    # scans for suspect rows, four counts, and three scans for the KPIs.
    assert rows_read(load) < 45 * size
    metrics = {metric: values for metric, *values in load().collect()}
    for check in [
        "orders_without_customer",
        "duplicate_orders",
        "items_without_product",
    ]:
        assert metrics[check] == [1, 1]


def test_repair_shuffles_mostly_keys_of_valid_rows(spark, tmp_path, task_ends):
    size = 10_000
    shop = make_valid_shop(spark, size)
    shop = shop._replace(
        customers=shop.customers.where("customer_id != '1'"),
        orders=shop.orders.union(shop.orders.where("order_id = '2'")),
        products=shop.products.where("product_id != '3'"),
    )
    with settings(spark, SCALED_DOWN_CONF):
        tasks = [
            event["Task Metrics"]
            for event in task_ends(lambda: repair_shop(shop, str(tmp_path)))
        ]
    removed = spark.read.parquet(str(tmp_path / "removed_orders")).select(
        "order_id", "outcome"
    )
    assert dict(removed.collect()) == {"1": "orphan", "2": "duplicate", "3": "no_items"}
    # Four hash columns are shuffled, then six key columns for the repair and again to validate it.
    assert (
        sum(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 17 * size
    )
    # Each of the four tables is written as a staging copy and as the result.
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) < 9 * size


def test_repair_does_not_copy_tables_or_rescan_per_rule(spark, tmp_path, task_ends):
    size = 10_000
    data = Dataset(spark, str(tmp_path / "given"))
    data.write_shop(make_invalid_shop(spark, size))
    events = task_ends(lambda: repair_shop(data.shop(), str(tmp_path / "repaired")))
    tasks = [event["Task Metrics"] for event in events]
    # Input scans: seven key columns, and each table once for suspect and once for valid rows.
    # Output scans: six key columns and the dates for validation, and four tables for the report.
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 27 * size
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) < 5 * size


def test_shared_sales_do_not_rescan_orders_from_other_years(
    spark, messy_dir, rows_read
):
    data = Dataset(spark, messy_dir)
    shared = data.sales().shared()
    year_order_count = data["shop_orders"].where(shared.scope.in_year()).count()
    assert (
        rows_read(shared.orders.collect)
        <= year_order_count
        < data["shop_orders"].count()
    )
    assert_rows(shared.orders, collect_rows(data.sales().orders))


def test_pipeline_builds_charts_from_stored_kpis(
    spark, messy_dir, tmp_path, rows_read, monkeypatch
):
    refresh = reporting.refresh_dashboard
    dashboard = {}
    read_counts = []

    def refresh_spy(*args, **kwargs):
        read_counts.append(
            rows_read(lambda: dashboard.update(refresh(*args, **kwargs)))
        )

    monkeypatch.setattr(reporting, "refresh_dashboard", refresh_spy)
    QUERIES["raw_to_reports"](spark, messy_dir)
    published = Sales(spark.table("orders"), spark.table("order_items"))
    for name, expected in refresh(
        published, spark.table("products"), str(tmp_path)
    ).items():
        assert dashboard[name].dtypes == expected.dtypes
        assert_rows(
            dashboard[name], collect_rows(expected), ordered=name.endswith("month")
        )
    # The KPI cards read the year's orders; the charts read one row per month or category.
    year_order_count = published.all_orders.where(published.scope.in_year()).count()
    category_count = spark.table("products").select("category").distinct().count()
    assert read_counts[0] <= year_order_count + 3 * 12 + category_count
