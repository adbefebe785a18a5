"""Tests for batch job outputs, idempotency and failure recovery."""

from datetime import datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from shopledger import Dataset, Sales, Scope
from shopledger.operators import checks, cleaning
from shopledger.operators.joins import anti_join
from shopledger.plans import analysis, clean_layer, mart, repair, reporting, workflow
from shopledger.sources.csv_tables import InputError, read_csv, read_shop_csv
from tests.small_export import FILES, write_export
from tests.small_shop import build_shop
from tests.support import assert_rows, collect_rows, table

EXPECTED_SUMMARY = [4, 2, 2, 6, 4, 1, 1, 7, 5, 1, 1, 3, 3, 1, 2]
EXPECTED_MONTHLY_KPIS = [
    ("2017-01", Decimal("12.01"), 1, 12.01),
    ("2017-08", 100, 1, 100),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_build_clean_layer_is_idempotent(spark, tmp_path, output):
    raw_dir = write_export(tmp_path / "raw")
    clean_layer.build_clean_layer(spark, raw_dir, output)
    summary = clean_layer.build_clean_layer(spark, raw_dir, output)

    assert_rows(summary, zip(cleaning.SUMMARY_METRICS, EXPECTED_SUMMARY), ordered=True)
    shop = read_shop_csv(spark, output)
    assert_rows(shop.customers, [("u1", "alto, norte", "SP"), ("u2", None, "XXX")])
    assert_rows(shop.products, [("p1", "home_goods"), ("p2", "novo"), ("p3", None)])
    expected_orders = [
        ("o1", "u1", datetime(2017, 1, 5, 10), "delivered"),
        ("o2", "u1", datetime(2017, 8, 1), "delivered"),
        ("o3", "u2", datetime(2017, 8, 2), "Delivered"),
        ("o6", "u2", datetime(2018, 3, 1), "delivered"),
    ]
    assert_rows(shop.orders, expected_orders)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (None, "does not exist"),
        ("product_id,category\n", "product_category_name"),
        ("", "lacks"),
    ],
)
def test_invalid_input_fails_before_writing_output(
    spark, tmp_path, output, text, message
):
    raw_dir = write_export(tmp_path / "raw", products=text)
    with pytest.raises(InputError, match=message):
        clean_layer.build_clean_layer(spark, raw_dir, output)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("multi_line", [False, True])
def test_malformed_records_fail_job_or_are_quarantined(
    spark, tmp_path, output, multi_line
):
    # The two malformed records are synthetic.
    records = [f'o{i},1,"p",10.00' for i in range(1_000)]
    records[10], records[20] = 'o10,1,"p,10.00', "o20,1,p,1,299.90"
    items_csv = "\n".join(["order_id,order_item_id,product_id,price", *records])
    raw_dir = write_export(
        tmp_path / "raw", order_items=items_csv, products=FILES["products"] + '"'
    )
    with pytest.raises(InputError, match=r"(?s)order_items\.csv.*products\.csv"):
        clean_layer.build_clean_layer(spark, raw_dir, output, multi_line=multi_line)
    assert not (tmp_path / "out").exists()

    summary = clean_layer.build_clean_layer(
        spark, raw_dir, output, None, multi_line, set_aside=True
    )
    assert ("clean_order_items", 998) in collect_rows(summary)
    assert ("order_items", 1_000, 1, 1, 998) in collect_rows(
        spark.read.parquet(f"{output}/record_counts")
    )
    expected = [
        (records[10], "broken_quoting"),
        (records[20], "extra_fields"),
        ('"', "broken_quoting"),
    ]
    assert_rows(
        spark.read.parquet(f"{output}/malformed_records").select("line_text", "reason"),
        expected,
    )


def test_new_file_with_missing_column_preserves_existing_output(
    spark, tmp_path, output
):
    raw_dir = write_export(tmp_path / "raw", order_items=None)
    items_dir = tmp_path / "raw/order_items.csv"
    items_dir.mkdir()
    (items_dir / "1.csv").write_text(FILES["order_items"])
    (items_dir / "2.csv").write_text(
        "price,product_id,order_item_id,order_id\n3,p1,3,o1\n"
    )
    clean_layer.build_clean_layer(spark, raw_dir, output)
    (items_dir / "3.csv").write_text("order_id,order_item_id,product_id\n")
    with pytest.raises(InputError, match="3.csv lacks the columns price"):
        clean_layer.build_clean_layer(spark, raw_dir, output)
    assert read_shop_csv(spark, output).order_items.count() == 6


def test_repair_is_idempotent_and_overwrites_output(spark, messy_dir, tmp_path, output):
    shop = Dataset(spark, messy_dir).shop()
    repaired = Dataset(spark, str(tmp_path / "once"))
    repair.repair_shop(shop, output)
    with pytest.raises(InputError, match="two folders"):
        repair.repair_shop(Dataset(spark, output).shop(), output)
    repaired.write_shop(Dataset(spark, output).shop())
    removed_df = spark.read.parquet(f"{output}/removed_orders").drop("outcome")
    assert_rows(removed_df.union(repaired["shop_orders"]), collect_rows(shop.orders))
    assert_rows(
        repair.repair_shop(repaired.shop(), output).select("outcome"), 4 * [("kept",)]
    )


def test_repair_cascades_removals_only_to_dependent_rows(spark, output):
    day = datetime(2017, 1, 1)
    orders = [
        ("sound", "u1", day, "kept"),
        (None, "u1", day, "null_value"),
        ("undated", "u1", None, "null_value"),
        ("dated once", "u1", None, "null_value"),
        ("dated once", "u2", day, "kept"),
        ("stranger", "nobody", day, "orphan"),
        ("stranger first", "nobody", day, "orphan"),
        ("stranger first", "u1", day, "duplicate"),
        ("unlisted first", "u1", day, "no_items"),
        ("free", "u1", day, "no_items"),
        ("twins", "u1", day, "kept"),
    ]
    items = [
        ("sound", 1, "p1", 5, "kept"),
        ("sound", 2, "gone", 5, "orphan"),
        ("sound", None, "p1", 5, "null_value"),
        (None, 1, "p1", 5, "null_value"),
        ("undated", 1, "p1", 5, "orphan"),
        ("dated once", 1, "p1", 5, "kept"),
        ("stranger", 1, "p1", 5, "orphan"),
        ("stranger first", 1, "p1", 5, "orphan"),
        ("unlisted first", 1, "gone", 5, "orphan"),
        ("unlisted first", 1, "p1", 5, "duplicate"),
        ("free", 1, "p1", 0, "invalid_price"),
        ("twins", 1, "p2", 5, "kept"),
        ("twins", 1, "p2", 5, "duplicate"),
        ("absent", 1, "p2", 5, "orphan"),
        ("absent", 1, "p2", 5, "duplicate"),
    ]
    order_rows = [
        (key, customer, ts and ts.isoformat(), None) for key, customer, ts, _ in orders
    ]
    shop = build_shop(spark)._replace(
        orders=table(spark, "shop_orders", order_rows),
        order_items=table(spark, "shop_order_items", [row[:4] for row in items]),
    )
    repair.repair_shop(shop, output)
    for name, expected in [("orders", orders), ("order_items", items)]:
        valid_df = Dataset(spark, output)[f"shop_{name}"].selectExpr(
            "*", "'kept' AS outcome"
        )
        actual_df = valid_df.unionByName(spark.read.parquet(f"{output}/removed_{name}"))
        assert_rows(actual_df.drop("order_status"), expected)


@pytest.mark.parametrize("folder", ["the shop", "link"])
def test_repair_rejects_output_path_resolving_to_input(spark, tmp_path, folder):
    dataset = Dataset(spark, str(tmp_path / "the shop"))
    dataset.write_shop(build_shop(spark))
    (tmp_path / "link").symlink_to(dataset.folder)
    with pytest.raises(InputError, match="two folders"):
        repair.repair_shop(dataset.shop(), str(tmp_path / folder))
    assert dataset["shop_orders"].count() == 12


def test_mart_is_partitioned_by_year_and_overwritten_on_rerun(spark, tmp_path, output):
    shop = build_shop(spark)
    assert mart.build_sales_mart(shop, output).count() == 13
    assert spark.read.parquet(f"{output}/sales/order_year=2018").count() == 1
    shop_2018 = shop._replace(orders=shop.orders.where("order_id = 'o08'"))
    assert_rows(
        mart.build_sales_mart(shop_2018, output)[["revenue", "category_label"]],
        [(999, "home goods")],
    )
    assert spark.read.parquet(f"{output}/dates").count() == 365


def test_cleaning_refuses_to_overwrite_its_input(spark, tmp_path):
    raw_dir = write_export(tmp_path / "raw")
    with pytest.raises(InputError, match="two folders"):
        clean_layer.build_clean_layer(spark, raw_dir, f"file:{raw_dir}/../raw/")
    assert (tmp_path / "raw" / "orders.csv").read_text() == FILES["orders"]


def test_published_tables_are_typed_and_registered_for_sql(spark, tmp_path, output):
    clean_layer.build_clean_layer(spark, write_export(tmp_path / "raw"), output)
    for _ in range(2):
        clean_layer.publish_clean_layer(spark, output, str(tmp_path / "tables"))
    total = spark.sql("SELECT sum(price) FROM orders JOIN order_items USING (order_id)")
    assert_rows(total, [(Decimal("120.01"),)])

    clean_layer.register_in_catalog(spark, str(tmp_path / "tables"), "shop")
    orders = spark.newSession().table("shop.orders")
    assert orders.count() == 4
    assert (
        orders.schema["order_date"]
        .metadata["comment"]
        .endswith("the shop's own clock.")
    )


def test_each_raw_row_is_quarantined_unchanged_or_cleaned(spark, messy_dir, output):
    export = Dataset(spark, messy_dir).export()
    for _ in range(2):
        clean_layer.quarantine_rejected_rows(*export[:3], output)
    cleaned = cleaning.clean_export(export)
    for name in ["customers", "order_items"]:
        raw_df = getattr(export, name)
        rejected_df = spark.read.parquet(f"{output}/raw_{name}")
        assert rejected_df.select(*raw_df.columns).exceptAll(raw_df).isEmpty()
        assert rejected_df.count() + getattr(cleaned, name).count() == raw_df.count()


def test_check_summary_matches_stored_violation_counts(spark, messy_dir, output):
    summary = dict(
        collect_rows(analysis.run_data_checks(Dataset(spark, messy_dir).shop(), output))
    )
    assert summary == dict(collect_rows(spark.read.parquet(f"{output}/summary")))
    for name in [name for name in summary if not name.startswith("rows_")]:
        assert spark.read.parquet(f"{output}/{name}").count() == summary[name] > 0


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir", "sound keys"])
def test_stored_violations_match_individual_checks_on_full_tables(
    spark, request, output, tables
):
    if tables == "sound keys":
        shop = build_shop(
            spark, [("o1", "u1", None, None, [("p1", 0), ("p2", None), ("p3", 5)])]
        )
    else:
        shop = Dataset(spark, request.getfixturevalue(tables)).shop()
    customers, orders, items, products = shop
    expected = {
        "duplicate_customers": checks.find_duplicate_keys(customers, "customer_id"),
        "duplicate_orders": checks.find_duplicate_keys(orders, "order_id"),
        "duplicate_products": checks.find_duplicate_keys(products, "product_id"),
        "null_orders": checks.null_orders(orders),
        "null_order_items": checks.null_order_items(items),
        "null_products": checks.null_products(products),
        "invalid_prices": checks.invalid_prices(items),
        "orders_without_customer": anti_join(orders, customers, "customer_id"),
        "items_without_order": anti_join(items, orders, "order_id"),
        "items_without_product": anti_join(items, products, "product_id"),
        "orders_without_items": anti_join(orders, items, "order_id"),
    }
    summary = dict(collect_rows(analysis.run_data_checks(shop, output)))
    for name, expected_df in expected.items():
        actual_df = spark.read.parquet(f"{output}/{name}")
        expected_rows = collect_rows(expected_df)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, expected_rows)
        assert summary[name] == len(expected_rows)


def test_rerun_overwrites_previous_results(spark, output):
    shop = build_shop(spark)
    for year in (2017, 2018):
        sales = Sales(shop.orders, shop.order_items, Scope(year))
        analysis.run_core_kpis(sales, shop.products, output)
        analysis.run_customer_analysis(sales, shop.customers, shop.products, output)
        reporting.refresh_dashboard(sales, shop.products, output)
    assert_rows(spark.read.parquet(f"{output}/monthly_revenue"), [("2018-01", 999)])
    assert_rows(spark.read.parquet(f"{output}/top_customers"), [("u4", 999)])
    assert_rows(spark.read.parquet(f"{output}/aov_growth_customers"), [])
    assert_rows(
        spark.read.parquet(f"{output}/revenue_by_category"), [("home goods", 999)]
    )


def test_workbook_data_dictionary_covers_all_columns(spark, output):
    shop = build_shop(spark)
    reporting.export_workbook(
        Sales(shop.orders, shop.order_items), shop.customers, output
    )
    dictionary = read_csv(spark, f"{output}/data_dictionary.csv").collect()
    for name, num_rows in [("order_level", 6), ("state_summary", 2)]:
        sheet = read_csv(spark, f"{output}/{name}.csv")
        assert sheet.count() == num_rows
        assert sheet.columns == [
            row.column_name for row in dictionary if row.table_name == name
        ]
    assert all(all(row) for row in dictionary)


def test_failed_pipeline_resumes_and_skips_completed_steps(
    spark, tmp_path, output, monkeypatch
):
    raw_dir = write_export(tmp_path / "raw")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(
            reporting, "export_workbook", Mock(side_effect=OSError("disk full"))
        )
        workflow.raw_to_reports(spark, raw_dir, output)

    completed_step_mock = Mock()
    monkeypatch.setattr(clean_layer, "build_clean_layer", completed_step_mock)
    monkeypatch.setattr(analysis, "run_core_kpis", completed_step_mock)
    spark.catalog.dropTempView("orders")
    assert_rows(workflow.raw_to_reports(spark, raw_dir, output), EXPECTED_MONTHLY_KPIS)
    completed_step_mock.assert_not_called()
    assert read_csv(spark, f"{output}/workbook/order_level.csv").count() == 2
    assert spark.table("orders").count() == 4


def test_pipeline_recomputes_when_input_or_scope_changes(spark, tmp_path, output):
    raw_dir = write_export(tmp_path / "raw")
    assert_rows(workflow.raw_to_reports(spark, raw_dir, output), EXPECTED_MONTHLY_KPIS)
    assert_rows(
        workflow.raw_to_reports(spark, raw_dir, output, Scope(2018)),
        [("2018-03", 8, 1, 8)],
    )
    write_export(tmp_path / "raw", order_items=FILES["order_items"] + "o6,2,p1,1,5\n")
    assert_rows(
        workflow.raw_to_reports(spark, raw_dir, output, Scope(2018)),
        [("2018-03", 9, 1, 9)],
    )
