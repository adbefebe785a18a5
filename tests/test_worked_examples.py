"""Test small shop results against values calculated by hand, independently of the project's SQL."""

from datetime import date, datetime

import pytest

from shopledger import Dataset
from shopledger.operators import merges
from shopledger.operators.category_sets import frequent_category_sets
from shopledger.queries import get_all_queries
from shopledger.sources import raw_files
from tests.small_export import write_export
from tests.small_shop import build_shop
from tests.support import assert_rows, table

MESSAGES = [
    ("o02", "created", "2017-07-01T00:00:00", "2017-07-01T00:00:00"),
    ("o02", "shipped", "2017-07-01T10:00:00", "2017-07-01T10:00:00"),
    ("o02", "delivered", "2017-07-03T10:00:00", "2017-08-01T00:00:00"),
    ("o03", "created", "2017-07-01T00:00:00", "2017-07-01T00:00:00"),
    ("o03", "shipped", "2017-07-02T06:00:00", "2017-07-02T06:00:00"),
]
# Maps each query name to a filter condition and the expected matching rows.
EXAMPLES = {
    "kpi_cube": (
        "rolled_up IN (7, 14, 15)",
        [
            (7, 2017, None, None, None, 760, 9, 4),
            (7, 2018, None, None, None, 999, 1, 1),
            (14, None, None, None, "gifts", 285, 4, 3),
            (14, None, None, None, "home_goods", 1189, 4, 4),
            (14, None, None, None, "personal_care", 285, 5, 3),
            (15, None, None, None, None, 1759, 10, 5),
        ],
    ),
    "rfm_scores": (
        "true",
        [
            ("u1", 184, 2, 250, 2, 3, 4),
            ("u2", 185, 1, 100, 1, 1, 1),
            ("u3", 1, 2, 160, 4, 3, 3),
            ("u5", 170, 1, 100, 3, 1, 1),
        ],
    ),
    "cohort_retention": (
        "cohort_month = '2017-03'",
        [
            ("2017-03", 0, 2, 2, 1),
            ("2017-03", 9, 2, 1, 0.5),
            ("2017-03", 10, 2, 1, 0.5),
        ],
    ),
    "repurchase_gaps": (
        "true",
        [("MG", 1, 1, 287, 287, 287), ("SP", 2, 2, 241, 181, 301)],
    ),
    "daily_rolling_kpis": (
        "order_day IN (DATE '2017-03-20', DATE '2017-07-01', DATE '2017-07-28')",
        [
            (date(2017, 3, 20), 0, 1, 0, 180, 2),
            (date(2017, 7, 1), 150, 1, 250, 430, 2),
            (date(2017, 7, 28), 0, 0, 0, 530, 2),
        ],
    ),
    "revenue_growth_drivers": (
        "order_month >= '2017-07'",
        [
            ("2017-07", 250, 2, 125, 100, 50, None),
            ("2017-12", 80, 1, 80, None, None, None),
            ("2018-01", 999, 1, 999, 0, 919, 899),
        ],
    ),
    "sales_highlights": (
        "place = 1",
        [
            ("category", 1, "personal_care", 235, 235 / 610),
            ("month", 1, "2017-07", 250, 250 / 610),
            ("state", 1, "SP", 410, 410 / 610),
        ],
    ),
    "status_transitions": (
        "true",
        [("created", "shipped", 2, 10, 30), ("shipped", "delivered", 1, 48, 48)],
    ),
    "daily_order_backlog": (
        "true",
        [
            (date(2017, 7, 1), "created", 1, 100),
            (date(2017, 7, 1), "shipped", 1, 150),
            (date(2017, 7, 2), "shipped", 2, 250),
            (date(2017, 7, 3), "shipped", 1, 100),
        ],
    ),
    "monthly_kpis_as_of": (
        "month(as_of) BETWEEN 7 AND 9 AND order_month >= '2017-06'",
        [
            (datetime(2017, 7, 1), "2017-06", 100, 1, 100),
            (datetime(2017, 8, 1), "2017-07", 100, 1, 100),
            (datetime(2017, 9, 1), "2017-07", 250, 2, 125),
        ],
    ),
}
# Same format, for dirty data: p3 is missing, p1 and u2 are duplicated, and u1 has two states.
DIRTY_DATA_EXAMPLES = {
    "kpi_reconciliation": (
        "order_month = '2017-07'",
        [
            ("category", "2017-07", 250, 25, 40, 265, False),
            ("state", "2017-07", 250, 0, 150, 400, False),
        ],
    ),
    "conflicting_duplicates": ("true", [("customers", "u1", 2, "customer_state")]),
    "state_summary": ("true", [("RJ", 550, 5, 110), ("SP", 410, 4, 102.5)]),
    "repair_loaded_layer": (
        "outcome <> 'kept'",
        [
            ("customers", "duplicate", 2, 0),
            ("order_items", "orphan", 5, 285),
            ("orders", "no_items", 5, 0),
            ("products", "duplicate", 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("small")))
    dataset.write_shop(build_shop(spark))
    messages = [
        (i, order_id, None, None, *rest) for i, (order_id, *rest) in enumerate(MESSAGES)
    ]
    table(spark, "order_changes", messages).write.parquet(dataset.path("order_changes"))
    return dataset


@pytest.fixture(scope="module")
def faulty_data(spark, tmp_path_factory):
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("faulty")))
    shop = build_shop(spark)
    duplicates_df = table(
        spark, "shop_customers", [("u1", "town", "RJ"), ("u2", "town", "RJ")]
    )
    products_df = shop.products.where("product_id <> 'p3'")
    products_df = products_df.union(products_df.where("product_id = 'p1'"))
    dataset.write_shop(
        shop._replace(
            customers=shop.customers.union(duplicates_df), products=products_df
        )
    )
    return dataset


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_results_on_clean_data(spark, data, name):
    condition, expected = EXAMPLES[name]
    assert_rows(get_all_queries()[name](spark, data.folder).where(condition), expected)


@pytest.mark.parametrize("name", DIRTY_DATA_EXAMPLES)
def test_query_results_on_dirty_data(spark, faulty_data, name):
    condition, expected = DIRTY_DATA_EXAMPLES[name]
    assert_rows(
        get_all_queries()[name](spark, faulty_data.folder).where(condition), expected
    )


def test_frequent_category_sets(data):
    expected = [
        ("gifts", 1, 2, 0.5),
        ("home_goods", 1, 3, 0.75),
        ("home_goods|personal_care", 2, 3, 0.75),
        ("personal_care", 1, 3, 0.75),
    ]
    actual_df = frequent_category_sets(
        data.sales(), data["shop_products"], min_customers=2
    )
    assert_rows(actual_df, expected)


def test_load_preview(spark, data, tmp_path):
    tables = raw_files.read_raw_tables(
        spark, raw_files.export_paths(write_export(tmp_path))
    )
    expected = [
        ("order_items", "inserted", 5),
        ("orders", "inserted", 4),
        ("products", "unchanged", 1),
        ("products", "updated", 2),
    ]
    assert_rows(
        merges.preview_load(data.shop(), raw_files.get_valid_records(tables)), expected
    )
