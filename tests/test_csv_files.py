"""Tests for reading and writing CSV. The malformed files are synthetic."""

import csv
import gzip
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shopledger.model import REQUIRED_COLUMNS
from shopledger.operators.cleaning import clean_customers
from shopledger.plans.clean_layer import load_inbox
from shopledger.sources import csv_tables, inbox, raw_files
from shopledger.sources.dataset import SCHEMAS
from shopledger.sources.replay import RestoredInbox
from tests.support import assert_rows, collect_rows, settings, table

BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_FIELDS = [
    '"',
    '""',
    "\\",
    'a\\"b',
    " x ",
    "a,b",
    "a\nb",
    "a\rb",
    "a\r\nb",
    "#x",
    "NA",
    "\N{CAT}",
]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_csv_round_trips_through_python_and_spark_readers(spark, tmp_path):
    rows = [(value, value, value) for value in [*EDGE_CASE_FIELDS, "", None]]
    row_counts = csv_tables.write_csv_tables(
        {"t": table(spark, "shop_customers", rows)}, tmp_path
    )

    [part_file] = (tmp_path / "t.csv").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file, strict=True)
    assert header == ["customer_id", "customer_city", "customer_state"]
    assert records == [[value or "" for value in row] for row in rows]
    assert row_counts == {"t": len(rows)}
    actual_df = csv_tables.read_csv(
        spark, str(tmp_path / "t.csv"), SCHEMAS["shop_customers"], multi_line=True
    )
    assert_rows(actual_df, [tuple(value or None for value in row) for row in rows])


def test_timestamps_preserve_local_time_and_truncate_to_seconds(spark, tmp_path):
    orders = table(
        spark, "shop_orders", [("o", "c", "2017-10-15T00:30:59.9", "created")]
    )
    csv_tables.write_csv_tables({"orders": orders}, tmp_path)
    actual_df = csv_tables.read_csv(
        spark, str(tmp_path / "orders.csv"), SCHEMAS["shop_orders"]
    )
    assert_rows(actual_df, [("o", "c", datetime(2017, 10, 15, 0, 30, 59), "created")])


@pytest.mark.parametrize("multi_line", [True, False])
def test_columns_are_resolved_by_name_with_bom_and_crlf(spark, tmp_path, multi_line):
    path = tmp_path / "products.csv"
    path.write_bytes(f'{BOM}"b",extra,a\r\n"x ""y""",1,p\r\n\r\nz,2,q'.encode())
    valid_df = raw_files.read_raw_table(spark, str(path), ["a", "b"], multi_line).sound
    assert_rows(valid_df.select("a", "b"), [("p", 'x "y"'), ("q", "z")])


def test_large_file_with_malformed_line_is_split_and_dedup_keeps_first_record(
    spark, tmp_path
):
    records = [f"k{i},u{i % 700},city {i},SP" for i in range(2_000)]
    path = tmp_path / "customers.csv"
    path.write_text(
        "\n".join([",".join(REQUIRED_COLUMNS["customers"]), '"k', *records])
    )
    with settings(spark, SMALL_SPLITS_CONF):
        raw_df = raw_files.read_raw_table(
            spark, str(path), REQUIRED_COLUMNS["customers"]
        ).sound
        assert raw_df.select("line_no.split_start").distinct().count() > 10
        assert_rows(
            clean_customers(raw_df), [(f"u{n}", f"city {n}", "SP") for n in range(700)]
        )


def test_embedded_newlines_require_multi_line_option(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        b'a,b\r\n1,"x\r\n\ny"\r\n"a,""\n",b\n2,"stray\n3,"z"'
    )
    parsed = raw_files.read_raw_table(spark, str(tmp_path), ["a", "b"], multi_line=True)
    assert_rows(
        parsed.sound.select("a", "b"), [("1", "x\r\n\ny"), ('a,"\n', "b"), ("3", "z")]
    )
    assert_rows(parsed.malformed.drop("file_name"), [('2,"stray', "broken_quoting")])
    assert (
        raw_files.read_raw_table(spark, str(tmp_path), ["a", "b"]).num_broken_quoting
        == 5
    )


def test_stream_lines_rejects_too_many_files_per_batch(spark, tmp_path):
    with pytest.raises(ValueError, match="at most"):
        inbox.stream_lines(spark, str(tmp_path), inbox.MAX_FILES_PER_BATCH + 1)


@pytest.mark.parametrize(
    "text",
    [
        "order_id,order_item_id,product_id,price\no,1,p,cheap\n",
        "product_id,order_item_id,order_id,price\np,1,o,1.00\n",
    ],
    ids=["wrong type", "wrong header"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "items.csv").write_text(text)
    df = csv_tables.read_csv(
        spark, str(tmp_path / "items.csv"), SCHEMAS["shop_order_items"]
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="items.csv"):
        df.collect()


def test_load_inbox_keeps_valid_records_and_reports_rejects(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    (inbox_dir / "late").mkdir(parents=True)
    (inbox_dir / "one.csv").write_bytes(
        f'{BOM}a,b\r\n1,"x,y"\r\n\r\n2\r\n3,4,5\r\n"6,7\r\n'.encode()
    )
    (inbox_dir / "late" / "two.csv.gz").write_bytes(
        gzip.compress(b'b,a,a\n"NA", 8 ,9\nb,a,a')
    )
    (inbox_dir / "wrong.csv").write_text("a,B\n1,2\n")

    records = load_inbox(spark, str(inbox_dir), output, ["a", "b"])

    assert_rows(
        records.drop("file_name"),
        [("1", "x,y"), ("2", None), (" 8 ", None), ("a", "b")],
    )
    malformed = [(f"file:{inbox_dir}/one.csv", line) for line in ["3,4,5", '"6,7']]
    assert_rows(spark.read.parquet(f"{output}/malformed_lines"), malformed)
    assert_rows(
        spark.read.parquet(f"{output}/rejected_files"),
        [(f"file:{inbox_dir}/wrong.csv", "b")],
    )


def test_load_inbox_applies_file_header_to_every_split(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "long.csv").write_text(
        "b,a\n" + "".join(f"x,{n}\n" for n in range(3_000))
    )
    with settings(spark, SMALL_SPLITS_CONF):
        records = load_inbox(spark, str(tmp_path / "in"), str(tmp_path / "out"), ["a"])
    assert_rows(records.select("a"), [(str(n),) for n in range(3_000)])


def test_audit_files_handles_very_long_and_wide_lines(spark):
    lines = ["a,b", '1,"' + 'x""' * 200_000 + '"', '"",' * 50_000, '"' + "x" * 200_000]
    lines_df = table(
        spark, "inbox_lines", [("notes.csv", *line) for line in enumerate(lines)]
    )
    assert_rows(inbox.audit_files(lines_df), [("notes.csv", True, None, 3, 0, 0, 2)])


def test_large_archived_file_is_restored_in_parts_with_original_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shopledger.sources.replay.LINES_PER_PART", 100)
    lines = ["a", *map(str, range(500))]
    lines_df = table(
        spark, "inbox_lines", [("x/y.csv", *line) for line in enumerate(lines)][::-1]
    )
    restored = RestoredInbox(lines_df)
    records = load_inbox(spark, restored.folder, str(tmp_path), ["a"])
    assert len(collect_rows(records.select("file_name").distinct())) == 6
    assert_rows(
        restored.with_archived_names(records), [("x/y.csv", line) for line in lines[1:]]
    )
