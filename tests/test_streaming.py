"""Test streaming job correctness after each batch, with out-of-order data, and across restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from shopledger import Dataset
from shopledger.operators.status_feed import is_valid_message
from shopledger.queries.shapes import cast_decimals_to_double
from shopledger.sources.inbox import stream_lines
from shopledger.streaming.ingest import ItemFileIngestJob
from shopledger.streaming.status import CurrentOrders, DailyStatusCounts, OverdueOrders
from tests.support import assert_rows, collect_rows, run_reference_sql, table


@pytest.fixture
def stop_before_saving_progress(monkeypatch):
    """Run a job and fail it between the batch write and checkpoint commit, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("stopped")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_failure(run_job):
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_job()

    return run_with_failure


class IncrementalDataset:
    """A dataset populated incrementally from a source dataset, one part file at a time."""

    def __init__(self, spark, source_dir, target_dir, parts):
        self.source = Dataset(spark, source_dir)
        self.data = Dataset(spark, str(target_dir))
        self.parts = parts

    def receive(self, table_name, *parts):
        rows = pq.read_table(self.source.path(table_name))
        table_dir = Path(self.data.path(table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in parts:
            pq.write_table(rows[part :: self.parts], table_dir / "_incomplete")
            (table_dir / "_incomplete").rename(table_dir / f"{part}.parquet")


def test_item_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, stop_before_saving_progress
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = ItemFileIngestJob(spark, str(tmp_path / "job"))

    def run_job():
        return job.run(stream_lines(spark, str(inbox), files_per_batch=1))

    # The invalid records are synthetic test data.
    (inbox / "a.csv").write_text(
        "order_id,order_item_id,product_id,price\no1,1,p,2.005\no1,2,p,0"
    )
    run_job()
    (inbox / "b.csv").write_text(
        'price,product_id,order_item_id,order_id\n3,p,x,o2\nfree\n"4,p\n'
    )
    (inbox / "c.csv").write_text("order_id,price\no3,5\n")
    os.utime(inbox / "c.csv", (1e9, 1e9))
    stop_before_saving_progress(run_job)

    assert_rows(run_job().select("num_records", "num_loaded"), [(2, 1), (3, 1), (1, 0)])
    loaded_df = cast_decimals_to_double(job.order_items.read().drop("file_name"))
    assert_rows(loaded_df, [("o1", 1, "p", 2.01), ("o2", None, "p", 3)])
    expected_rejected = [
        ("o1,2,p,0", "non_positive_price"),
        ("free", "invalid_price"),
        ('"4,p', "malformed"),
        ("o3,5", "missing_column"),
    ]
    assert_rows(job.rejected.read().drop("file_name"), expected_rejected)


@pytest.fixture
def feed(spark, tmp_path):
    """Append one status message (MM-DD dates in 2017), run the job, and return its result."""
    dataset = Dataset(spark, str(tmp_path / "landing"))
    sent_ids = []

    def send_message(job_cls, order_id, status, changed_day, received_day):
        sent_ids.append(order_id)
        timestamps = [f"2017-{day}T00:00:00" for day in (changed_day, received_day)]
        message_df = table(
            spark,
            "order_changes",
            [(len(sent_ids), order_id, "c", None, status, *timestamps)],
        )
        message_df.write.parquet(dataset.path("order_changes"), mode="append")
        return job_cls(spark, str(tmp_path / "job")).run(
            dataset.stream("order_changes", 1)
        )

    return send_message


def test_inactive_order_is_overdue_until_late_message_clears_it(feed):
    assert_rows(feed(OverdueOrders, "quiet", "created", "10-01", "10-01"), [])
    assert_rows(feed(OverdueOrders, "other", "delivered", "10-31", "10-31"), [])
    overdue_df = feed(OverdueOrders, "third", "delivered", "11-01", "11-01")
    assert_rows(overdue_df.select("order_id"), [("quiet",)])
    assert_rows(feed(OverdueOrders, "quiet", "canceled", "10-05", "11-02"), [])
    overdue_df = feed(OverdueOrders, "found", "created", "09-01", "11-03")
    assert_rows(overdue_df.select("order_id"), [("found",)])


def test_earlier_duplicate_reclassifies_late_change_as_on_time(feed):
    count_cols = ["num_on_time", "num_late", "num_repeats"]
    assert_rows(
        feed(DailyStatusCounts, "o", "shipped", "10-14", "10-20")[count_cols],
        [(0, 1, 0)],
    )
    assert_rows(
        feed(DailyStatusCounts, "o", "shipped", "10-14", "10-17")[count_cols],
        [(1, 0, 1)],
    )
    assert_rows(
        feed(DailyStatusCounts, "o", "shipped", "10-14", "10-25")[count_cols],
        [(1, 0, 2)],
    )


def test_invalid_messages_are_quarantined_and_spark_conf_is_restored(
    spark, messy_dir, tmp_path
):
    landing = IncrementalDataset(spark, messy_dir, tmp_path / "landing", parts=2)
    landing.receive("order_changes", 0, 1)
    original_conf = spark.conf.getAll
    CurrentOrders(spark, str(tmp_path)).run(
        landing.data.stream("order_changes", 1), landing.source["shop_orders"]
    )
    invalid_rows = collect_rows(
        landing.source["order_changes"].where(~is_valid_message())
    )
    assert_rows(spark.read.parquet(str(tmp_path / "ignored")), invalid_rows)
    assert spark.conf.getAll == original_conf
    assert any(tmp_path.glob("progress/orders/state/**/*.changelog"))
