"""Streaming jobs that ingest and clean raw records."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopledger.functions.amounts import sum_or_zero
from shopledger.model import REQUIRED_COLUMNS, SHOP_TABLES
from shopledger.operators import cleaning
from shopledger.operators.joins import bloom_semi_join
from shopledger.sources import inbox
from shopledger.sources.parquet import BatchLog, write_batches
from shopledger.sources.scratch import ScratchSpace, cached, materialize
from shopledger.streaming.job import StreamJob


class CleanOrders(StreamJob):
    """Appends cleaned order rows to ``orders``, deduplicating across all batches.

    For each order id, timestamp and status, the state holds the checkout ids seen and their batch
    times. A streaming ``dropDuplicates`` or join would cause skew by sending all duplicates of a
    row, or all orders of a checkout, to one task.
    """

    @cached_property
    def orders(self) -> BatchLog:
        return self._log("orders", SHOP_TABLES["orders"].schema)

    def sinks(
        self, raw_orders: DataFrame, raw_customers: DataFrame
    ) -> dict[str, DataStreamWriter]:
        """Build the sink from the ``raw_orders`` stream and the static ``raw_customers`` lookup."""
        customer_lookup = materialize(
            cleaning.build_checkout_customer_map(raw_customers).distinct()
        )
        # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
        batch_time = F.unix_micros(F.current_timestamp())
        occurrences = (
            cleaning.parse_dated_orders(raw_orders)
            .withColumn("seen_at", batch_time)
            .groupBy("order_id", "order_date", "order_status")
            .agg(F.collect_set(F.struct("checkout_id", "seen_at")).alias("seen"))
            .select("order_id", "order_date", "order_status", F.inline("seen"))
            .withColumn("just_now", F.col("seen_at") == batch_time)
        )
        append_batch = partial(self._append, customer_lookup)
        return {
            "orders": occurrences.writeStream.outputMode("update").foreachBatch(
                append_batch
            )
        }

    def read(self) -> DataFrame:
        return self.orders.read()

    def _append(
        self, customer_lookup: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        with ScratchSpace() as scratch:
            # The micro-batch session has AQE disabled, so it cannot split a skewed checkout key.
            occurrences = scratch.keep(batch_df, self.spark)
            pruned_lookup = bloom_semi_join(customer_lookup, occurrences, "checkout_id")
            new_orders = (
                cleaning.resolve_customer_ids(occurrences, pruned_lookup, "just_now")
                .groupBy("order_id", "customer_id", "order_date", "order_status")
                .agg(F.every("just_now").alias("is_new"))
                .where("is_new")
            )
            self.orders.write(new_orders.drop("is_new"), batch_id)


class ItemFileIngestJob(StreamJob):
    """Loads item CSV files, writing valid rows to ``order_items`` and the rest to ``rejected``.

    The result contains record counts by outcome for each file.
    """

    @cached_property
    def order_items(self) -> BatchLog:
        return self._log(
            "order_items", f"{SHOP_TABLES['order_items'].schema}, file_name string"
        )

    @cached_property
    def rejected(self) -> BatchLog:
        return self._log(
            "rejected", "file_name string, line_text string, reason string"
        )

    @cached_property
    def files(self) -> BatchLog:
        return self._log(
            "files",
            "file_name string, num_records bigint, num_unreadable bigint, "
            "num_invalid_price bigint, num_non_positive bigint, num_loaded bigint, "
            "loaded_value decimal(28,2)",
        )

    def sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the sink for ``lines``, a stream from ``inbox.stream_lines``."""
        return {"order_items": lines.writeStream.foreachBatch(self._load)}

    def read(self) -> DataFrame:
        return self.files.read()

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        required_columns = REQUIRED_COLUMNS["order_items"]
        lines = inbox.numbered(batch_df)
        # Safe to broadcast: layouts are tiny, and a batch has at most inbox.MAX_FILES_PER_BATCH whole files.
        layouts = F.broadcast(inbox.infer_file_layouts(lines, required_columns))
        records = inbox.parse_records(lines, layouts, required_columns)
        reason = F.col("reason")
        items = (
            cleaning.parse_order_items(records, "file_name", "line_text", "fault")
            .withColumn(
                "reason",
                F.coalesce("fault", cleaning.price_rejection_reason(F.col("price"))),
            )
            .withColumn("line_text", F.when(reason.isNotNull(), F.col("line_text")))
        )
        file_stats = items.groupBy("file_name").agg(
            F.count("*").alias("num_records"),
            F.count("fault").alias("num_unreadable"),
            F.count_if(reason == "invalid_price").alias("num_invalid_price"),
            F.count_if(reason == "non_positive_price").alias("num_non_positive"),
            F.count_if(reason.isNull()).alias("num_loaded"),
            sum_or_zero(F.when(reason.isNull(), F.col("price"))).alias("loaded_value"),
        )
        valid_items = items.where(reason.isNull()).drop("line_text", "fault", "reason")
        rejected_items = items.where(reason.isNotNull()).select(
            "file_name", "line_text", "reason"
        )
        with cached(items):
            self.order_items.write(valid_items, batch_id)
            write_batches(
                {self.rejected: rejected_items, self.files: file_stats}, batch_id
            )
