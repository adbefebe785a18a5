"""Corpus preprocessing pipeline: language ID, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage
except the last preserves its input columns, regardless of their names. All stages return an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.corpus import load_byte_pair_codec, repartition_if_small, read_table
from shopledger.llm.decontamination import drop_contaminated
from shopledger.llm.language import drop_unidentified, fit_language_model
from shopledger.llm.line_dedup import delete_repeated_blocks
from shopledger.llm.near_duplicates import drop_near_duplicates
from shopledger.llm.tasks import to_utf8_bytes
from shopledger.sources.scratch import ScratchSpace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and drop null or unidentified texts."""
    return drop_unidentified(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, then drop documents left blank."""
    return delete_repeated_blocks(docs, drop_emptied=True)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of 5-word shingles), keeping the lowest ID per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and a round-trip flag."""
    # Use small shards to limit memory use, as earlier shuffles have already filled the heap.
    round_trip = load_byte_pair_codec(shard_bytes=6 << 20).round_trip("text")
    return (
        repartition_if_small(docs)
        .select("doc_id", "text", round_trip.alias("trip"))
        .select(
            "doc_id",
            F.size("trip.token_ids").cast("long").alias("n_tokens"),
            "trip.token_ids",
            (F.col("trip.decoded") == to_utf8_bytes("text")).alias("lossless"),
        )
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in scratch space, replacing the previous one.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace()
    for _, stage in STAGES:
        docs = scratch.keep_only(stage(spark, docs, sf_dir))
    return docs
