"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.corpus import (
    load_byte_pair_codec,
    repartition_if_small,
    read_table,
    load_unigram_model,
)
from shopledger.llm.decontamination import detect_contamination
from shopledger.llm.embedding_duplicates import cluster_embeddings
from shopledger.llm.language import fit_language_model
from shopledger.llm.line_dedup import delete_repeated_blocks
from shopledger.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from shopledger.llm.quality import fit_quality_model
from shopledger.llm.toxicity import fit_toxicity_model
from shopledger.llm.warc_reader import read_archives, resolve_revisits
from shopledger.llm.warc_writer import ArchiveLayout, write_archives
from shopledger.sources.scratch import materialize, create_scratch_folder

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.7


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 85%."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    round_trip = load_byte_pair_codec(tokenizer_dir).round_trip("text")
    serialized_ids = F.array_join(F.col("trip.token_ids").cast("array<string>"), " ")
    return documents.select("doc_id", round_trip.alias("trip")).select(
        "doc_id",
        F.size("trip.token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, segmenting blocks over 16 KiB, and read back their metadata."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_archives(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        ArchiveLayout(segment_bytes=16 << 10),
    )
    payload_size = F.length("payload").cast("long")
    index = materialize(
        read_archives(spark, archive_dir)
        .withColumn("payload_bytes", payload_size)
        .drop("payload")
    )
    return resolve_revisits(index, "page_id", "payload_bytes", "payload_digest").select(
        "page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("stored.page_id")).alias(
            "refers_to"
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report the removed lines."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = delete_repeated_blocks(documents, report_in="removed_lines")
    return cleaned.withColumn("n_removed_lines", F.size("removed_lines").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and cluster, using a minimum cosine similarity of 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels."""
    return _score_documents(
        spark, data_dir, fit_toxicity_model, held_out=_assign_fold(3) == 1
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out a fifth of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    prediction = fit_language_model(documents.where(~held_out)).predict("text")
    return (
        repartition_if_small(documents)
        .select("doc_id", held_out.alias("held_out"), prediction.alias("prediction"))
        .select("doc_id", "held_out", "prediction.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with at least half of a benchmark item, in any order, and locate the overlap."""
    documents = read_table(spark, data_dir, "documents")
    return detect_contamination(documents, read_table(spark, data_dir, "benchmark"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return documents.select(
        "doc_id", load_unigram_model(tokenizer_dir).count("text").alias("n_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a quarter of the labels."""
    return _score_documents(
        spark, data_dir, fit_quality_model, held_out=_assign_fold(4) == 2
    )


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. Null ids yield null and are in neither training nor holdout."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _score_documents(
    spark: SparkSession, data_dir: str, fit_model: Callable, held_out: Column
) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    model = fit_model(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return (
        repartition_if_small(documents)
        .select(
            "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
        )
        .withColumn("predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int"))
    )
