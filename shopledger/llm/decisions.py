"""Apply decisions about a few documents to a corpus without shuffling the unaffected texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.operators.joins import bloom_anti_join, bloom_semi_join


def document_key() -> Column:
    """Return a hash ``key`` that identifies a document even if ``doc_id`` is null or duplicated."""
    return F.xxhash64("doc_id", "text").alias("key")


def split_by_decisions(
    documents: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches for ``decisions``.

    Uses a Bloom filter on ``key``. Possible matches are returned as ``key`` and a ``document``
    struct to avoid column name collisions in a join. Non-matches are returned unchanged.
    """
    keyed_documents = documents.select(document_key(), F.struct("*").alias("document"))
    unmatched = bloom_anti_join(keyed_documents, decisions, "key").select("document.*")
    return bloom_semi_join(keyed_documents, decisions, "key"), unmatched
