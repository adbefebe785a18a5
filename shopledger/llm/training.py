"""Draw size-limited samples of labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.tasks import iter_slices, to_utf8_bytes
from shopledger.llm.words import shingle_sets
from shopledger.operators.joins import lookup_join
from shopledger.sources.scratch import ScratchSpace

# A text is a near-duplicate if most of its bottom-k shingle sketch was seen in earlier texts.
_SHINGLE_WORDS, _LEAST_SHINGLES = 3, 16


@dataclass(frozen=True)
class SampleLimit:
    """Maximum documents and bytes per sample. Texts over 10% of ``text_bytes`` are excluded."""

    documents: int = 4_000
    text_bytes: int = 8 << 20


DEFAULT_LIMIT = SampleLimit()


@dataclass(frozen=True)
class TrainingSample:
    """Full texts and their class indices, in a deterministic pseudorandom order.

    Classes are approximately balanced. ``log_priors`` holds the offset to add to each class's
    log odds to correct for that balancing.
    """

    texts: list[bytes]
    targets: np.ndarray
    classes: list
    log_priors: np.ndarray


def draw_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: SampleLimit = DEFAULT_LIMIT,
) -> TrainingSample:
    """Draw a sample stratified by ``label_col``, joining documents to ``labels`` on ``doc_id``.

    Null IDs, null labels and IDs with conflicting labels are dropped. If an ID has multiple texts,
    the lexicographically smallest is used. Near-duplicates are removed so that a heavily duplicated
    page cannot dominate a class. The result is independent of row order and partitioning.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
        .where(F.col("label") == F.col("other"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("turn", "doc_id")
    with ScratchSpace() as scratch:
        labelled = scratch.keep(valid_labels)
        sampled_labels = (
            lookup_join(labelled, labelled.groupBy("label").count(), "label")
            .withColumn("turn", uniform_hash * F.col("count"))
            .orderBy("turn", "doc_id")
            .limit(limit.documents)
        )
        rows = (
            documents.select("doc_id", to_utf8_bytes("text").alias("text"))
            .where(F.length("text") <= limit.text_bytes // 10)
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("turn", "doc_id", "label", "count")
            .agg(F.min("text").alias("text"))
            .withColumn("bytes", F.sum(F.length("text")).over(cumulative_window))
            .where(F.col("bytes") <= limit.text_bytes)
            .collect()
        )
    rows = _deduplicate_rows(sorted(rows))
    class_counts = {row["label"]: row["count"] for row in rows}
    classes = sorted(class_counts)
    sample_counts = Counter(row["label"] for row in rows)
    return TrainingSample(
        texts=[bytes(row["text"]) for row in rows],
        targets=np.array([classes.index(row["label"]) for row in rows], np.int64),
        classes=classes,
        log_priors=np.log(
            [class_counts[label] / sample_counts[label] for label in classes]
        ),
    )


def draw_binary_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> TrainingSample:
    """Run ``draw_training_sample`` on the documents labelled 0 or 1."""
    int_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    )
    return draw_training_sample(
        documents, int_labels.where(F.col("label").isin(0, 1)), "label", limit
    )


@dataclass(frozen=True)
class ConstantModel:
    """A fallback model that predicts a binary sample's only class, or 0.5 for an empty sample."""

    value: float

    @classmethod
    def of(cls, sample: TrainingSample) -> ConstantModel:
        return cls(float(sample.classes[0]) if sample.classes else 0.5)

    def score(self, text: Column | str) -> Column:
        return F.lit(self.value)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _deduplicate_rows(rows: list) -> list:
    texts = (bytes(row["text"]) for row in rows)
    row_shingles = (
        s for batch in iter_slices(texts) for s in shingle_sets(batch, _SHINGLE_WORDS)
    )
    unique_rows, seen = [], set()
    for row, shingles in zip(rows, row_shingles):
        sketch = {
            (row["label"], shingle) for shingle in shingles[:_LEAST_SHINGLES].tolist()
        }
        if 2 * len(sketch & seen) <= len(sketch):
            unique_rows.append(row)
        seen |= sketch
    return unique_rows
