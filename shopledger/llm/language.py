"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded
sample by follow-the-regularised-leader (FTRL) with an elastic net penalty (McMahan et al., "Ad
Click Prediction: a View from the Trenches", 2013), which produces a sparse model. Probabilities are
calibrated by temperature scaling on a held-out part of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import RaggedArray, run_start_mask
from shopledger.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    iter_slices,
    to_struct_array,
    to_utf8_bytes,
    iter_values,
)
from shopledger.llm.training import SampleLimit, draw_training_sample
from shopledger.llm.words import CHUNK_CHARS, normalize_code_points

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
# N-grams are hashed to this many bits. The rest of a 32-bit key is the text's index in its slice.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
DEFAULT_LIMIT = SampleLimit(documents=4_000, text_bytes=4 << 20)

_LETTER = regex.compile(r"\p{L}")
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1
# Every fifth sampled text is held out for calibration, provided that yields at least this many.
_MIN_CALIBRATION_TEXTS = 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters, including the L1 and L2 penalties.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 3

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(grad_sums) * np.maximum(
            np.abs(grad_sums) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int
    ) -> np.ndarray:
        """Fit one weight per feature and class from ``(features, values, target)`` examples."""
        grad_sums, sq_grad_sums = np.zeros((2, NUM_FEATURES, classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, target = examples[index]
                old_sq_sums = sq_grad_sums[features]
                weights = self.weights(grad_sums[features], old_sq_sums)
                errors = _softmax(values @ weights)
                errors[target] -= 1
                gradient = np.outer(values, errors)
                sq_grad_sums[features] = new_sq_sums = old_sq_sums + gradient**2
                sigma = (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / self.alpha
                grad_sums[features] += gradient - sigma * weights
        return self.weights(grad_sums, sq_grad_sums)


DEFAULT_FTRL_CONFIG = FtrlConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row per language, a leading zero column and one column per active feature.
    """

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column | str) -> Column:
        """Classify each full text, returning a struct of ``lang_pred`` and probability ``score``.

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if
        the model has no languages. Ties resolve to the first language by name.
        """
        return map_texts(text, self._predict, "lang_pred string, score double")

    def logits(self, texts: list[bytes]) -> np.ndarray:
        features, values = _tf_idf(texts, self.idf)
        columns = self.columns.take(features.values)
        starts = features.offsets[:-1]
        class_logits = [
            np.add.reduceat(row.take(columns) * values.values, starts)
            for row in self.weights
        ]
        return np.stack(class_logits, axis=1, dtype=np.float64)

    def _predict(self, texts: list[bytes]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = [
            bool(_LETTER.search(text.decode(errors="replace"))) for text in texts
        ]
        if self.languages:
            probs = _softmax(
                self.logits(texts)[has_letter] / self.temperature + self.log_priors
            )
            labels[has_letter] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[has_letter] = probs.max(axis=1)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def fit_language_model(
    documents: DataFrame,
    limit: SampleLimit = DEFAULT_LIMIT,
    ftrl: FtrlConfig = DEFAULT_FTRL_CONFIG,
) -> LanguageModel:
    """Train on the ``text`` of documents with a non-null ``lang``; see ``draw_training_sample``."""
    labelled = documents.where(F.col("lang").isNotNull())
    idf = _inverse_document_frequencies(labelled)
    sample = draw_training_sample(labelled, labelled, "lang", limit)
    examples = list(zip(sample.texts, sample.targets))
    train_set = sorted(examples, key=lambda example: example[1])
    calibration_set = (
        train_set[4::5] if len(examples) >= 5 * _MIN_CALIBRATION_TEXTS else []
    )
    if calibration_set:
        del train_set[4::5]

    texts, targets = _augment_with_snippets(train_set)
    rows = (
        row
        for text_slice in iter_slices(texts)
        for row in zip(*_tf_idf(text_slice, idf))
    )
    weights = ftrl.fit(
        [(*row, target) for row, target in zip(rows, targets)], len(sample.classes)
    )
    is_active = weights.any(axis=1)
    model = LanguageModel(
        languages=sample.classes,
        idf=idf,
        columns=(is_active.cumsum() * is_active).astype(np.int32),
        weights=np.ascontiguousarray(np.insert(weights[is_active], 0, 0, axis=0).T),
        log_priors=sample.log_priors,
    )
    if not calibration_set:
        return model
    texts, targets = _augment_with_snippets(calibration_set)
    logits = np.concatenate(
        [model.logits(text_slice) for text_slice in iter_slices(texts)]
    )
    return replace(model, temperature=fit_temperature(logits, np.array(targets)))


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a probability of at least ``min_score``.

    All columns are preserved. A model with no languages cannot classify, so it drops only texts
    that are null or contain no letters.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(_LETTER.pattern))
    prediction = model.predict("text")
    return documents.where(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search [1/16, 16] for the temperature with the lowest negative log-likelihood."""

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.mean(
            np.logaddexp.reduce(scaled, axis=1) - scaled[range(len(targets)), targets]
        )

    return float(min(np.geomspace(1 / 16, 16, 161), key=loss))


def count_ngrams(texts: list[bytes]) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct features (at least one) of each text in a slice, and their counts."""
    keys, counts = np.empty(0, np.uint32), np.empty(0)
    for chunk in _iter_ngram_keys(normalize_code_points(texts)):
        chunk.sort()
        starts = np.flatnonzero(run_start_mask(chunk))
        new_keys = chunk[starts]
        new_counts = np.diff(starts, append=len(chunk))
        if len(keys):
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        keys, counts = new_keys, new_counts
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return RaggedArray(keys & (NUM_FEATURES - 1), offsets), counts


def _iter_ngram_keys(characters: RaggedArray) -> Iterator[np.ndarray]:
    """Yield packed (text index, feature) keys for all n-grams, one character chunk at a time."""
    all_text_ids = characters.owners(np.uint32) << FEATURE_BITS
    for start in range(0, len(all_text_ids), CHUNK_CHARS):
        window = slice(start, start + CHUNK_CHARS + MAX_NGRAM_SIZE - 1)
        code_points = characters.values[window]
        text_ids = all_text_ids[window]
        hashes = np.ones(len(code_points), np.uint32)
        keys = []
        for shift in range(MAX_NGRAM_SIZE):
            shifted = slice(shift, shift + CHUNK_CHARS)
            count = len(code_points[shifted])
            hashes = (
                hashes[:count] ^ (hashes[:count] >> 15) ^ code_points[shifted]
            ) * _NGRAM_HASH_MULTIPLIER
            ngram_keys = text_ids[:count] | (hashes >> (32 - FEATURE_BITS))
            keys.append(
                ngram_keys[text_ids[:count] == text_ids[shifted]]
                if shift
                else ngram_keys
            )
        yield np.concatenate(keys)


def _tf_idf(texts: list[bytes], idf: np.ndarray) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's feature indices and their L2-normalized TF-IDF values."""
    features, counts = count_ngrams(texts)
    values = counts.astype(np.float32) * idf.take(features.values)
    norms = np.sqrt(np.add.reduceat(values * values, features.offsets[:-1]))
    return features, RaggedArray(
        values / np.repeat(norms, features.lengths()), features.offsets
    )


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Each task emits one count per feature, so the driver collects at most ``NUM_FEATURES`` totals.
    """

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for texts in iter_slices(iter_values(batch["text"] for batch in batches)):
            np.add.at(doc_freqs, count_ngrams(texts)[0].values, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_batches(
        documents.select(to_utf8_bytes("text").alias("text")),
        count_doc_freqs,
        "feature long, holders long",
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    # Every text starts with a space, so the maximum document frequency is the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _augment_with_snippets(
    examples: list[tuple[bytes, int]],
) -> tuple[list[bytes], list[int]]:
    """Return texts and targets, adding random snippets of each text to cover short inputs."""
    rng = np.random.default_rng(0)
    texts, targets = [], []
    for text, target in examples:
        words = text.split()
        starts = rng.integers(max(len(words), 1), size=2)
        texts += [
            text,
            *(b" ".join(words[i : i + size]) for i, size in zip(starts, (2, 8))),
        ]
        targets += [target] * 3
    return texts, targets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
