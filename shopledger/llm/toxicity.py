"""Classify toxicity by compression distance using two Zstandard dictionaries.

Each sliding window of a text is compressed with one dictionary trained on toxic documents and one
trained on non-toxic documents. A window is flagged if the toxic dictionary saves enough bytes, and
a document is scored by the passage with the highest density of flagged windows. The savings
threshold and the mapping from density to probability are calibrated on held-out documents.

Most words in a toxic document are non-toxic. They would dominate dictionaries trained on full
texts, and their sampling noise would mask the signal. The toxic dictionary is therefore trained on
discriminative words and the non-toxic dictionary on similar non-toxic words (hard negatives). The
final toxic dictionary is the non-toxic content followed by the toxic content.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from shopledger.llm.tasks import map_texts, iter_slices
from shopledger.llm.training import (
    DEFAULT_LIMIT,
    ConstantModel,
    TrainingSample,
    SampleLimit,
    draw_binary_sample,
    sigmoid,
)
from shopledger.llm.words import normalize_texts

# Below 64 bytes Zstandard leaves literals uncompressed, so only matches affect the output size.
WINDOW_BYTES, WINDOW_STEP = 60, 44
# Density is measured over passages of this many windows, about 500 words.
PASSAGE_WINDOWS = 64
DICTIONARY_BYTES = 64 << 10
MIN_MATCH_BYTES = 6
FOLDS = 3

# Minimum toxic to non-toxic frequency ratio and log-likelihood ratio for a discriminative word.
_MIN_RATIO, _MIN_EVIDENCE = 10, 7
_MIN_SAVING_CANDIDATES = range(1, 9)
# Smoothing term added to the window count, so a single-window text cannot have a density of 1.
_PRIOR_WINDOWS = 4
# Zstandard stores poorly compressible blocks raw. This prefix makes every window compressible.
_PRIMER = b"\1" * 16
# Padding for short words. It never occurs in normalized text, so a padded word matches only itself.
_FILLER = b"_"
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": MIN_MATCH_BYTES,
    "window_log": 18,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 4,
}


@dataclass(frozen=True)
class CompressionDictionaries:
    """Toxic and non-toxic dictionaries, equal in length so identical matches cost the same."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the bytes saved per window by the toxic dictionary for each padded text."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_nontoxic = _build_compressor(self.ordinary).compress
        for text in texts:
            starts = range(
                0, max(1, len(text) - WINDOW_BYTES + WINDOW_STEP), WINDOW_STEP
            )
            windows = (_PRIMER + text[start : start + WINDOW_BYTES] for start in starts)
            yield np.array(
                [len(compress_nontoxic(w)) - len(compress_toxic(w)) for w in windows]
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model on the square root of the peak density of flagged windows.

    A window is flagged if the toxic dictionary saves at least ``min_saving`` bytes.
    """

    dictionaries: CompressionDictionaries
    min_saving: int
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return each full text's toxicity probability. Null and empty texts score lowest."""
        return map_texts(text, self._score, "double", slice_bytes=1 << 20)

    def _score(self, texts: list[bytes]) -> pa.Array:
        savings = self.dictionaries.savings(_pad_words(texts))
        scores = np.array(
            [_compute_density_score(saved, self.min_saving) for saved in savings]
        )
        return pa.array(sigmoid(self.slope * scores + self.intercept))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_LIMIT
) -> ToxicityModel | ConstantModel:
    """Fit a model on documents whose ``toxic`` label is 0 or 1; see ``draw_training_sample``."""
    sample = draw_binary_sample(documents, labels, "toxic", limit)
    return train(sample) if len(sample.classes) == 2 else ConstantModel.of(sample)


def train(sample: TrainingSample) -> ToxicityModel:
    """Calibrate on out-of-fold scores, then train the final dictionaries on all folds."""
    padded_texts = [
        text for batch in iter_slices(sample.texts) for text in _pad_words(batch)
    ]
    order = np.argsort(sample.targets, kind="stable")
    folds = [
        [(padded_texts[i], sample.targets[i]) for i in order[fold::FOLDS]]
        for fold in range(FOLDS)
    ]
    fold_counts = [_WordCounts.of(fold) for fold in folds]

    savings = []
    for held_out_idx, fold in enumerate(folds):
        train_counts = [
            counts for i, counts in enumerate(fold_counts) if i != held_out_idx
        ]
        savings += _train_dictionaries(train_counts).savings([text for text, _ in fold])
    targets = np.array([target for fold in folds for _, target in fold])
    calibrations = {
        threshold: _fit_platt_scaling(
            np.array([_compute_density_score(saved, threshold) for saved in savings]),
            targets,
        )
        for threshold in _MIN_SAVING_CANDIDATES
    }
    min_saving = min(calibrations, key=calibrations.get)
    _, slope, intercept = calibrations[min_saving]
    intercept += sample.log_priors[1] - sample.log_priors[0]
    return ToxicityModel(_train_dictionaries(fold_counts), min_saving, slope, intercept)


def _pad_words(texts: list[bytes]) -> list[bytes]:
    """Apply ``normalize_texts`` and pad each word to the minimum match length.

    The length includes the trailing space but not the leading one, which a match on the previous
    word would consume.
    """
    width = MIN_MATCH_BYTES - 1
    return [
        b" ".join([b"", *[word.ljust(width, _FILLER) for word in text.split()], b""])
        for text in normalize_texts(texts)
    ]


@dataclass(frozen=True)
class _WordCounts:
    """Per-class document frequency of each word. Keys include the surrounding spaces."""

    toxic: Counter
    ordinary: Counter

    @classmethod
    def of(cls, examples: list[tuple[bytes, int]]) -> _WordCounts:
        counts = cls(Counter(), Counter())
        for text, is_toxic in examples:
            words = {
                b" %b " % word for word in set(text.split()) if len(word) < WINDOW_BYTES
            }
            (counts.toxic if is_toxic else counts.ordinary).update(words)
        return counts


def _train_dictionaries(fold_counts: list[_WordCounts]) -> CompressionDictionaries:
    toxic, nontoxic = Counter(), Counter()
    for counts in fold_counts:
        toxic.update(counts.toxic)
        nontoxic.update(counts.ordinary)
    toxic_rate = (toxic.total() + 1) / (toxic.total() + nontoxic.total() + 2)
    toxic_words = sorted(
        w
        for w, count in toxic.items()
        if count > 1 and _is_discriminative(count, nontoxic[w], toxic_rate)
    )
    toxic_dict = _train_zstd_dictionary(toxic_words)
    nontoxic_dict = _train_zstd_dictionary(_find_hard_negatives(toxic_words, nontoxic))
    return CompressionDictionaries(
        nontoxic_dict + toxic_dict, nontoxic_dict + bytes(len(toxic_dict))
    )


def _is_discriminative(n_toxic: int, n_nontoxic: int, toxic_rate: float) -> bool:
    """Return whether a word is significantly overrepresented in toxic texts.

    ``toxic_rate`` is the base rate: the fraction of all word counts that come from toxic texts.
    """
    total = n_toxic + n_nontoxic
    class_stats = (n_toxic, toxic_rate), (n_nontoxic, 1 - toxic_rate)
    return (
        n_toxic / toxic_rate >= _MIN_RATIO * n_nontoxic / (1 - toxic_rate)
        and sum(n * math.log(n / total / rate) for n, rate in class_stats if n)
        >= _MIN_EVIDENCE
    )


def _find_hard_negatives(
    toxic_words: list[bytes], nontoxic_counts: Counter
) -> list[bytes]:
    """Select the most frequent non-toxic word for each matchable substring of a toxic word."""
    uncovered = {sub for word in toxic_words for sub in _iter_substrings(word)} - set(
        toxic_words
    )
    prefixes = {sub[:MIN_MATCH_BYTES] for sub in uncovered}
    hard_negatives, excluded = [], set(toxic_words)
    for word in sorted(
        nontoxic_counts.keys() - excluded, key=lambda w: (-nontoxic_counts[w], w)
    ):
        starts = range(len(word) - MIN_MATCH_BYTES + 1)
        if any(word[start : start + MIN_MATCH_BYTES] in prefixes for start in starts):
            substrings = set(_iter_substrings(word))
            if substrings & uncovered and not substrings & excluded:
                uncovered -= substrings
                hard_negatives.append(word)
    return hard_negatives


def _iter_substrings(word: bytes) -> Iterator[bytes]:
    ends = range(MIN_MATCH_BYTES, len(word) + 1)
    return (
        word[start:end] for end in ends for start in range(end - MIN_MATCH_BYTES + 1)
    )


def _train_zstd_dictionary(words: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, weighting words equally so that rare ones are included."""
    padding = b"|" * 64
    corpus = b"|".join([padding, *words, padding])
    size = min(DICTIONARY_BYTES, 1024 + 2 * len(corpus))
    dictionary = zstandard.train_dictionary(
        size, [corpus] * 8, k=1024, d=8, split_point=1.0
    )
    return dictionary.as_bytes() + padding


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from raw dictionary content, as trained entropy tables would add noise."""
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compute_density_score(savings: np.ndarray, min_saving: int) -> float:
    """Return the square root of the highest smoothed density of flagged windows in any passage."""
    span = min(PASSAGE_WINDOWS, len(savings))
    prefix_sums = np.append(0, np.cumsum(savings >= min_saving))
    return math.sqrt(
        (prefix_sums[span:] - prefix_sums[:-span]).max() / (span + _PRIOR_WINDOWS)
    )


def _fit_platt_scaling(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling with Newton's method and return the loss, slope and intercept."""
    n_toxic = targets.sum()
    n_nontoxic = len(targets) - targets.sum()
    soft_targets = np.where(
        targets == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_nontoxic + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    coef = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coef)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-6 * np.eye(2)
        coef -= np.linalg.solve(hessian, features.T @ (probs - soft_targets))
    log_odds = features @ coef
    return (
        float(np.mean(np.logaddexp(0, log_odds) - soft_targets * log_odds)),
        *coef.tolist(),
    )
