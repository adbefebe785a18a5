"""Document quality from a byte-level convolutional network in NumPy.

A text is cut into overlapping chunks that cover all of it. In each chunk, learned filters slide
over embedded bytes and are max-pooled, and a hidden layer describes the chunk. The mean and the
maximum of those descriptions over the chunks give one probability. The network is fitted on a
bounded sample, and every task scores its own texts with it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from shopledger.llm.arrays import RaggedArray
from shopledger.llm.tasks import map_texts
from shopledger.llm.training import (
    DEFAULT_LIMIT,
    ConstantModel,
    TrainingSample,
    SampleLimit,
    draw_binary_sample,
    sigmoid,
)

CHUNK_BYTES, CHUNK_STEP = 256, 240
EMBEDDING_DIMS = 8
FILTERS, FILTER_BYTES, FILTER_STEP = 32, 6, 2
HIDDEN_UNITS = 24

# Fills up a short text. It never occurs in UTF-8.
_PADDING = b"\xff"
_CHUNK_BATCH_SIZE = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Adam takes ``steps`` steps, each on ``texts`` texts and at most ``chunks`` chunks of each."""

    steps: int = 300
    texts: int = 32
    chunks: int = 6
    learning_rate: float = 0.02
    weight_decay: float = 0.05


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class QualityNetwork(NamedTuple):
    """The weights of all layers."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, random: np.random.Generator) -> QualityNetwork:
        def layer(inputs: int, *shape: int) -> np.ndarray:
            return random.standard_normal((inputs, *shape), np.float32) * inputs**-0.5

        return cls(
            embedding=random.standard_normal((256, EMBEDDING_DIMS), np.float32) / 2,
            filters=layer(FILTER_BYTES * EMBEDDING_DIMS, FILTERS),
            hidden=layer(FILTERS, HIDDEN_UNITS),
            hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
            output=layer(2 * HIDDEN_UNITS),
            output_bias=np.zeros(1, np.float32),
        )

    def score(self, text: Column | str) -> Column:
        """The probability that each whole text is good. A null or empty one is a blank chunk."""
        return map_texts(text, self._score, "double")

    def log_odds(self, texts: RaggedArray) -> np.ndarray:
        pooled = np.concatenate(
            [self._responses(part).max(axis=0) for part in _batch_chunks(texts)]
        )
        return (
            self._summaries(self._describe(pooled), texts) @ self.output
            + self.output_bias
        )

    def gradient(self, texts: RaggedArray, targets: np.ndarray) -> QualityNetwork:
        """The gradient of the mean cross-entropy, by back-propagation."""
        peaks = np.concatenate(
            [self._responses(part).argmax(axis=0) for part in _batch_chunks(texts)]
        )
        # Max-pooling passes only the bytes under each filter's peak, forwards and backwards.
        places = FILTER_STEP * peaks.T[:, :, None] + np.arange(FILTER_BYTES)
        seen = texts.values[np.arange(len(peaks))[:, None], places]
        inputs = self.embedding.take(seen, axis=0).reshape(FILTERS, len(peaks), -1)
        pooled = np.einsum("fci,if->cf", inputs, self.filters)
        described = self._describe(pooled)
        summaries = self._summaries(described, texts)

        d_odds = (sigmoid(summaries @ self.output + self.output_bias) - targets) / len(
            texts
        )
        owners = texts.owners()
        by_mean, by_max = np.split(self.output, 2)
        is_max = described == summaries[owners, HIDDEN_UNITS:]
        max_share = (
            is_max / np.add.reduceat(is_max, texts.offsets[:-1], dtype=np.int64)[owners]
        )
        d_described = d_odds[owners, None] * (
            by_mean / texts.lengths()[owners, None] + by_max * max_share
        )
        d_hidden = (d_described * (1 - described**2)).astype(pooled.dtype)
        d_pooled = d_hidden @ self.hidden.T
        d_inputs = (d_pooled.T[:, :, None] * self.filters.T[:, None]).reshape(
            -1, EMBEDDING_DIMS
        )
        return QualityNetwork(
            embedding=np.stack(
                [np.bincount(seen.ravel(), d, 256) for d in d_inputs.T], axis=1
            ),
            filters=np.einsum("fci,cf->if", inputs, d_pooled),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_odds @ summaries,
            output_bias=d_odds.sum(keepdims=True),
        )

    def _score(self, texts: list[bytes]) -> pa.Array:
        return pa.array(sigmoid(self.log_odds(chunk_texts(texts)).astype(np.float64)))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter's response, by position, chunk and filter."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)
        inputs = windows[:, :: FILTER_STEP * EMBEDDING_DIMS].swapaxes(0, 1)
        responses = inputs.reshape(-1, len(self.filters)) @ self.filters
        return responses.reshape(-1, len(chunks), FILTERS)

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    @staticmethod
    def _summaries(described: np.ndarray, texts: RaggedArray) -> np.ndarray:
        starts = texts.offsets[:-1]
        means = (
            np.add.reduceat(described, starts, dtype=np.float64)
            / texts.lengths()[:, None]
        )
        return np.hstack([means, np.maximum.reduceat(described, starts)])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = DEFAULT_LIMIT,
    schedule: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityNetwork | ConstantModel:
    """Learn from documents whose ``quality`` in ``labels`` is 0 or 1; see ``training_sample``."""
    sample = draw_binary_sample(documents, labels, "quality", limit)
    return (
        train(sample, schedule)
        if len(sample.classes) == 2
        else ConstantModel.of(sample)
    )


def train(
    sample: TrainingSample, schedule: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> QualityNetwork:
    """Fit a network to a sample of two classes. The same sample gives the same network."""
    random = np.random.default_rng(0)
    network = QualityNetwork.untrained(random)
    chunks = list(chunk_texts(sample.texts))
    by_class = [np.flatnonzero(sample.targets == target) for target in (0, 1)]
    means, squares = ([np.zeros_like(layer) for layer in network] for _ in range(2))
    for step in range(1, schedule.steps + 1):
        drawn = np.concatenate(
            [random.choice(rows, schedule.texts // 2) for rows in by_class]
        )
        some = [random.permutation(chunks[row])[: schedule.chunks] for row in drawn]
        batch = RaggedArray.of_lengths(np.concatenate(some), list(map(len, some)))
        gradients = network.gradient(batch, sample.targets[drawn])
        rate = schedule.learning_rate * min(1, 2 * (1 - (step - 1) / schedule.steps))
        for layer, gradient, mean, square in zip(network, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            )
            layer -= rate * (direction + schedule.weight_decay * layer)
    # The steps saw both classes equally often; the corpus does not.
    shares = sample.log_priors + np.log(list(map(len, by_class)))
    return network._replace(output_bias=network.output_bias + shares[1] - shares[0])


def chunk_texts(texts: list[bytes]) -> RaggedArray:
    """For each text, rows of ``CHUNK_BYTES`` bytes. The last ends where the text ends."""
    chunks, counts = [], []
    for text in texts:
        text = text.ljust(CHUNK_BYTES, _PADDING)
        last = len(text) - CHUNK_BYTES
        starts = [*range(0, last, CHUNK_STEP), last]
        chunks += [text[start : start + CHUNK_BYTES] for start in starts]
        counts.append(len(starts))
    return RaggedArray.of_lengths(
        np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, CHUNK_BYTES), counts
    )


def _batch_chunks(texts: RaggedArray) -> list[np.ndarray]:
    return np.split(
        texts.values, range(_CHUNK_BATCH_SIZE, len(texts.values), _CHUNK_BATCH_SIZE)
    )
