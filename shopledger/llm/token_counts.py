"""Count tokens under a unigram language model using Viterbi decoding over a prefix trie.

Each task inserts the distinct pre-tokens from a shard of texts into a trie. Every node stores the
score and token count of its prefix's best segmentation, so shared prefixes are scored only once.
The count at a word's terminal node is reused for all occurrences of that word. Tokens are never
materialized, no shuffle is required, and the counts are independent of shard boundaries.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import RaggedArray, dictionary_encode_parts
from shopledger.llm.tasks import map_arrays, iter_slices, to_utf8_bytes, iter_values

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest score.
WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Bytes of text per trie. Larger shards are faster but use more memory.
SHARD_BYTES = 8 << 20
# Minimum number of words that must reach a trie level to use vectorized scoring.
MIN_VECTORIZED_WIDTH = 64
# The automaton's transition cache is cleared between shards once it exceeds this size.
MAX_CACHED_TRANSITIONS = 500_000

_NUM_CODE_POINTS = sys.maxunicode + 1
# The first code points that require two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class UnigramModel:
    """Piece log probabilities and the SentencePiece model used for text normalization."""

    scores: dict[str, float]
    byte_fallback: bool
    model_proto: bytes

    @classmethod
    def from_file(cls, path: str) -> UnigramModel:
        """Load a SentencePiece model whose pieces do not cross word boundaries.

        BPE models store ranks rather than probabilities. Ranks are converted to probabilities
        using Zipf's law, so the resulting counts only approximate those of the BPE tokenizer.
        """
        proto = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in scores):
            raise ValueError("The model has pieces that span words.")
        if all(score.is_integer() for score in scores.values()):
            total = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, ids)), proto)

    def count(self, text: Column | str, shard_bytes: int = SHARD_BYTES) -> Column:
        """Return the token count of the most likely segmentation of each full text.

        Null and empty texts have zero tokens. An out-of-vocabulary character counts as one token
        per UTF-8 byte with byte fallback, or as a single token otherwise. Ties are broken in
        favor of the segmentation with the longest final piece.
        """

        def count_partition(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = TokenCounter(self)
            shards = iter_slices(iter_values(arrays), shard_bytes)
            return (pa.array(counter.count(shard), pa.int64()) for shard in shards)

        return map_arrays(to_utf8_bytes(text), count_partition, "long")


def aggregate_token_counts(
    documents: DataFrame, model: UnigramModel, *group_cols: str
) -> DataFrame:
    """Return ``n_documents``, ``n_bytes`` and ``n_tokens`` per group, including null keys."""
    return documents.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n_bytes"),
        F.coalesce(F.sum(model.count("text")), F.lit(0)).alias("n_tokens"),
    )


class TokenCounter:
    """Counts tokens per text, one shard at a time."""

    def __init__(self, model: UnigramModel, min_width: int = MIN_VECTORIZED_WIDTH):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.model_proto)
        self._normalize = processor.normalize
        self._matcher = PieceMatcher(model)
        self._wide_level = min_width

    def count(self, texts: list[bytes]) -> list[int]:
        normalized = RaggedArray.of_bytes(
            [self._normalize(text.decode(errors="replace")).encode() for text in texts]
        )
        words, rows = dictionary_encode_parts(
            normalized, _pre_token_starts(normalized.values)
        )
        if len(self._matcher) > MAX_CACHED_TRANSITIONS:
            self._matcher.clear()
        trie = ForwardTrie(
            self._matcher, [word.decode() for word in words], self._wide_level
        )
        return [int(trie.terminal_counts.take(word_ids).sum()) for word_ids in rows]


class PieceMatcher(dict):
    """An Aho-Corasick automaton over the vocabulary, with lazily computed transitions.

    Each state identifies the longest suffix of the input that is also a prefix of a piece. The
    dict maps ``_edge_key(state, code_point)`` to the next state. ``endings[state]`` lists the
    length and score of each piece ending at that state, longest first. The same scores are
    available as ``scores[state, -length]``.
    """

    def __init__(self, model: UnigramModel):
        self._model = model
        self._beginnings = {
            piece[:end] for piece in model.scores for end in range(len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        self._texts: list[str] = []
        self._states: dict[str, int] = {}
        self.endings: list[list[tuple[int, float]]] = []
        self.scores = np.full(
            (len(self._beginnings), max(map(len, model.scores))), -np.inf
        )
        self.spelled_in_bytes = np.zeros(len(self._beginnings), bool)
        self._add_state("")

    def __missing__(self, edge: int) -> int:
        state, code_point = divmod(edge, _NUM_CODE_POINTS)
        suffix = self._texts[state] + chr(code_point)
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        if suffix not in self._states:
            self._add_state(suffix)
        return self.setdefault(edge, self._states[suffix])

    def _add_state(self, text: str) -> None:
        state = len(self._texts)
        pieces = self._model.scores
        suffixes = (text[start:] for start in range(len(text)))
        matches = [
            (len(suffix), pieces[suffix]) for suffix in suffixes if suffix in pieces
        ]
        if text[-1:] not in pieces:
            matches.append((1, self._unknown_score))
            self.spelled_in_bytes[state] = self._model.byte_fallback
        for length, score in matches:
            self.scores[state, -length] = score
        self._states[text] = state
        self._texts.append(text)
        self.endings.append(matches)

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        edges, inverse = np.unique(_edge_key(states, code_points), return_inverse=True)
        return np.fromiter(map(self.__getitem__, edges.tolist()), np.int64)[inverse]


class _TrieLevel(NamedTuple):
    """Trie nodes at one depth. Each row holds the nearest ancestors' values, then the node's."""

    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray


class ForwardTrie:
    """Runs the Viterbi forward pass over a trie of distinct pre-tokens.

    Each node is scored once, and per-word token counts are stored in ``terminal_counts``. Scoring
    is vectorized level by level while at least ``min_width`` words remain. The remaining branches
    are traversed individually, since vectorization is not worth the overhead on small arrays.
    """

    def __init__(
        self,
        matcher: PieceMatcher,
        words: list[str],
        min_width: int = MIN_VECTORIZED_WIDTH,
    ):
        self._matcher = matcher
        self.nodes = 1
        self.terminal_counts = np.zeros(len(words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64)
        starts = np.cumsum(lengths) - lengths

        level = _TrieLevel(
            np.zeros(1, np.int64), np.zeros((1, 1)), np.zeros((1, 1), np.int64)
        )
        depth, active_ids, nodes = (
            0,
            np.arange(len(words)),
            np.zeros(len(words), np.int64),
        )
        while len(active_ids) >= min_width:
            edges = _edge_key(nodes, code_points[starts[active_ids] + depth])
            edges, nodes = np.unique(edges, return_inverse=True)
            level, depth = (
                self._next_level(level, *np.divmod(edges, _NUM_CODE_POINTS)),
                depth + 1,
            )
            is_terminal = lengths[active_ids] == depth
            self.terminal_counts[active_ids[is_terminal]] = level.counts[
                nodes[is_terminal], -1
            ]
            active_ids, nodes = active_ids[~is_terminal], nodes[~is_terminal]
        for node in np.unique(nodes):
            suffixes = {
                words[word_id][depth:]: word_id for word_id in active_ids[nodes == node]
            }
            self._follow_branch(suffixes, *(column[node].tolist() for column in level))

    def _next_level(
        self, level: _TrieLevel, parents: np.ndarray, code_points: np.ndarray
    ) -> _TrieLevel:
        matcher = self._matcher
        rows = np.arange(len(parents))
        states = matcher.advance(level.states[parents], code_points)
        lookback = min(level.scores.shape[1], matcher.scores.shape[1])
        scores = level.scores[parents, -lookback:]
        counts = level.counts[parents, -lookback:]
        candidate_scores = scores + matcher.scores[states, -lookback:]
        best_idx = candidate_scores.argmax(axis=1)
        fallback = (best_idx == lookback - 1) & matcher.spelled_in_bytes[states]
        n_tokens = 1 + fallback * np.digitize(code_points, _UTF8_LENGTH_BOUNDARIES)
        self.nodes += len(parents)
        return _TrieLevel(
            states,
            np.column_stack([scores, candidate_scores[rows, best_idx]]),
            np.column_stack([counts, counts[rows, best_idx] + n_tokens]),
        )

    def _follow_branch(
        self,
        suffixes: dict[str, int],
        state: int,
        scores: list[float],
        counts: list[int],
    ) -> None:
        """Score the word suffixes below a node in depth-first order."""
        matcher = self._matcher
        states = [state] * len(scores)
        previous = ""
        offset = len(scores)
        for suffix in sorted(suffixes):
            n_shared = len(commonprefix([previous, suffix]))
            del (
                states[offset + n_shared :],
                scores[offset + n_shared :],
                counts[offset + n_shared :],
            )
            for character in suffix[n_shared:]:
                state = matcher[_edge_key(states[-1], ord(character))]
                best_score, best_length = -math.inf, 1
                for length, score in matcher.endings[state]:
                    if score + scores[-length] > best_score:
                        best_score = score + scores[-length]
                        best_length = length
                fallback = best_length == 1 and matcher.spelled_in_bytes[state]
                states.append(state)
                scores.append(best_score)
                counts.append(
                    counts[-best_length] + (len(character.encode()) if fallback else 1)
                )
            self.nodes += len(suffix) - n_shared
            self.terminal_counts[suffixes[suffix]], previous = counts[-1], suffix


def _pre_token_starts(text: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of ``WORD_MARK`` in UTF-8 text."""
    first, second, third = WORD_MARK.encode()
    offsets = np.flatnonzero(
        (text[:-2] == first) & (text[1:-1] == second) & (text[2:] == third)
    )
    return offsets[np.diff(offsets, prepend=offsets[:1]) != 3]


def _edge_key(
    source: int | np.ndarray, code_point: int | np.ndarray
) -> int | np.ndarray:
    """Pack a source node or state and an outgoing code point into a single integer key."""
    return source * _NUM_CODE_POINTS + code_point
