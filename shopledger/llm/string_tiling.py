"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from shopledger.llm.arrays import RollingHash


class Tile(NamedTuple):
    """A match of ``size`` consecutive tokens, with its start offsets in the pattern and text."""

    pattern_start: int
    text_start: int
    size: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_size: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_size``.

    Tokens are 64-bit integers. Tiles never overlap in either sequence and may appear in any order.
    Ties are broken by earliest position in the pattern, then in the text.
    """
    sequences = _MarkedSequence(pattern), _MarkedSequence(text)
    tiles: list[Tile] = []
    size = min(len(pattern), len(text))
    while (size := _longest_match_length(*sequences, min_size, size)) >= min_size:
        tiles += _mark_matches(*sequences, size)
        size -= 1
    return tiles


class _MarkedSequence:
    """A token sequence that tracks which tokens are already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def windows(self, size: int) -> tuple[list[int], list[int]]:
        """Return the hashes and start offsets of all windows with no marked tokens."""
        marked_counts = np.append(0, self.marked.cumsum())
        starts = np.flatnonzero(marked_counts[size:] == marked_counts[:-size])
        return self._hash.at(starts, size).tolist(), starts.tolist()

    def still_free(self, start: int, size: int) -> bool:
        """Return whether the window is unmarked. No tile is shorter, so checking its ends suffices."""
        return not (self.marked[start] or self.marked[start + size - 1])


def _longest_match_length(
    pattern: _MarkedSequence, text: _MarkedSequence, low: int, high: int
) -> int:
    """Binary search for the longest unmarked hash match. The result is below ``low`` if none."""
    size = high
    while low <= high:
        if set(pattern.windows(size)[0]).isdisjoint(text.windows(size)[0]):
            high = size - 1
        else:
            low = size + 1
        size = (low + high) // 2
    return high


def _mark_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, size: int
) -> list[Tile]:
    starts_by_hash = defaultdict(deque)
    for window_hash, start in zip(*text.windows(size)):
        starts_by_hash[window_hash].append(start)
    tiles = []
    for window_hash, start in zip(*pattern.windows(size)):
        candidates = starts_by_hash[window_hash]
        while candidates and not text.still_free(candidates[0], size):
            candidates.popleft()
        if candidates and pattern.still_free(start, size):
            pattern_span = slice(start, start + size)
            text_span = slice(candidates[0], candidates[0] + size)
            if np.array_equal(pattern.tokens[pattern_span], text.tokens[text_span]):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, candidates[0], size))
    return tiles
