"""Byte-level BPE, encoded by replaying the vocabulary's merges over a shard of the corpus.

A task gathers the distinct words of a shard of texts and lays their bytes end to end as linked
lists. An inverted index leads from each mergeable pair of tokens to the positions where it stands.
The merges are then applied in rank order, each to all of its positions at once, and only the two
neighbouring pairs of a merged position are indexed anew. So a word is encoded once per shard
however often it occurs, a huge word costs no more per byte than a short one, and nothing is
shuffled. The ids do not depend on where shards end.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from shopledger.llm.arrays import RaggedArray, dictionary_encode_parts, run_start_mask
from shopledger.llm.tasks import (
    map_arrays,
    iter_slices,
    to_struct_array,
    to_utf8_bytes,
    iter_values,
)

# The split pattern that goes with the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The text that shares one replay. More makes it faster, and takes about ten times that in memory.
SHARD_BYTES = 16 << 20

_SENTINEL = -1
_BATCH_ROWS = 128
# White space in UTF-8 begins with a control character, a space or one of these four bytes.
_IS_NON_SPACE_LEAD_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class BytePairCodec:
    """Encodes and decodes with a vocabulary of ranked byte strings. There are no special tokens.

    Each method gives a column, so other columns, repeated rows and empty tables need no care. A
    null text is encoded like an empty one, as no ids. Invalid UTF-8 survives a round trip.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        shard_bytes: int = SHARD_BYTES,
    ):
        tokens = sorted(ranks, key=ranks.get)
        single_bytes = [bytes([value]) for value in range(256)]
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or set(single_bytes) - ranks.keys()
        ):
            raise ValueError(
                "A vocabulary needs all 256 bytes, and ranks from 0 without gaps."
            )
        self.pattern = regex.compile(pattern)
        self.shard_bytes = shard_bytes
        self._spellings = RaggedArray.of_bytes(tokens)
        self._byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        self._merges = _MergeTable([_find_last_merge(token, ranks) for token in tokens])

    @classmethod
    def from_file(
        cls, path: str, pattern: str = SPLIT_PATTERN, shard_bytes: int = SHARD_BYTES
    ) -> BytePairCodec:
        """Read a ``.tiktoken`` file: a base64 token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(ranks, pattern, shard_bytes)

    def encode(self, text: Column | str) -> Column:
        """The token ids of each whole text."""

        def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (ids.to_arrow() for ids in self._encode_all(arrays))

        return map_arrays(to_utf8_bytes(text), compute, "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """The bytes that each list spells. A null list is empty; an unknown id fails the job."""

        def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for lists in arrays:
                for start in range(0, len(lists), _BATCH_ROWS):
                    yield self._decode(
                        RaggedArray.of_arrow(lists.slice(start, _BATCH_ROWS))
                    )

        return map_arrays(token_ids, compute, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """A struct of ``token_ids`` and what they are ``decoded`` to, in one visit to Python."""

        def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encode_all(arrays):
                yield to_struct_array(
                    token_ids=ids.to_arrow(), decoded=self._decode(ids)
                )

        return map_arrays(
            to_utf8_bytes(text), compute, "token_ids array<int>, decoded binary"
        )

    def _encode_all(self, arrays: Iterator[pa.Array]) -> Iterator[RaggedArray]:
        for shard in iter_slices(iter_values(arrays), self.shard_bytes):
            yield from self.encode_shard(shard)

    def encode_shard(self, texts: list[bytes]) -> Iterator[RaggedArray]:
        """The ids of the texts, a few texts at a time, from one replay over all their words."""
        words, phrases, rows = self._split(texts)
        encoded = _MergeState(
            self._merges, RaggedArray(self._byte_ids[words.values], words.offsets)
        ).run()
        for start, end in pairwise(accumulate(map(len, iter_slices(texts)), initial=0)):
            part = rows.take(np.arange(start, end))
            part = phrases.take(part.values).joined(part.offsets)
            yield encoded.take(part.values).joined(part.offsets)

    def _split(
        self, texts: list[bytes]
    ) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """The distinct words, phrases as numbers of words, and the texts as numbers of phrases."""
        phrases, rows = self._phrases(texts)
        numbers: dict[str, int] = defaultdict(count().__next__)
        found, lengths = [np.empty(0, np.int32)], []
        for part in iter_slices(phrases):
            split = [
                self.pattern.findall(text.decode(errors="surrogateescape"))
                for text in part
            ]
            found.append(np.fromiter(map(numbers.__getitem__, chain(*split)), np.int32))
            lengths += map(len, split)
        del phrases
        words = RaggedArray.of_bytes(
            [word.encode(errors="surrogateescape") for word in numbers]
        )
        return words, RaggedArray.of_lengths(np.concatenate(found), lengths), rows

    def _phrases(self, texts: list[bytes]) -> tuple[list[bytes], RaggedArray]:
        """Cut the texts where a match surely begins, so that each distinct phrase is split once.

        For ``SPLIT_PATTERN`` that is at a space before a character that is no white space. Of
        other patterns nothing is known, so for them a whole text is one phrase.
        """
        flat = RaggedArray.of_bytes(texts)
        if self.pattern.pattern != SPLIT_PATTERN:
            return dictionary_encode_parts(flat, flat.offsets)
        spaces = np.flatnonzero(flat.values[:-1] == ord(" "))
        spaces = spaces[_IS_NON_SPACE_LEAD_BYTE[flat.values[1:][spaces]]]
        return dictionary_encode_parts(
            flat, spaces[~np.isin(spaces, flat.offsets - 1, kind="table")]
        )

    def _decode(self, ids: RaggedArray) -> pa.Array:
        if not np.all((ids.values >= 0) & (ids.values < len(self._spellings))):
            raise ValueError("A token id is null or not in the vocabulary.")
        texts = self._spellings.take(ids.values).joined(ids.offsets)
        return pa.array([text.tobytes() for text in texts], pa.binary())


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """The two tokens that ``token`` is merged from, found by encoding its own bytes.

    Wherever a token arises in a text, its bytes have merged in this same order, so no other way
    of cutting it in two needs to be indexed.
    """
    if len(token) < 2:
        return _SENTINEL, _SENTINEL
    parts = [token[at : at + 1] for at in range(len(token))]
    rank = ranks[token]
    while len(parts) > 2:
        options = [ranks.get(left + right, rank) for left, right in pairwise(parts)]
        at = options.index(min(options))
        if options[at] >= rank:
            raise ValueError(
                f"The token {token!r} cannot be merged from tokens of lower rank."
            )
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class _MergeTable:
    """The pair that each token is merged from, and the way back from a pair to its token."""

    def __init__(self, pairs: list[tuple[int, int]]):
        self.pairs = np.array(pairs, np.int32)
        codes = self._codes(*self.pairs.T)
        self._ranks = np.argsort(codes).astype(np.int32)
        self._sorted_codes = codes[self._ranks]

    def group(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each rank that merges some of these pairs, with the indexes of those pairs."""
        codes = self._codes(left, right)
        order = np.argsort(codes)
        codes = codes[order]
        starts = np.flatnonzero(run_start_mask(codes))
        ends = np.append(starts, len(codes))[1:]
        slots = np.searchsorted(self._sorted_codes[:-1], codes[starts])
        known = self._sorted_codes[slots] == codes[starts]
        runs = (
            self._ranks[slots[known]].tolist(),
            starts[known].tolist(),
            ends[known].tolist(),
        )
        return ((rank, order[start:end]) for rank, start, end in zip(*runs))

    @staticmethod
    def _codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right


class _MergeState:
    """Words as linked lists of tokens, and the index from a pair's rank to its positions."""

    def __init__(self, merges: _MergeTable, words: RaggedArray):
        self.merges = merges
        self.words = words
        self.tokens = words.values
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[words.offsets[:-1]] = _SENTINEL
        self.after[words.offsets[1:] - 1] = _SENTINEL
        self.index: dict[int, list[np.ndarray]] = defaultdict(list)
        self._index_pairs(positions)

    def run(self) -> RaggedArray:
        for rank in range(len(self.merges.pairs)):
            if rank in self.index:
                self._merge(rank, np.concatenate(self.index.pop(rank)))
        return self.words.where(self.tokens != _SENTINEL)

    def _index_pairs(self, lefts: np.ndarray) -> None:
        lefts = lefts[self.after[lefts] != _SENTINEL]
        for rank, found in self.merges.group(
            self.tokens[lefts], self.tokens[self.after[lefts]]
        ):
            self.index[rank].append(lefts[found])

    def _merge(self, rank: int, lefts: np.ndarray) -> None:
        left_token, right_token = self.merges.pairs[rank]
        # An entry is stale if an earlier merge has taken one of its two tokens.
        lefts = lefts[self.tokens[lefts] == left_token]
        lefts = lefts[self.tokens[self.after[lefts]] == right_token]
        if not len(lefts):
            return
        if left_token == right_token:
            lefts = self._without_overlaps(np.sort(lefts))
        rights = self.after[lefts]
        followers = self.after[rights]
        self.tokens[lefts], self.tokens[rights] = rank, _SENTINEL
        self.after[lefts] = followers
        self.before[followers[followers != _SENTINEL]] = lefts[followers != _SENTINEL]
        leaders = self.before[lefts]
        leaders = leaders[(leaders != _SENTINEL) & (self.tokens[leaders] != rank)]
        self._index_pairs(np.concatenate([leaders, lefts]))

    def _without_overlaps(self, lefts: np.ndarray) -> np.ndarray:
        """In a run of equal tokens, every other pair from the left."""
        steps = np.arange(len(lefts))
        continues = np.append(False, self.after[lefts[:-1]] == lefts[1:])
        return lefts[
            (steps - np.maximum.accumulate(np.where(continues, 0, steps))) % 2 == 0
        ]
