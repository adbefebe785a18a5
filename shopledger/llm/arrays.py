"""Ragged arrays backed by flat NumPy buffers, and 64-bit rolling hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Must be odd so that its powers are invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """Contiguously stored sequences: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: list[bytes]) -> RaggedArray:
        return cls.of_lengths(
            np.frombuffer(b"".join(texts), np.uint8), list(map(len, texts))
        )

    @classmethod
    def of_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty."""
        values = list_array.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(
            values, list_array.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, dtype: type = np.int64) -> np.ndarray:
        """Return the parent sequence index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.lengths())

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the sequences at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving sequence boundaries."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate sequences ``offsets[i]:offsets[i + 1]`` into one, for each ``i``."""
        return RaggedArray(self.values, self.offsets[offsets])

    def as_sets(self) -> RaggedArray:
        """Return a copy with each sequence sorted and deduplicated."""
        sorted_array = RaggedArray(self.values.copy(), self.offsets)
        for sequence in sorted_array:
            sequence.sort()
        is_first = run_start_mask(sorted_array.values)
        is_first[self.offsets[:-1][self.lengths() > 0]] = True
        return sorted_array.where(is_first)

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow, reinterpreting uint64 hashes as int64 as Spark integers are signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def dictionary_encode_parts(
    texts: RaggedArray, split_offsets: np.ndarray
) -> tuple[list[bytes], RaggedArray]:
    """Split texts at the byte offsets; return the distinct parts and each text's part indices."""
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[split_offsets] = is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.values)]
    parts = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    indices = RaggedArray(
        parts.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
    )
    return parts.dictionary.to_numpy(zero_copy_only=False).tolist(), indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each 64-bit value with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of ``HASH_BASE`` and their inverses, modulo 2**64."""
    base = HASH_BASE
    inverse = pow(HASH_BASE, -1, 1 << 64)
    return (
        np.full(count, base, np.uint64).cumprod(),
        np.full(count, inverse, np.uint64).cumprod(),
    )


class RollingHash:
    """Karp-Rabin rolling hash that precomputes prefix sums to hash any window in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = hash_powers(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.view(np.uint64) * powers, out=self._sums[1:])

    def at(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[starts + width] - self._sums[starts]) * self._inverses[starts]
        )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def unpack_rows(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
