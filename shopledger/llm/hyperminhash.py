"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The high bits of a hash select its bucket. Each bucket's minimum hash is stored in a 16-bit register
using a float-like encoding: the number of leading zeros and the first bits after the leading one.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from shopledger.llm.arrays import RaggedArray, mix64, run_start_mask

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0
# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its estimate is this many standard deviations below the threshold.
SAFETY_DEVIATIONS = 5

_FLOAT_BITS = 53


def compute_registers(hash_sets: RaggedArray) -> np.ndarray:
    """Return one row of registers for each sorted set of 64-bit hashes."""
    slots = hash_sets.owners() * BUCKETS + (
        hash_sets.values >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    is_bucket_min = run_start_mask(slots)
    suffixes = (
        (hash_sets.values[is_bucket_min] << BUCKET_BITS) >> (64 - _FLOAT_BITS)
    ) | 1
    fraction, bit_length = np.frexp(suffixes.astype(np.float64))
    leading_zeros = _FLOAT_BITS - bit_length
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full(len(hash_sets) * BUCKETS, EMPTY_REGISTER, np.uint16)
    registers[slots[is_bucket_min]] = ((leading_zeros + 1) << MANTISSA_BITS) | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width, in registers, that satisfies ``MAX_FALSE_NEGATIVE_RATE``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (BUCKETS // w) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one 64-bit key per band of ``width`` registers. Different bands get different keys."""
    source_buckets = _find_densification_sources(registers)
    densified = (
        (source_buckets << 16) | np.take_along_axis(registers, source_buckets, axis=1)
    ).astype(np.uint64)
    register_hashes = mix64(densified | (np.arange(BUCKETS, dtype=np.uint64) << 32))
    num_bands = BUCKETS // width
    return (
        register_hashes[:, : num_bands * width]
        .reshape(-1, num_bands, width)
        .sum(axis=2)
    )


def estimate_jaccard(
    sketch: np.ndarray, other_sketches: np.ndarray, size: int, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between ``sketch`` and each of ``other_sketches``.

    Returns the estimates, corrected for random collisions, and the number of buckets each uses.
    """
    num_occupied = np.count_nonzero(sketch | other_sketches, axis=-1)
    num_matching = num_occupied - np.count_nonzero(sketch != other_sketches, axis=-1)
    return (
        num_matching - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, num_occupied: np.ndarray
) -> np.ndarray:
    """Return whether each estimate is consistent with a true similarity of at least ``threshold``."""
    std_dev = np.sqrt(threshold * (1 - threshold) / num_occupied)
    return estimates >= threshold - SAFETY_DEVIATIONS * std_dev - 1 / num_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collision count for disjoint, non-empty sets of these sizes."""
    union_sizes = size + other_sizes
    return (
        size
        * other_sizes
        / union_sizes
        * np.interp(np.log2(union_sizes / BUCKETS), *_collision_curve())
    )


@cache
def _collision_curve() -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the expected quantization step of a bucket's minimum hash by log2 bucket load."""
    log_loads = np.arange(-BUCKET_BITS, 40, 1 / 16)
    loads = 2.0 ** log_loads[:, None]
    lower_bounds = 0.5 ** np.arange(1, _FLOAT_BITS + 1)
    probs = np.exp(-loads * lower_bounds) - np.exp(-loads * 2 * lower_bounds)
    return log_loads, probs @ lower_bounds / (1 << MANTISSA_BITS)


@cache
def _probe_orders() -> np.ndarray:
    """Return a matrix whose column ``b`` is bucket ``b``'s fixed, pseudorandom probe sequence."""
    return (
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(BUCKETS, -1)
        .argsort(axis=0)
    )


def _find_densification_sources(registers: np.ndarray) -> np.ndarray:
    """Map each bucket to itself or, if empty, to the first non-empty bucket in its probe sequence.

    Without densification, short texts would match on bands that are empty in both sketches.
    """
    source_buckets = np.tile(np.arange(BUCKETS), (len(registers), 1))
    rows, buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for probe_step in _probe_orders():
        if not len(rows):
            break
        probed_buckets = probe_step[buckets]
        source_buckets[rows, buckets] = probed_buckets
        is_empty = registers[rows, probed_buckets] == EMPTY_REGISTER
        rows, buckets = rows[is_empty], buckets[is_empty]
    return source_buckets
