"""Rotation, quantization and grid partitioning for a pigeonhole similarity join.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
Rotation preserves distances, and the per-block squared distances sum to the total. By the
pigeonhole principle, such a pair is within a proportional share of that bound in at least one block.

Rotated coordinates are quantized to small integers, and the radius is widened by the maximum
rounding error. Block distances are then exact in single precision and consistent across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np

from shopledger.llm.arrays import concat_ranges

# Norm of a unit vector after quantization. Sums of squares must stay below 2**24.
SCALE = 1024


@dataclass(frozen=True)
class Subspaces:
    """Splits vectors of a given ``dimension`` into blocks of ``block_dims`` coordinates."""

    dimension: int
    block_dims: int
    min_cosine: float

    @property
    def blocks(self) -> int:
        return math.ceil(self.dimension / self.block_dims)

    @property
    def radius(self) -> float:
        max_sq_distance = (2 - 2 * self.min_cosine) / self.blocks
        return SCALE * math.sqrt(max_sq_distance) + math.sqrt(self.block_dims)

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantize unit vectors into codes indexed by vector, block and coordinate."""
        rotated = (
            unit_vectors
            @ _random_rotation_matrix(self.blocks * self.block_dims)[: self.dimension]
        )
        return (
            np.rint(SCALE * rotated)
            .astype(np.int16)
            .reshape(-1, self.blocks, self.block_dims)
        )

    def within_budget(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of one block's ``left`` and ``right`` codes within the radius."""
        slack = math.floor(self.radius**2) - np.einsum("ij,ij->i", left, left)
        augmented_left = np.column_stack(
            [2 * left, slack, np.full(len(left), -1, left.dtype)]
        )
        augmented_right = np.column_stack(
            [
                right,
                np.ones(len(right), right.dtype),
                np.einsum("ij,ij->i", right, right),
            ]
        )
        return augmented_left @ augmented_right.T >= 0

    def cells(
        self, codes: np.ndarray, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign one block's codes to a grid of ``2**bits`` roughly balanced cells.

        Each code is assigned to its home cell and replicated to higher-numbered cells within the
        radius, so each nearby pair is compared exactly once. Returns the row index, cell id and
        home-cell flag for each assignment.
        """
        rows = np.arange(len(codes))
        cells, home_cells = np.zeros((2, len(codes)), np.int64)
        sq_distances = np.zeros(len(codes))
        for axis in range(min(bits, self.block_dims)):
            n_bins = 1 << len(range(axis, bits, self.block_dims))
            bin_edges = self._walls(n_bins)
            values = codes[:, axis].astype(float)
            home_cells = home_cells * n_bins + np.searchsorted(bin_edges, values) - 1
            first_bin, last_bin = (
                np.searchsorted(
                    bin_edges, values[rows] + [[-self.radius], [self.radius]]
                )
                - 1
            )
            counts = last_bin - first_bin + 1
            bins = concat_ranges(first_bin, counts)
            rows, cells, sq_distances = (
                np.repeat(column, counts) for column in (rows, cells, sq_distances)
            )
            sq_distances += (
                values[rows]
                - np.clip(values[rows], bin_edges[bins], bin_edges[bins + 1])
            ) ** 2
            in_radius = sq_distances <= self.radius**2
            rows, cells, sq_distances = (
                rows[in_radius],
                (cells * n_bins + bins)[in_radius],
                sq_distances[in_radius],
            )
        mask = cells >= home_cells[rows]
        return rows[mask], cells[mask], (cells == home_cells[rows])[mask]

    def _walls(self, n_bins: int) -> np.ndarray:
        """Return quantile bin edges. Coordinates are roughly normal after a random rotation."""
        distribution = NormalDist(0, SCALE / math.sqrt(self.blocks * self.block_dims))
        return np.array([-np.inf, *distribution.quantiles(n_bins), np.inf])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit norm in double precision, avoiding overflow on extreme values."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_rotation_matrix(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
