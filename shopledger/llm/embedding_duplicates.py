"""Near-duplicate embedding detection using an exact pigeonhole similarity join over subspaces.

Identical vectors are deduplicated first. Each vector is rotated and split into blocks (see
``subspaces``), and each block is range-joined on a grid that gets finer as the table grows. Skewed
cells are split into tiles of bounded size. A pair is assigned to the first block in which it is
within the distance budget, which deduplicates candidates without materializing them. Its cosine
similarity is then verified in double precision. Each tile emits only counts and a spanning forest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import pack_rows, unpack_rows
from shopledger.llm.linking import UnionFind, assign_tiles, with_connected_components
from shopledger.llm.subspaces import Subspaces, l2_normalize
from shopledger.llm.tasks import Batches, map_batches, map_groups, to_struct_array
from shopledger.operators.joins import lookup_join
from shopledger.sources.scratch import ScratchSpace, materialize

_PROBE_BATCH_SIZE = 256
_CELL_ASSIGNMENT_SCHEMA = "codes binary, stays array<struct<group long, home boolean>>"
# A group ID packs the dimension, block and cell, from high bits to low.
_DIMENSION_SHIFT, _BLOCK_SHIFT = 47, 31


@dataclass(frozen=True)
class PigeonholeJoin:
    """Settings for linking vectors whose cosine similarity is at least ``min_cosine``.

    ``block_dims`` and ``cell_vectors`` affect performance only.
    """

    min_cosine: float = 0.95
    block_dims: int = 8
    cell_vectors: int = 8192

    def __post_init__(self) -> None:
        if (
            not -1 <= self.min_cosine <= 1
            or min(self.block_dims, self.cell_vectors) < 1
        ):
            raise ValueError("min_cosine must be from -1 to 1, and the sizes positive.")

    def subspaces(self, dimension: int) -> Subspaces:
        return Subspaces(dimension, self.block_dims, self.min_cosine)


DEFAULT_JOIN = PigeonholeJoin()


def cluster_embeddings(
    embeddings: DataFrame, join: PigeonholeJoin = DEFAULT_JOIN
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows that are directly linked, including duplicate rows.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and that vector is
    marked ``kept``. Vectors that are null, empty or zero, contain a null or non-finite element, or
    have a null ID are never linked and always kept. Vectors of different dimensions are never
    linked. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    key = F.when(is_valid, F.xxhash64("embedding")).alias("key")
    rows = embeddings.select("vec_id", "embedding", key)
    valid_rows = rows.where(F.col("key").isNotNull())
    distinct = valid_rows.groupBy("key").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    assign_cells = partial(
        _assign_cells, join=join, bits=(rows.count() // join.cell_vectors).bit_length()
    )
    schema = f"{distinct.schema.toDDL()}, {_CELL_ASSIGNMENT_SCHEMA}"
    with ScratchSpace() as scratch:
        vectors = scratch.keep(map_batches(distinct, assign_cells, schema))
        memberships = vectors.select("key", F.inline("stays")).withColumns(
            {"probe": F.lit(True), "target": F.col("home"), "weight": F.lit(1)}
        )
        tiles = lookup_join(
            assign_tiles(memberships, 2 * join.cell_vectors),
            vectors.drop("vec_id", "stays"),
            "key",
        )
        edges = scratch.keep(
            map_groups(
                tiles.groupBy("group", "tile"),
                partial(_join_tile, join=join),
                "key long, links long, root long",
            )
        )
        link_counts = edges.groupBy("key").agg(F.sum("links").alias("links"))
        results = with_connected_components(vectors, edges, "vec_id").join(
            link_counts, "key", "left"
        )
        results = results.select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("first.id").alias("component_id"),
        )
        clustered_rows = lookup_join(
            valid_rows.select("vec_id", "key"), results, "key"
        ).drop("key")
        invalid_rows = rows.where(F.col("key").isNull()).select(
            "vec_id", F.lit(0), "vec_id"
        )
        is_representative = F.col("vec_id").eqNullSafe(F.col("component_id"))
        return materialize(
            clustered_rows.union(invalid_rows).withColumn("kept", is_representative)
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign_cells(batches: Batches, join: PigeonholeJoin, bits: int) -> Batches:
    """Append each vector's quantized ``codes`` and cell assignments (``stays``) for all blocks."""
    for input_batch in batches:
        dimensions = input_batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            batch = input_batch.filter(dimensions == dimension)
            subspaces = join.subspaces(dimension)
            codes = subspaces.codes(l2_normalize(_to_matrix(batch["embedding"])))
            block_assignments = []
            for block in range(subspaces.blocks):
                rows, cells, is_home = subspaces.cells(codes[:, block], bits)
                block_assignments.append(
                    (
                        rows,
                        dimension << _DIMENSION_SHIFT | block << _BLOCK_SHIFT | cells,
                        is_home,
                    )
                )
            rows, groups, is_home = map(np.concatenate, zip(*block_assignments))
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1)).astype(
                np.int32
            )
            assignments = pa.ListArray.from_arrays(
                offsets, to_struct_array(group=groups[order], home=is_home[order])
            )
            yield batch.append_column("codes", pack_rows(codes)).append_column(
                "stays", assignments
            )


def _join_tile(tile: pa.Table, join: PigeonholeJoin) -> pa.Table:
    """Return each linked ``key`` with its ``links`` count and union-find ``root`` for this tile."""
    keys, copies, is_home, is_probe, is_target = (
        tile[name].to_numpy() for name in ("key", "copies", "home", "probe", "target")
    )
    unit_vectors = l2_normalize(_to_matrix(tile["embedding"].combine_chunks()))
    subspaces = join.subspaces(unit_vectors.shape[1])
    block = (tile["group"][0].as_py() % (1 << _DIMENSION_SHIFT)) >> _BLOCK_SHIFT
    codes = unpack_rows(tile["codes"], np.int16).reshape(
        len(keys), subspaces.blocks, -1
    )
    codes = np.ascontiguousarray(codes.swapaxes(0, 1), np.float32)

    # Sweep along the block's last axis, which the grid partitions last.
    sweep_coords = codes[block, :, -1]
    order = np.argsort(sweep_coords)
    probes = order[is_probe[order]]
    targets = order[is_target[order]]
    link_counts = np.zeros(len(keys), np.int64)
    forest = UnionFind(len(keys))
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        left = probes[start : start + _PROBE_BATCH_SIZE]
        bounds = (
            sweep_coords[left[0]] - subspaces.radius - 1,
            sweep_coords[left[-1]] + subspaces.radius + 1,
        )
        right = targets[slice(*np.searchsorted(sweep_coords[targets], bounds))]
        candidate_mask = subspaces.within_budget(
            codes[block, left], codes[block, right]
        )
        left, right, candidate_mask = _prune_candidate_matrix(
            left, right, candidate_mask
        )
        candidate_mask &= ~is_home[left, None] | (keys[left, None] < keys[right])
        for prior_codes in codes[:block]:
            left, right, candidate_mask = _prune_candidate_matrix(
                left, right, candidate_mask
            )
            candidate_mask &= ~subspaces.within_budget(
                prior_codes[left], prior_codes[right]
            )
        left, right, candidate_mask = _prune_candidate_matrix(
            left, right, candidate_mask
        )
        candidate_mask &= unit_vectors[left] @ unit_vectors[right].T >= join.min_cosine
        left, right, candidate_mask = _prune_candidate_matrix(
            left, right, candidate_mask
        )
        link_counts[left] += candidate_mask @ copies[right]
        link_counts[right] += copies[left] @ candidate_mask
        for probe, match_mask in zip(left, candidate_mask):
            forest.connect(probe, right[match_mask])
    return pa.table(
        {"key": keys, "links": link_counts, "root": keys[forest.roots]}
    ).filter(link_counts > 0)


def _prune_candidate_matrix(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop the rows and columns that have no remaining candidates."""
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    return left[rows], right[columns], mask.compress(columns, axis=1)[rows]
