"""Shared similarity join utilities: bounded-size tiles, spanning forests and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.operators.components import find_connected_components
from shopledger.operators.joins import lookup_join


def assign_tiles(memberships: DataFrame, capacity: int) -> DataFrame:
    """Partition each group into tiles so that every probe-target pair occurs in exactly one tile.

    ``memberships`` has ``group``, ``key``, ``weight`` and the flags ``probe`` and ``target``. A
    tile's total weight per role is capped at roughly ``capacity``, regardless of group size. Each
    row is replicated once per assigned ``tile``, with the flags set to its roles in that tile.
    """

    def count_blocks(role: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(role), F.col("weight"))) / capacity)

    def get_role_tiles(role: str, tiles: Column) -> Column:
        return F.when(F.col(role), tiles).otherwise(F.array())

    grid_shapes = memberships.groupBy("group").agg(
        count_blocks("probe").alias("high"), count_blocks("target").alias("wide")
    )
    height = F.col("high")
    width = F.col("wide")
    tile = F.col("tile")
    row_start = F.pmod(F.xxhash64("key"), height) * width
    row_end = row_start + width - 1
    grid_column = F.pmod(F.xxhash64("key"), width)
    tiles = F.array_union(
        get_role_tiles("probe", F.sequence(row_start, row_end)),
        get_role_tiles("target", F.sequence(grid_column, height * width - 1, width)),
    )
    roles = {
        "probe": F.col("probe") & tile.between(row_start, row_end),
        "target": F.col("target") & (tile % width == grid_column),
    }
    assignments = lookup_join(memberships, grid_shapes.dropna(), "group").withColumn(
        "tile", F.explode(tiles)
    )
    return assignments.withColumns(roles).drop("high", "wide", "weight")


class UnionFind:
    """Tracks connected rows within a tile, so the tile only needs to emit a spanning forest."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def apart(self, node: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that are not yet connected to ``node``."""
        return candidates[self.roots[candidates] != self.roots[node]]

    def connect(self, node: int, neighbors: np.ndarray) -> None:
        """Merge the components of ``neighbors`` under the root of ``node``."""
        roots_to_merge = self.roots[self.apart(node, neighbors)]
        if len(roots_to_merge):
            self.roots[np.isin(self.roots, roots_to_merge)] = self.roots[node]


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``first``: the ``id`` and ``key`` of the lowest-ID node in each node's component.

    ``key`` must be unique in ``nodes``. Each edge connects a ``key`` to a ``root``.
    """
    roots = find_connected_components(edges, "key", "root").withColumnRenamed(
        "node", "key"
    )
    node_ref = F.struct(F.col(id_column).alias("id"), "key")
    representatives = (
        nodes.join(roots, "key").groupBy("root").agg(F.min(node_ref).alias("first"))
    )
    assignments = lookup_join(roots, representatives, "root").drop("root")
    return nodes.join(assignments, "key", "left").withColumn(
        "first", F.coalesce("first", node_ref)
    )
