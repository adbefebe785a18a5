"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A chain of n
nodes converges in about log n iterations, the edge count never grows, and a node's neighbours are
only aggregated, never collected. Every edge points from a ``node`` to a smaller ``parent``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.joins import lookup_join
from shopledger.sources.scratch import ScratchSpace


def find_connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its component."""
    scratch = ScratchSpace()
    edges = scratch.keep(
        links.where(F.col(src_column) != F.col(dst_column))
        .select(
            F.greatest(src_column, dst_column).alias("node"),
            F.least(src_column, dst_column).alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.keep_only(_small_star(_large_star(edges)))
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent", how="left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    src_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, _get_min_parents(edges), "node")
        .select(src_node.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    return (
        edges.select(F.posexplode(F.array("parent", "node")).alias("has_parent", "end"))
        .groupBy("end")
        .agg(F.max("has_parent").alias("has_parent"), F.count("*").alias("edges"))
        .where((F.col("has_parent") == 1) & (F.col("edges") > 1))
        .isEmpty()
    )
