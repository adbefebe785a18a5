"""Near-duplicate detection using LSH on HyperMinHash sketches, with exact Jaccard verification.

1. Sketch every text in one pass and deduplicate identical shingle sets.
2. Select sets that share a band as candidates. Each candidate's ``anchor`` is the most central set
   in any of its buckets, which in a group of copies is the original.
3. Compare each candidate with its anchor. This resolves most buckets, of any size, in linear
   time.
4. In the remaining buckets, compare each set that did not match the anchor with all members.
   No matches are lost, and bucket sizes are not capped.

Comparisons run in tiles of bounded size: first on the sketches, then on the full sets. Each tile
emits only a spanning forest rather than every matching pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm import hyperminhash
from shopledger.llm.arrays import RaggedArray, pack_rows, unpack_rows
from shopledger.llm.decisions import document_key, split_by_decisions
from shopledger.llm.linking import UnionFind, assign_tiles, with_connected_components
from shopledger.llm.tasks import map_groups, map_texts, iter_slices, to_struct_array
from shopledger.llm.words import shingle_sets
from shopledger.operators.joins import bloom_semi_join, lookup_join
from shopledger.sources.scratch import ScratchSpace, materialize

# Shingle budget for each side of a comparison tile.
TILE_SHINGLES = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100."
            )

    def holds(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * union_sizes


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``. Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than
    one shingle counts as a single shingle. Rows with null or blank text, or a null ``doc_id``,
    never match and are kept. Duplicate rows get the same result, and different texts with the same
    id are separate documents. Other columns are ignored.
    """
    component_id = F.col("first.id")
    return _assign_components(documents, similarity, tile_shingles).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the row with the smallest id in each cluster; see ``cluster_near_duplicates``.

    Rows with the same id and text are deduplicated. Ties are broken by content, not by row order.
    """
    decisions = materialize(
        _assign_components(documents, similarity, TILE_SHINGLES)
        .groupBy("key", (F.col("key") == F.col("first.key")).alias("stays"))
        .count()
        .where(~F.col("stays") | (F.col("count") > 1))
    )
    affected, unaffected = split_by_decisions(documents, decisions)
    deduplicated = affected.groupBy("key").agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    retained = deduplicated.join(decisions.where(~F.col("stays")), "key", "left_anti")
    return unaffected.union(retained.select("document.*"))


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles`` and the component's ``first`` document per row."""
    sketch = map_texts(
        "text",
        partial(_compute_sketches, similarity=similarity),
        "n_shingles long, digest binary, registers binary, bands array<long>",
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with ScratchSpace() as scratch:
        sketches = scratch.keep(
            documents.select(document_key(), "doc_id", sketch.alias("sketch")).select(
                "key", "doc_id", "sketch.*"
            )
        )
        unique_sets = scratch.keep(
            sketches.where(is_eligible)
            .groupBy("digest")
            .agg(
                F.min(
                    F.struct("doc_id", "key", "n_shingles", "registers", "bands")
                ).alias("set")
            )
            .select("digest", "set.*")
        )
        anchors = _assign_anchors(unique_sets, scratch)
        texts = bloom_semi_join(
            documents.select(document_key(), "text"), anchors, "key"
        )
        registers = bloom_semi_join(
            unique_sets.select("key", "n_shingles", "registers"), anchors, "key"
        )
        candidates = scratch.keep(
            texts.dropDuplicates(["key"]).join(anchors, "key").join(registers, "key")
        )
        find_edges = partial(
            _find_similarity_edges, candidates, similarity, tile_shingles
        )
        anchor_edges = scratch.keep(find_edges(_build_anchor_groups(candidates)))
        edges = anchor_edges.union(
            find_edges(scratch.keep(_build_unresolved_groups(candidates, anchor_edges)))
        )

        representatives = with_connected_components(
            unique_sets, edges, "doc_id"
        ).select("digest", "first")
        rows = sketches.select("key", "doc_id", "n_shingles", "digest")
        singletons = rows.where(~is_eligible).withColumn(
            "first", F.struct("doc_id", "key")
        )
        clustered = lookup_join(rows.where(is_eligible), representatives, "digest")
        return materialize(clustered.union(singletons).drop("digest"))


def _compute_sketches(
    texts: list[bytes], similarity: SimilarityConfig
) -> pa.StructArray:
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = sets.lengths()
    registers = hyperminhash.compute_registers(sets)
    # If one extra shingle takes a set below the threshold, it can only match identical sets.
    needs_banding = similarity.holds(sizes, sizes + 1)
    band_width = hyperminhash.choose_band_width(similarity.percent / 100)
    band_keys = hyperminhash.band_keys(registers[needs_banding], band_width)
    return to_struct_array(
        n_shingles=sizes,
        digest=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
        registers=pack_rows(registers),
        bands=RaggedArray.of_lengths(
            band_keys.ravel(), needs_banding * band_keys.shape[1]
        ).to_arrow(),
    )


def _assign_anchors(unique_sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``key`` that shares an LSH bucket, with its shared ``buckets`` and ``anchor``."""
    bands = unique_sets.select("key", F.explode("bands").alias("bucket"))
    bucket_sizes = scratch.keep(
        bands.groupBy("bucket").count().where(F.col("count") > 1)
    )
    buckets = F.collect_list("bucket").alias("buckets")
    ranked = scratch.keep(
        lookup_join(
            bloom_semi_join(bands, bucket_sizes, "bucket"), bucket_sizes, "bucket"
        )
        .groupBy("key")
        .agg(buckets, F.struct(F.sum("count").alias("centrality"), "key").alias("rank"))
    )
    members = ranked.select("key", "rank", F.explode("buckets").alias("bucket"))
    bucket_centres = members.groupBy("bucket").agg(F.max("rank").alias("centre"))
    return scratch.keep(
        lookup_join(members, bucket_centres, "bucket")
        .groupBy("key")
        .agg(buckets, F.max("centre").alias("anchor"))
    )


def _build_anchor_groups(candidates: DataFrame) -> DataFrame:
    """Build one group per anchor, with the anchor as probe and its assigned sets as targets."""
    anchors = candidates.withColumns({"group": F.col("key"), "probe": F.lit(True)})
    members = candidates.where(F.col("key") != F.col("anchor.key")).withColumns(
        {"group": F.col("anchor.key"), "probe": F.lit(False)}
    )
    is_target = (~F.col("probe")).alias("target")
    return anchors.union(members).select(
        "group", "key", "n_shingles", "probe", is_target
    )


def _build_unresolved_groups(
    candidates: DataFrame, anchor_edges: DataFrame
) -> DataFrame:
    """Build comparison groups from buckets whose members are not yet known to be connected.

    Buckets with the same anchor overlap heavily, so they are merged into one deduplicated group.
    Sets already connected to that anchor need not be compared with each other.
    """
    members = candidates.join(anchor_edges, "key", "left").select(
        "key",
        "n_shingles",
        "anchor",
        F.coalesce("root", "key").alias("root"),
        F.explode("buckets").alias("bucket"),
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            F.max("anchor")["key"].alias("group"),
            (F.min("root") < F.max("root")).alias("open"),
        )
        .where("open")
    )
    is_probe = (F.col("root") != F.col("group")).alias("probe")
    return (
        lookup_join(members, unresolved_buckets, "bucket")
        .select("group", "key", "n_shingles", is_probe, F.lit(True).alias("target"))
        .distinct()
    )


def _find_similarity_edges(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    seats: DataFrame,
) -> DataFrame:
    """Return ``(key, root)`` edges that connect every matching probe and target in each group."""
    weighted_members = seats.withColumn(
        "weight", F.col("n_shingles") + hyperminhash.BUCKETS
    )
    contents = candidates.select("key", "registers", F.col("text").cast("binary"))
    tiles = lookup_join(
        assign_tiles(weighted_members, tile_shingles), contents, "key"
    ).groupBy("group", "tile")
    return map_groups(
        tiles, partial(_link_tile, similarity=similarity), "key long, root long"
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    keys, sizes, is_probe, is_target = (
        tile[name].to_numpy() for name in ("key", "n_shingles", "probe", "target")
    )
    registers = unpack_rows(tile["registers"], np.uint16)
    union_find, bitmaps = UnionFind(len(keys)), None
    is_pending = is_target.copy()
    for probe in np.flatnonzero(is_probe):
        targets = union_find.apart(
            probe, np.flatnonzero(is_pending if is_target[probe] else is_target)
        )
        is_pending[probe] = False
        estimates = hyperminhash.estimate_jaccard(
            registers[probe], registers[targets], sizes[probe], sizes[targets]
        )
        targets = targets[
            hyperminhash.may_reach_threshold(similarity.percent / 100, *estimates)
        ]
        if not len(targets):
            continue
        if bitmaps is None:
            bitmaps = _shared_shingle_bitmaps(
                tile["text"].to_pylist(), similarity.shingle_words
            )
        intersection_sizes = np.bitwise_count(bitmaps[targets] & bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        union_sizes = sizes[probe] + sizes[targets] - intersection_sizes
        union_find.connect(
            probe, targets[similarity.holds(intersection_sizes, union_sizes)]
        )
    roots = keys[union_find.roots]
    return pa.table({"key": keys[keys != roots], "root": roots[keys != roots]})


def _shared_shingle_bitmaps(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return one bitmap per text, with a bit set for each shingle it shares with another text."""
    sets = [
        shingles
        for batch in iter_slices(texts)
        for shingles in shingle_sets(batch, shingle_words)
    ]
    text_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    mask = is_shared[shingle_ids]
    bits = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    bitmaps = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (text_indices[mask], bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps
