"""Detect documents that contain a benchmark item, even if its parts are reordered.

A *seed* is a word n-gram of the minimum tile length.

1. One pass reduces each document to an *excerpt*: the words covered by seeds that match a bitset
   of the benchmark's seeds. No tile can occur elsewhere. Identical excerpts are deduplicated.
2. Excerpts are joined to items on their seeds. Prefix filtering drops an item's most frequent
   seeds as long as they cannot reach the threshold together, so boilerplate yields no candidates.
3. Greedy string tiling measures how much of the item each candidate covers.

The bitset has a fixed size, so the benchmark can be arbitrarily large.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.arrays import RaggedArray, RollingHash, concat_ranges
from shopledger.llm.decisions import document_key, split_by_decisions
from shopledger.llm.string_tiling import Tile, greedy_string_tiling
from shopledger.llm.tasks import Batches, map_batches, map_texts, to_struct_array
from shopledger.llm.words import hash_alphanumeric_tokens
from shopledger.operators.joins import lookup_join, anti_join
from shopledger.sources.scratch import ScratchSpace, materialize

# Size of the seed bitset in 64-bit words (8 MB). False positives only make excerpts longer.
BITSET_WORDS = 1 << 20

# Placeholder for the words omitted from an excerpt. It never matches a word.
_GAP_TOKEN = 0
_TILES_TYPE = pa.list_(pa.struct({name: pa.int32() for name in Tile._fields}))


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: tiles of at least ``min_tile_words`` must cover ``percent`` of an item."""

    min_tile_words: int = 4
    percent: int = 50

    def __post_init__(self) -> None:
        if self.min_tile_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "min_tile_words must be positive, and percent from 1 to 100."
            )


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the match count ``n_items`` for each document row.

    ``item_id``, ``coverage`` and ``tiles`` (as word positions) describe the item with the highest
    coverage, with ties broken by lowest id; they are null for a clean document. Words are
    case-insensitive alphanumeric runs. Null and empty texts, and items shorter than a tile, match
    nothing. Items with identical words are deduplicated, keeping the lowest id. Null ids pass
    through, duplicate rows get the same result, and other columns are ignored.
    """
    return _find_contaminated_documents(documents, benchmark, config).drop("key")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Drop the documents flagged by ``detect_contamination``, preserving all columns."""
    contaminated = _find_contaminated_documents(documents, benchmark, config).where(
        "contaminated"
    )
    candidates, unmatched = split_by_decisions(documents, contaminated)
    return unmatched.union(
        anti_join(candidates, contaminated, "key").select("document.*")
    )


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    width = config.min_tile_words
    with ScratchSpace() as scratch:
        items = scratch.keep(_prepare_benchmark_items(benchmark, config))
        excerpt_struct = map_texts(
            "text",
            partial(_extract_excerpts, width=width, bit_set=_build_seed_bitset(items)),
            "words array<long>, places array<long>, seeds array<long>",
        )
        document_excerpts = scratch.keep(
            documents.select(document_key(), "doc_id", excerpt_struct.alias("cut"))
            .select("key", "doc_id", "cut.*")
            .withColumn("excerpt", F.when(F.size("words") > 0, F.xxhash64("words")))
        )
        candidates = document_excerpts.where(F.col("excerpt").isNotNull())
        distinct_excerpts = scratch.keep(
            candidates.select("excerpt", "words", "seeds").dropDuplicates(["excerpt"])
        )
        best_matches = _find_best_matches(distinct_excerpts, items, width)

        def to_document_positions(tile: Column) -> Column:
            return F.struct(
                tile["pattern_start"].alias("item_word"),
                F.col("places")[tile["text_start"]].alias("document_word"),
                tile["size"].alias("n_words"),
            )

        scored = lookup_join(candidates, best_matches, "excerpt", how="left")
        clean = document_excerpts.where(F.col("excerpt").isNull())
        return materialize(
            scored.unionByName(clean, allowMissingColumns=True).select(
                "key",
                "doc_id",
                F.col("best").isNotNull().alias("contaminated"),
                F.coalesce("n_items", F.lit(0)).alias("n_items"),
                "best.item_id",
                "best.coverage",
                F.transform("best.tiles", to_document_positions).alias("tiles"),
            )
        )


def _hash_seed_ngrams(words: RaggedArray, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's seed hashes and their start offsets in ``words.values``."""
    counts = np.maximum(words.lengths() - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return (
        RaggedArray.of_lengths(RollingHash(words.values).at(starts, width), counts),
        starts,
    )


def _prepare_benchmark_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return ``item_id``, ``words``, ``seeds`` and ``needed`` for each distinct ``item``.

    ``needed`` is the minimum number of words that a match must cover.
    """

    def tokenize(texts: list[bytes]) -> pa.StructArray:
        words = hash_alphanumeric_tokens(texts)
        seeds, _ = _hash_seed_ngrams(words, config.min_tile_words)
        return to_struct_array(words=words.to_arrow(), seeds=seeds.to_arrow())

    tokenized = map_texts("text", tokenize, "words array<long>, seeds array<long>")
    min_covered_words = F.ceil(
        F.size("parts.words").cast("long") * config.percent / 100
    ).cast("int")
    return (
        benchmark.select("item_id", tokenized.alias("parts"))
        .groupBy(F.xxhash64("parts.words").alias("item"))
        .agg(F.min("item_id").alias("item_id"), F.first("parts").alias("parts"))
        .select("item", "item_id", "parts.*", min_covered_words.alias("needed"))
    )


def _build_seed_bitset(items: DataFrame) -> np.ndarray:
    """Build a bitset indexed by each seed's low bits, collecting at most ``BITSET_WORDS`` rows."""
    word_index = F.shiftrightunsigned("seed", 6).bitwiseAND(BITSET_WORDS - 1)
    nonzero_words = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bit_set = np.zeros(BITSET_WORDS, np.int64)
    bit_set[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bit_set.view(np.uint64)


def _extract_excerpts(
    texts: list[bytes], width: int, bit_set: np.ndarray
) -> pa.StructArray:
    words = hash_alphanumeric_tokens(texts)
    seeds, starts = _hash_seed_ngrams(words, width)
    is_hit = (
        bit_set[(seeds.values >> 6) & (BITSET_WORDS - 1)] >> (seeds.values & 63)
    ) & 1 == 1
    in_seed = np.zeros(len(words.values), bool)
    in_seed[starts[is_hit, None] + np.arange(width)] = True
    positions = concat_ranges(np.zeros(len(words), np.int64), words.lengths())
    keep_mask = in_seed | (np.roll(in_seed, 1) & (positions > 0))
    return to_struct_array(
        words=RaggedArray(np.where(in_seed, words.values, _GAP_TOKEN), words.offsets)
        .where(keep_mask)
        .to_arrow(),
        places=RaggedArray(positions, words.offsets).where(keep_mask).to_arrow(),
        seeds=seeds.where(is_hit).as_sets().to_arrow(),
    )


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Return the (``excerpt``, ``item``) pairs that share a seed after prefix filtering."""
    excerpt_seeds = excerpts.select("excerpt", F.explode("seeds").alias("seed"))
    item_seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("start", "seed")
    )
    ranked_seeds = lookup_join(
        item_seeds, excerpt_seeds.groupBy("seed").count(), "seed"
    ).withColumn("rank", F.struct("count", "seed"))
    # In descending frequency order, the cutoff is the seed at which coverage reaches the threshold.
    cutoff = F.try_element_at(
        F.sort_array(F.collect_list("rank"), asc=False), F.col("needed")
    )
    cutoffs = (
        ranked_seeds.withColumn(
            "word", F.explode(F.sequence("start", F.col("start") + width - 1))
        )
        .repartition("item")
        .groupBy("item", "needed", "word")
        .agg(F.max("rank").alias("rank"))
        .groupBy("item", "needed")
        .agg(cutoff.alias("cutoff"))
    )
    prefix_seeds = ranked_seeds.join(cutoffs, "item").where(
        F.col("rank") <= F.col("cutoff")
    )
    return excerpt_seeds.join(prefix_seeds, "seed").select("excerpt", "item").distinct()


def _find_best_matches(excerpts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Return ``n_items`` and the highest-coverage item (``best``) for each matching ``excerpt``."""
    candidates = _find_candidate_pairs(excerpts, items, width)
    patterns = items.select(
        "item", "item_id", "needed", F.col("words").alias("pattern")
    )
    pairs = lookup_join(
        lookup_join(candidates, patterns, "item"), excerpts.drop("seeds"), "excerpt"
    )
    tile_fields = ", ".join(f"{name} int" for name in Tile._fields)
    schema = (
        f"excerpt long, item_id {items.schema['item_id'].dataType.simpleString()}, "
        f"coverage double, tiles array<struct<{tile_fields}>>"
    )
    sort_key = (1 - F.col("coverage")).alias("uncovered")
    return (
        map_batches(pairs, partial(_compute_pair_tiles, width=width), schema)
        .groupBy("excerpt")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct(sort_key, "item_id", "coverage", "tiles")).alias("best"),
        )
    )


def _compute_pair_tiles(batches: Batches, width: int) -> Batches:
    for batch in batches:
        patterns, texts = RaggedArray.of_arrow(batch["pattern"]), RaggedArray.of_arrow(
            batch["words"]
        )
        tiles = [
            sorted(greedy_string_tiling(*pair, width)) for pair in zip(patterns, texts)
        ]
        covered_words = np.array(
            [sum(tile.size for tile in pair_tiles) for pair_tiles in tiles]
        )
        yield (
            batch.select(["excerpt", "item_id"])
            .append_column("coverage", pa.array(covered_words / patterns.lengths()))
            .append_column("tiles", pa.array(tiles, _TILES_TYPE))
            .filter(covered_words >= batch["needed"].to_numpy())
        )
