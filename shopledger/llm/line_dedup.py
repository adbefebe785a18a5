"""Line-level deduplication: removes blocks of lines that also appear in an earlier document.

Documents are paired on shared line hashes and aligned with patience diff, and common blocks are
removed from the later one. Only hashes are shuffled and aligned; a text is shuffled only if it
needs editing.

A rare line pairs a document with every earlier document that contains it. That would be quadratic
for a frequent line, so each document is paired only with the earliest one, which still removes a
passage found in a third of all documents. A line too short to form a block is a weak signal, so
for pairing it is hashed together with the following lines, and again with the preceding lines.
Every line of a removable block is therefore covered by a fingerprint (``clue``) that produces a
candidate pair, however frequent the block is.

Only lines of one or two words can be too short, since unrelated texts share those by chance. Such
a line is still removed if it is frequent enough to be boilerplate, unless it is as short as "Yes."
or "}".
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopledger.llm.arrays import RaggedArray
from shopledger.llm.decisions import document_key, split_by_decisions
from shopledger.llm.patience import find_common_blocks
from shopledger.llm.tasks import Batches, map_batches, map_texts
from shopledger.operators.joins import bloom_semi_join, lookup_join
from shopledger.sources.scratch import ScratchSpace, materialize

# A common block is removed if its stripped lines total at least this many words or bytes.
MIN_BLOCK_WORDS = 3
MIN_BLOCK_BYTES = 50
# A shorter line is removed if it appears in at least this many documents.
BOILERPLATE_DOC_FREQ = 10
# One or two words of up to this many bytes can match by chance in any number of documents.
CHANCE_MATCH_BYTES = 8
# A line is rare if it appears in at most this many documents.
RARE_DOC_FREQ = 8

_LINE_INDEX_TYPE = pa.struct(
    {
        name: pa.list_(pa.int64())
        for name in ("hashes", "numbers", "ends", "words", "clues")
    }
)


@dataclass(frozen=True)
class _BlockThreshold:
    """The minimum bytes or words for a run of lines to count as a block.

    ``byte_offsets`` and ``word_offsets`` are prefix sums of the per-line byte and word counts.
    """

    min_bytes: int
    min_words: int

    def end_from(
        self, start: int, byte_offsets: Sequence[int], word_offsets: Sequence[int]
    ) -> int:
        """Return the end of the shortest block from ``start``; out of range if there is none."""
        return min(
            bisect_left(byte_offsets, byte_offsets[start] + self.min_bytes, start),
            bisect_left(word_offsets, word_offsets[start] + self.min_words, start),
        )

    def start_to(
        self, end: int, byte_offsets: Sequence[int], word_offsets: Sequence[int]
    ) -> int:
        """Return the start of the shortest block ending at ``end``; negative if there is none."""
        return -1 + max(
            bisect_right(byte_offsets, byte_offsets[end] - self.min_bytes, 0, end),
            bisect_right(word_offsets, word_offsets[end] - self.min_words, 0, end),
        )

    def runs(
        self, byte_offsets: Sequence[int], word_offsets: Sequence[int]
    ) -> set[tuple[int, int]]:
        """Return ``(start, end)`` for the shortest blocks that start or end at each line."""
        num_lines = len(byte_offsets) - 1
        runs = {
            (i, self.end_from(i, byte_offsets, word_offsets)) for i in range(num_lines)
        }
        runs |= {
            (self.start_to(i + 1, byte_offsets, word_offsets), i + 1)
            for i in range(num_lines)
        }
        return {(start, end) for start, end in runs if start >= 0 and end <= num_lines}


def find_repeated_lines(
    documents: DataFrame,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    rare_holders: int = RARE_DOC_FREQ,
    min_block_words: int = MIN_BLOCK_WORDS,
    boilerplate_doc_freq: int = BOILERPLATE_DOC_FREQ,
) -> DataFrame:
    """Return ``key``, ``doc_id`` and duplicate ``lines`` per document that repeats an earlier one.

    Lines are split on line feeds and numbered from 0. Surrounding whitespace is ignored, and blank
    lines neither match nor end a block. Documents are ordered by ``doc_id``, with ties broken by a
    hash, so the first document containing a line keeps every occurrence of it. Duplicate rows
    count as one document. Rows with a null ``doc_id`` or text are ignored.
    """
    if min(min_block_bytes, min_block_words) < 1:
        raise ValueError("min_block_bytes and min_block_words must be positive.")
    floor = _BlockThreshold(min_block_bytes, min_block_words)

    def build_line_indexes(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_build_line_index(text, floor) for text in texts], _LINE_INDEX_TYPE
        )

    line_index = map_texts(
        "text",
        build_line_indexes,
        ", ".join(f"{f.name} array<long>" for f in _LINE_INDEX_TYPE),
    )
    with ScratchSpace() as scratch:
        line_indexes = scratch.keep(
            documents.where(F.col("doc_id").isNotNull())
            .select(document_key(), "doc_id", line_index.alias("outline"))
            .dropDuplicates(["key"])
        )
        pairs = _find_candidate_pairs(
            line_indexes, rare_holders, boilerplate_doc_freq, scratch
        )
        pairs = _join_line_indexes(pairs, line_indexes)
        align = partial(_align_pairs, floor=floor)
        blocks = map_batches(
            pairs, align, "key long, doc_id long, first long, last long"
        )
        return materialize(
            blocks.select(
                "key", "doc_id", F.explode(F.sequence("first", "last")).alias("line")
            )
            .groupBy("key", "doc_id")
            .agg(F.sort_array(F.collect_set(F.col("line").cast("int"))).alias("lines"))
        )


def delete_repeated_blocks(
    documents: DataFrame,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    rare_holders: int = RARE_DOC_FREQ,
    drop_emptied: bool = False,
    report_in: str | None = None,
    min_block_words: int = MIN_BLOCK_WORDS,
    boilerplate_doc_freq: int = BOILERPLATE_DOC_FREQ,
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines`` and update ``n_chars`` if present.

    Documents left with only blank lines are kept unless ``drop_emptied`` is set. The deleted line
    numbers are written to the column named by ``report_in``. All other columns are unchanged.
    """
    deletions = find_repeated_lines(
        documents, min_block_bytes, rare_holders, min_block_words, boilerplate_doc_freq
    )
    candidates, unaffected = split_by_decisions(documents, deletions)
    joined = lookup_join(candidates, deletions, "key", how="left")
    # Also compare IDs so that a key collision cannot modify a document with no duplicates.
    has_deletions = F.coalesce(
        F.col("doc_id") == F.col("document.doc_id"), F.lit(False)
    )
    rows = joined.withColumn(
        "rest", F.when(has_deletions, _remove_lines("document.text", "lines"))
    )
    if drop_emptied:
        rows = rows.where(F.coalesce(F.col("rest").rlike(r"\S"), F.lit(True)))
    updated_doc = F.col("document").withField(
        "text", F.coalesce("rest", "document.text")
    )
    if "n_chars" in documents.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.coalesce(F.length("rest"), "document.n_chars")
        )
    if report_in:
        empty_array = F.array().cast("array<int>")
        updated_doc = updated_doc.withField(
            report_in, F.when(has_deletions, F.col("lines")).otherwise(empty_array)
        )
        unaffected = unaffected.withColumn(report_in, empty_array)
    return unaffected.union(
        rows.select(updated_doc.alias("document")).select("document.*")
    )


def _build_line_index(text: bytes, floor: _BlockThreshold) -> tuple:
    """Return hashes, line numbers, byte and word offsets, and fingerprints for non-blank lines."""
    stripped = [line.strip() for line in text.split(b"\n")]
    line_numbers = [line_number for line_number, line in enumerate(stripped) if line]
    lines = [line for line in stripped if line]
    hashes = np.array(list(map(xxh3_64_intdigest, lines)), np.uint64).view(np.int64)
    byte_offsets = list(accumulate(map(len, lines), initial=0))
    # Words beyond the threshold do not affect the result, so stop splitting long lines early.
    word_offsets = list(
        accumulate(
            (len(line.split(None, floor.min_words)) for line in lines), initial=0
        )
    )
    runs = floor.runs(byte_offsets, word_offsets)
    # Fingerprint the whole text too, so a copy pairs with its original even if all lines are frequent.
    if runs:
        runs.add((0, len(lines)))
    runs.update(
        (i, i + 1) for i, line in enumerate(lines) if len(line) > CHANCE_MATCH_BYTES
    )
    return (
        hashes,
        line_numbers,
        byte_offsets,
        word_offsets,
        list({_fingerprint_lines(hashes[start:end]) for start, end in runs}),
    )


def _fingerprint_lines(hashes: np.ndarray) -> int:
    """Return a signed 64-bit hash of a run of lines."""
    return xxh3_64_intdigest(hashes) - (1 << 63)


def _find_candidate_pairs(
    line_indexes: DataFrame,
    rare_holders: int,
    boilerplate_doc_freq: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return pairs of an ``earlier`` and a ``later`` document that share a fingerprint.

    Each fingerprint pairs a document with fewer than ``rare_holders`` earlier ones. ``boilerplate``
    lists the pair's fingerprints that appear in at least ``boilerplate_doc_freq`` documents.
    """
    doc_ref = F.struct("doc_id", "key", F.size("outline.hashes").alias("n_lines"))
    postings = line_indexes.select(
        doc_ref.alias("later"), F.explode("outline.clues").alias("clue")
    )
    doc_freqs = scratch.keep(postings.groupBy("clue").count().where(F.col("count") > 1))
    shared_postings = scratch.keep(
        lookup_join(bloom_semi_join(postings, doc_freqs, "clue"), doc_freqs, "clue")
    )
    rare_postings = F.collect_set(
        F.when(F.col("count") <= rare_holders, F.col("later"))
    )
    candidates = shared_postings.groupBy("clue").agg(
        F.array_append(rare_postings, F.min("later")).alias("partners")
    )
    boilerplate_fingerprint = F.when(
        F.col("count") >= boilerplate_doc_freq, F.col("clue")
    )
    return (
        lookup_join(shared_postings, candidates, "clue")
        .select("later", "clue", "count", F.explode("partners").alias("earlier"))
        .where(F.col("earlier") < F.col("later"))
        .groupBy("later", "earlier")
        .agg(F.collect_list(boilerplate_fingerprint).alias("boilerplate"))
    )


def _join_line_indexes(pairs: DataFrame, line_indexes: DataFrame) -> DataFrame:
    """Join both documents' line indexes, the longer one last to avoid shuffling it once per pair."""
    later_is_shorter = F.col("later.n_lines") <= F.col("earlier.n_lines")

    def choose_column(if_later_is_shorter: str, otherwise: str) -> Column:
        return F.when(later_is_shorter, F.col(if_later_is_shorter)).otherwise(
            F.col(otherwise)
        )

    def join_index(df: DataFrame, join_key: Column, alias: str) -> DataFrame:
        lookup = line_indexes.select(
            "key", F.col("outline").dropFields("clues").alias(alias)
        )
        return lookup_join(df.withColumn("key", join_key), lookup, "key")

    pairs = join_index(pairs, choose_column("later.key", "earlier.key"), "shorter")
    pairs = join_index(pairs, choose_column("earlier.key", "later.key"), "longer")
    return pairs.select(
        "later.key",
        "later.doc_id",
        "boilerplate",
        choose_column("longer.hashes", "shorter.hashes").alias("old_hashes"),
        choose_column("shorter", "longer").alias("new"),
    ).select("key", "doc_id", "boilerplate", "old_hashes", "new.*")


def _align_pairs(batches: Batches, floor: _BlockThreshold) -> Batches:
    """Yield the first and last line number of each block to remove from a pair's later document."""
    for batch in batches:
        ids = (column.to_pylist() for column in batch.columns[:2])
        arrays = (RaggedArray.of_arrow(column) for column in batch.columns[2:])
        blocks = [
            (key, doc_id, line_numbers[start], line_numbers[end - 1])
            for key, doc_id, boilerplate, old_hashes, new_hashes, line_numbers, byte_offsets, word_offsets in zip(
                *ids, *arrays
            )
            for start, end in _find_duplicate_runs(
                old_hashes, new_hashes, byte_offsets, word_offsets, boilerplate, floor
            )
        ]
        columns = np.array(blocks, np.int64).reshape(-1, 4).T
        yield pa.record_batch(list(columns), names=["key", "doc_id", "first", "last"])


def _find_duplicate_runs(
    old_hashes: np.ndarray,
    new_hashes: np.ndarray,
    byte_offsets: np.ndarray,
    word_offsets: np.ndarray,
    boilerplate: np.ndarray,
    floor: _BlockThreshold,
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` runs of ``new_hashes`` also in ``old_hashes``, skipping chance matches."""
    offsets = (byte_offsets.tolist(), word_offsets.tolist())
    short_matches = set()
    for _, start, size in find_common_blocks(old_hashes.tolist(), new_hashes.tolist()):
        if floor.end_from(start, *offsets) <= start + size:
            yield start, start + size
        else:
            short_matches.update(range(start, start + size))
    if not short_matches:
        return
    boilerplate_set = set(boilerplate.tolist())
    yield from (
        (i, i + 1)
        for i in short_matches
        if _fingerprint_lines(new_hashes[i : i + 1]) in boilerplate_set
    )
    # A repeated line can make the diff split a common block into fragments below the threshold.
    runs = [
        run for run in floor.runs(*offsets) if not short_matches.isdisjoint(range(*run))
    ]
    sizes = {end - start for start, end in runs}
    starts = np.flatnonzero(
        np.isin(old_hashes, [new_hashes[start] for start, _ in runs])
    ).tolist()
    old_fingerprints = {
        _fingerprint_lines(old_hashes[i : i + size]) for i in starts for size in sizes
    }
    yield from (
        (start, end)
        for start, end in runs
        if _fingerprint_lines(new_hashes[start:end]) in old_fingerprints
    )


def _remove_lines(text_column: str, line_numbers_column: str) -> Column:
    """Remove the lines listed in ``line_numbers_column``, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_column
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap in a single-element array so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text_column, "\n")), join_remaining_lines)[0]
