"""Tests that string tiling matches brute force and the contamination join retains all documents."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.llm import queries
from shopledger.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    drop_contaminated,
)
from shopledger.llm.string_tiling import greedy_string_tiling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=30)


def reference_greedy_tiling(pattern, text, min_size):
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(i, j):
        is_match = i < len(pattern) and j < len(text) and pattern[i] == text[j]
        return 1 + get_match_length(i + 1, j + 1) if is_match else 0

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        ]
        i, j, size = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if size < min_size:
            return tiles
        tiles.append((i, j, size))
        pattern[i : i + size], text[j : j + size] = [-1] * size, [-2] * size


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


@settings(deadline=None, database=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(pattern, text, min_size):
    arrays = np.array(pattern, np.int64), np.array(text, np.int64)
    assert greedy_string_tiling(*arrays, min_size) == reference_greedy_tiling(
        pattern, text, min_size
    )


def test_detects_and_drops_contaminated_documents(spark):
    words = generate_text(0, 20).split()

    def join_spans(*spans):
        return " filler ".join(" ".join(words[start:end]) for start, end in spans)

    item = join_spans((0, 20))
    no_match = (False, 0, None, None, None)
    cases = [
        (1, f"{generate_text(1, 50_000)} {item}", (True, 1, 7, 1.0, [(0, 50_000, 20)])),
        (2, join_spans((12, 20), (0, 12)), (True, 1, 7, 1.0, [(0, 9, 12), (12, 0, 8)])),
        (3, "«" + ", ".join(words).upper() + "»", (True, 1, 7, 1.0, [(0, 0, 20)])),
        (4, join_spans((5, 15)), (True, 1, 7, 0.5, [(5, 0, 10)])),
        (4, join_spans((5, 15)), (True, 1, 7, 0.5, [(5, 0, 10)])),
        (4, join_spans((5, 14)), no_match),
        (5, join_spans((0, 6), (0, 6), (0, 6)), no_match),
        (6, join_spans(*((i, i + 3) for i in range(18))), no_match),
        (None, f"{generate_text(2, 9)} {item}", (True, 2, 7, 1.0, [(0, 9, 20)])),
        *((10 + i, text, no_match) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    items = [
        (8, item),
        (7, item),
        (9, generate_text(2, 9)),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    benchmark = make_benchmark_df(spark, items)
    assert_rows(
        detect_contamination(documents, benchmark),
        [(doc_id, *expected) for doc_id, _, expected in cases],
    )
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.columns == documents.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [case[:2] for case in cases if case[2] is no_match],
    )


def test_pruning_frequent_seeds_preserves_all_matches(spark):
    rng = random.Random(0)
    items = [rng.choices("abcde", k=rng.randint(8, 16)) for _ in range(12)]
    texts = [rng.choices("abcde", k=rng.randint(0, 50)) for _ in range(120)]
    expected_counts = [
        sum(
            100 * sum(n for *_, n in reference_greedy_tiling(item, text, 3))
            >= 60 * len(item)
            for item in items
        )
        for text in texts
    ]
    documents = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    result = detect_contamination(
        documents, benchmark, OverlapConfig(min_tile_words=3, percent=60)
    )
    assert 10 < sum(map(bool, expected_counts)) < 110
    assert_rows(result.select("doc_id", "n_items"), enumerate(expected_counts))


def test_empty_benchmark_retains_all_documents(spark):
    documents = make_documents_df(spark, [(1, generate_text(0, 9))])
    assert drop_contaminated(documents, make_benchmark_df(spark, [])).count() == 1


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    result = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert_rows(
        result,
        [
            (doc_id, any(item in text for item in items))
            for doc_id, text in texts.items()
        ],
    )
