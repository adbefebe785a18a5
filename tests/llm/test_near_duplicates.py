"""Test near-duplicate clustering against a brute-force comparison of shingle sets."""

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopledger.llm import hyperminhash, queries, words
from shopledger.llm.arrays import RaggedArray
from shopledger.llm.linking import assign_tiles
from shopledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
    } - {()}


def make_random_sketch_pair(rng, n_shared, n_unique):
    hashes = rng.integers(2**64, size=n_shared + 2 * n_unique, dtype=np.uint64)
    pair_hashes = np.concatenate([hashes[: n_shared + n_unique], hashes[n_unique:]])
    return hyperminhash.compute_registers(
        RaggedArray.of_lengths(pair_hashes, [n_shared + n_unique] * 2).as_sets()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé\0  \t\n\v", max_size=30), min_size=1), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes) for hashes in words.shingle_sets([t.encode() for t in texts], width)
    ]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_token_hash_is_independent_of_position_in_large_text():
    long_token = b"z" * (2 * words.CHUNK_CHARS + 5)
    text = b"word " * 250_000 + long_token + b" word " + long_token
    (hashes,) = words.hash_whitespace_tokens([text])
    assert set(hashes) == set(
        words.hash_whitespace_tokens([b"word", long_token]).values
    )
    assert len(set(hashes)) == 2


@pytest.mark.parametrize(("shared", "own"), [(34, 3), (340, 30), (17_000, 1_500)])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(shared, own):
    rng, estimates = np.random.default_rng(shared), []
    for _ in range(100):
        registers = make_random_sketch_pair(rng, shared, own)
        left, right = hyperminhash.band_keys(
            registers, hyperminhash.choose_band_width(0.85)
        )
        estimate, n_used = hyperminhash.estimate_jaccard(
            *registers, shared + own, shared + own
        )
        assert (left == right).any() and hyperminhash.may_reach_threshold(
            0.85, estimate, n_used
        )
        estimates.append(estimate)
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.01)


def test_expected_collisions_match_mean_for_disjoint_sets():
    rng = np.random.default_rng(0)
    matches = [
        np.equal(*make_random_sketch_pair(rng, 0, 3_000)).sum() for _ in range(4_000)
    ]
    assert np.mean(matches) == pytest.approx(
        hyperminhash.expected_collisions(3_000, 3_000), rel=0.2
    )


@pytest.mark.parametrize("similarity", [SimilarityConfig(3, 85), SimilarityConfig()])
def test_clusters_match_brute_force(spark, similarity):
    original = generate_text(0, 150)
    chain = [generate_text(1, 200)]
    boundary = generate_text(2, 22).split()
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        *(replace_random_words(original, seed, seed % 9) for seed in range(300)),
        *reversed(chain),
        *(" ".join(boundary[:size]) for size in (22, 19, 15)),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, 25)}"
            for seed in range(10, 50)
        ),
        replace_random_words(generate_text(4, 30_000), 0, 50),
        generate_text(4, 30_000).upper().replace(" ", "\r\n"),
        *EDGE_CASE_TEXTS * 2,
    ]
    shingle_sets = dict(
        enumerate(shingles(text, similarity.shingle_words) for text in texts)
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= similarity.percent * (len(a) + len(b) - len(a & b))
    ]
    roots = support.reference_connected_components(shingle_sets, edges)
    documents = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    assert_rows(
        cluster_near_duplicates(documents, similarity, tile_shingles=20_000),
        [(i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in shingle_sets],
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text = generate_text(0, 100)
    other = generate_text(1, 100)
    expected = [(1, text), (2, other), (None, text), (5, None), (6, "")]
    duplicates = [
        (1, text),
        (2, replace_random_words(text, 0, 1)),
        (3, other),
        (3, other),
        (5, None),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, expected + duplicates)
    )
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert_rows(result.select("doc_id", "text"), expected)


def test_tiles_are_bounded_and_cover_each_probe_target_pair_once(spark):
    key = F.col("id")
    members = spark.range(300).withColumns(
        {
            "group": F.lit(7),
            "key": key,
            "weight": F.lit(1),
            "probe": key < 200,
            "target": key >= 100,
        }
    )
    agg_exprs = (
        F.collect_list(F.when(F.col(role), key)) for role in ("probe", "target")
    )
    tiles = collect_rows(assign_tiles(members, 25).groupBy("tile").agg(*agg_exprs))
    pairs = [
        (probe, target)
        for _, probes, targets in tiles
        for probe in probes
        for target in targets
    ]
    assert sorted(pairs) == [
        (probe, target) for probe in range(200) for target in range(100, 300)
    ]
    assert max(len(side) for _, *sides in tiles for side in sides) < 50


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.near_duplicate_documents
    assert_rows(query(spark, sample_dir), support.run_reference_sql(query, sample_dir))
