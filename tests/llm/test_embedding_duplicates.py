"""Test that the pigeonhole join finds the same pairs as a brute-force vector comparison."""

import numpy as np
import pytest

from shopledger.llm import queries
from shopledger.llm.embedding_duplicates import PigeonholeJoin, cluster_embeddings
from tests.llm.support import (
    make_df,
    reference_connected_components,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("dimension", "join"),
    [
        (64, PigeonholeJoin(cell_vectors=64)),
        (7, PigeonholeJoin(0.9, block_dims=2, cell_vectors=32)),
    ],
)
def test_links_and_components_match_brute_force(spark, dimension, join):
    rng = np.random.default_rng(dimension)
    centroids = rng.standard_normal((100, dimension))
    # Skew a third of the vectors to one centroid. Many pairs are close to the threshold.
    centroid_ids = np.concatenate([np.zeros(300, int), rng.integers(100, size=600)])
    noise = rng.standard_normal((900, dimension)) * rng.choice(
        [0, 0.02, 0.23], (900, 1)
    )
    vectors = (centroids[centroid_ids] + noise).astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= join.min_cosine
    roots = reference_connected_components(range(900), np.argwhere(adjacency).tolist())
    embeddings = make_df(
        spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    assert_rows(
        cluster_embeddings(embeddings, join),
        [(i, adjacency[i].sum() - 1, root, root == i) for i, root in roots.items()],
    )


def test_clusters_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ] * 2
    cases = [
        (1, [3.0, 4.0], 3, 1),
        (1, [3.0, 4.0], 3, 1),
        (2, [3e300, 4e300], 3, 1),
        (3, [3e-300, 4e-300], 3, 1),
        (3, [-3.0, -4.0], 0, 3),
        (4, [3.0, 4.0, 0.0], 0, 4),
        (None, [3.0, 4.0], 0, None),
        *(
            (vec_id, vector, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors, 10)
        ),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", cases)
    )
    expected = [
        (vec_id, n_links, root, vec_id == root) for vec_id, _, n_links, root in cases
    ]
    assert_rows(cluster_embeddings(embeddings), expected)
    assert_rows(cluster_embeddings(embeddings.limit(0)), [])


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.near_duplicate_embeddings
    assert_rows(query(spark, sample_dir), run_reference_sql(query, sample_dir))
