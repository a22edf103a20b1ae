"""Tests for embedding near-deduplication against a brute-force pairwise reference."""

import math

import numpy as np
import pytest

from driftmend.llm import queries
from driftmend.llm.binary_codes import (
    encode,
    estimate_inner_products,
    may_reach_threshold,
    random_rotation,
)
from driftmend.llm.embedding_dedup import SearchConfig, cluster_embeddings
from tests.comparing import get_data_dir
from tests.llm.corpora import load_sample_rows, groups_of
from tests.samples import table, values

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def encode_vectors(vectors: np.ndarray, seed: int):
    keys = np.random.default_rng(seed).integers(
        2**63, size=len(vectors), dtype=np.uint64
    )
    return encode(vectors @ random_rotation(vectors.shape[1], seed), keys)


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    clusters = groups_of(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = adjacency.sum(axis=1) - 1
    return [
        (vec_id, degree, min(clusters[vec_id]), vec_id == min(clusters[vec_id]))
        for vec_id, degree in zip(ids, degrees)
    ]


def test_inner_product_estimates_are_unbiased():
    rng = np.random.default_rng(0)
    vector = l2_normalize(rng.normal(size=(1, 24)))
    neighbor = make_vectors_at_cosine(vector, 0.7, rng)
    estimates = [
        estimate_inner_products(
            encode_vectors(vector, seed), encode_vectors(neighbor, seed)
        )
        for seed in range(1500)
    ]
    assert np.mean(estimates) == pytest.approx(0.7, abs=0.006)


def test_bound_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))
    neighbors = make_vectors_at_cosine(vectors, 0.98, rng)
    candidate_mask = may_reach_threshold(
        encode_vectors(vectors, 0), encode_vectors(neighbors, 0), 0.98, 1e-6
    )
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 2050


def test_links_are_counted_once_across_hash_tables_and_tiles(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(150, 48)))
    dense_cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 120, axis=0), 0.99, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(chain[-1], 0.985, rng))
    above_threshold = make_vectors_at_cosine(base_vectors[:60], 0.9801, rng)
    below_threshold = make_vectors_at_cosine(base_vectors[60:120], 0.9799, rng)
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            *chain,
            above_threshold,
            below_threshold,
            dense_cluster[:9],
            3 * base_vectors[:20],
        ]
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    clusters_df = cluster_embeddings(
        table(spark, VECTOR_SCHEMA, *rows), SearchConfig(bucket_rows=60, part_rows=50)
    )
    assert values(clusters_df) == brute_force(rows)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (31, [1e300, 2e300], 0)]
    rows += [(None, [1e-300, 2e-300], 0)]
    embeddings_df = table(spark, VECTOR_SCHEMA, *rows).selectExpr(
        "*", "1 AS node", "2 AS n_links"
    )
    expected_cluster = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert (
        values(cluster_embeddings(embeddings_df))
        == expected_singletons + expected_cluster
    )
    assert cluster_embeddings(table(spark, VECTOR_SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark):
    expected = brute_force(
        load_sample_rows("embeddings", "vec_id", "embedding", "label")
    )
    assert values(queries.embedding_dedup(spark, get_data_dir("sf0.01"))) == expected
