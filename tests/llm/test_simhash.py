"""Tests for SimHash near-deduplication and connected components against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from driftmend.llm import queries
from driftmend.llm.linking import TILE_KEY, connected_components, split_into_tiles
from driftmend.llm.simhash import (
    find_near_duplicate_links,
    build_covering_masks,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.comparing import get_data_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    ascii_lower,
    load_sample_rows,
    groups_of,
    sort_rows,
    random_text,
    split_words,
)
from tests.samples import table, values


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def near_duplicate_groups(fingerprints: set[int]) -> dict[int, frozenset]:
    pairs = combinations(fingerprints, 2)
    return groups_of(
        fingerprints, ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4)
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = near_duplicate_groups({value for _, value in doc_fingerprints})
    min_id_by_cluster = {}
    for doc_id, value in sort_rows(doc_fingerprints):
        min_id_by_cluster.setdefault(clusters[value], doc_id)
    return sort_rows(
        (doc_id, value, min_id_by_cluster[clusters[value]])
        for doc_id, value in doc_fingerprints
    )


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_masks_cover_all_differences_within_hamming_distance(distance):
    bits = np.uint64(1) << np.array(list(combinations(range(64), distance)), np.uint64)
    differences = np.bitwise_or.reduce(bits, axis=1)
    for mask in build_covering_masks(distance).view(np.uint64):
        assert np.bitwise_count(mask) >= 30
        differences = differences[differences & mask != 0]
    assert len(differences) == 0


def test_query_matches_brute_force(spark):
    expected = brute_force(load_sample_rows("documents", "doc_id", "text"))
    actual = values(queries.simhash_dedup(spark, get_data_dir("sf0.01")))
    assert actual == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]


def test_skewed_buckets_preserve_connectivity(spark):
    rng = random.Random(0)
    flip_masks = [sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(300)]
    fingerprints = {
        center ^ mask for center in (0, -1) for mask in rng.sample(flip_masks, 70)
    }
    fingerprints_df = table(
        spark, "fingerprint bigint", *[(value,) for value in fingerprints]
    )
    links = values(find_near_duplicate_links(fingerprints_df, 4, part_rows=3))
    expected = near_duplicate_groups(fingerprints)
    assert (
        groups_of(fingerprints, links) == expected
        and 2 < len(set(expected.values())) < 70
    )


def test_tiles_are_bounded_and_cover_all_pairs_in_skewed_bucket(spark):
    skewed_df = spark.range(600).selectExpr("id", "if(id < 400, -1, id) AS bucket")
    tiles = {}
    for row in split_into_tiles(skewed_df, ["bucket"], "id", 50).collect():
        tiles.setdefault((row.bucket, *(row[name] for name in TILE_KEY)), []).append(
            row.id
        )
    covered_pairs = {
        pair for members in tiles.values() for pair in combinations(sorted(members), 2)
    }
    assert (
        covered_pairs == set(combinations(range(400), 2))
        and max(map(len, tiles.values())) < 150
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(500, n) for n in range(100, 200)],
        (7, 7),
        (900, 900),
    ]
    roots = values(
        connected_components(table(spark, "node bigint, other bigint", *edges))
    )
    assert roots == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]


def test_keeps_one_full_row_per_cluster_with_edge_case_rows(spark):
    long_text = random_text(1, 3000)
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        (4, long_text.upper()),
        (None, long_text),
        (5, "a b"),
        *EDGE_CASE_ROWS,
    ]
    documents_df = make_corpus(spark, rows)
    clusters_df = cluster_by_simhash(documents_df)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clusters_df.collect()
    ]
    assert sort_rows(actual) == brute_force(rows)

    deduplicated_df = drop_near_duplicates(documents_df, clusters_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id") == [
        2,
        5,
        901,
        904,
        905,
        906,
        907,
        908,
        908,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(make_corpus(spark, [])).isEmpty()
