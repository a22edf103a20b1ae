"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Two documents are linked if their 64-bit fingerprints are within a small Hamming distance.
Fingerprints are bucketed under a family of bit masks, built so that for any such pair at least one
mask clears all differing bits. There are no false negatives, yet buckets stay small because each
mask retains about half of the bits.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftmend.llm.corpus import (
    ROW_KEY,
    fetch_documents,
    map_texts,
    pack_documents,
    row_key_columns,
    text_or_empty,
)
from driftmend.llm.linking import (
    TILE_KEY,
    split_into_tiles,
    build_spanning_forest,
    with_components,
)
from driftmend.runtime import checkpoint, get_shuffle_partitions

HASH_SEED = 42
PART_ROWS = 256


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, and cluster ``root`` and ``component_id``.

    Rows within Hamming distance ``max_distance`` are linked. Each connected component shares a
    ``root``, and ``component_id`` is its minimum ``doc_id``. Null texts and texts with no words
    have fingerprint zero and are clustered normally. Returns one row per input row, including
    duplicates and null ids; ``component_id`` is null only if every id in the cluster is null.

    Exact duplicates share a fingerprint, and each distinct fingerprint is searched only once.
    """
    fingerprints = checkpoint(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    # Spark would coalesce these narrow rows into a few partitions, ignoring the explode that follows.
    repartitioned = distinct_fingerprints.repartition(
        get_shuffle_partitions(documents.sparkSession), "fingerprint"
    )
    links = find_near_duplicate_links(
        checkpoint(repartitioned), max_distance, part_rows
    )
    clusters = with_components(
        fingerprints.withColumn("node", F.col("fingerprint")), links, "doc_id"
    )
    return clusters.select(*ROW_KEY, "fingerprint", "root", "component_id")


def drop_near_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the lowest-id row, with all columns, from each :func:`cluster_by_simhash` cluster."""
    key_counts = clusters.groupBy("root", *ROW_KEY).agg(F.count("*").alias("n_rows"))
    min_key = F.min(F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY, "n_rows"))
    representatives = (
        key_counts.groupBy("root")
        .agg(min_key.alias("first"))
        .select("first.*")
        .drop("lacks_id")
    )
    return fetch_documents(pack_documents(documents), representatives).select(
        "document.*"
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return the row key and ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; a shorter text forms a
    single shingle. Every occurrence of a shingle is counted, and ties resolve to 0.
    """

    def compute_simhash(text: bytes) -> tuple[int]:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return (int(np.packbits(bit_counts > len(hashes) / 2).view(np.int64)[0]),)

    texts = documents.select(
        *row_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    return map_texts(texts, compute_simhash, "fingerprint bigint")


def build_covering_masks(max_distance: int) -> np.ndarray:
    """Build ``2 ** (max_distance + 1) - 1`` masks; any ``max_distance`` bits are zero in some mask.

    Each bit position is assigned a non-zero binary vector of length ``max_distance + 1``, and mask
    v retains the positions whose vector has an odd dot product with v. The vectors of
    ``max_distance`` positions cannot span that space, so some non-zero v is orthogonal to them all.
    """
    n_masks = 2 ** (max_distance + 1) - 1
    vectors = np.resize(np.random.default_rng(0).permutation(n_masks) + 1, 64)
    mask_bits = np.bitwise_count(np.arange(1, n_masks + 1)[:, None] & vectors) & 1
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel()


def find_near_duplicate_links(
    distinct_fingerprints: DataFrame, max_distance: int, part_rows: int
) -> DataFrame:
    """Return enough ``(node, other)`` edges to connect all fingerprints within ``max_distance``."""
    masks = build_covering_masks(max_distance)

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_links_in_tiles(
                batch["table"].to_numpy(), batch["members"], masks, max_distance
            )

    entries = distinct_fingerprints.select(
        "*", F.posexplode(F.lit(masks.tolist())).alias("table", "mask")
    )
    entries = entries.select(
        "table",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"),
        "fingerprint",
    )
    return (
        split_into_tiles(entries, ["table", "bucket"], "fingerprint", part_rows)
        .repartition("table", "bucket", *TILE_KEY)
        .groupBy("table", "bucket", *TILE_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("table", "members")
        .mapInArrow(find_partition_links, "node bigint, other bigint")
    )


def _find_links_in_tiles(
    table_ids: np.ndarray, tiles: pa.ListArray, masks: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile, vectorized across tiles by increasing index offset.

    A matching pair counts only in the first hash table where it collides. Accumulated edges are
    periodically compacted into star graphs, so memory stays linear in the number of members.
    """
    members = tiles.flatten().to_numpy()
    tile_sizes = tiles.value_lengths().to_numpy()
    member_tables = np.repeat(table_ids, tile_sizes)
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    src = dst = np.zeros(0, np.int64)
    left_idx = np.arange(len(members))
    for offset in range(1, tile_sizes.max(initial=0)):
        left_idx = left_idx[left_idx + offset < tile_ends[left_idx]]
        diff_bits = members[left_idx] ^ members[left_idx + offset]
        is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        first_table = (diff_bits[is_match, None] & masks == 0).argmax(axis=1)
        match_idx = left_idx[is_match][first_table == member_tables[left_idx[is_match]]]
        src = np.r_[src, match_idx]
        dst = np.r_[dst, match_idx + offset]
        if len(src) > 2 * len(members):
            src, dst = build_spanning_forest(src, dst, len(members))
    src, dst = build_spanning_forest(src, dst, len(members))
    return pa.record_batch({"node": members[src], "other": members[dst]})
