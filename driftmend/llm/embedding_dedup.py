"""Find near-duplicate embeddings by pruning pairs with binary codes and verifying the rest exactly.

1. Exact duplicates of a vector are collapsed into one node.
2. Nodes are bucketed by label and random-hyperplane LSH, in several hash tables. Labels with more
   vectors get more hyperplanes to keep bucket sizes stable, and enough tables to preserve recall.
3. Only :mod:`~driftmend.llm.binary_codes` are shuffled to the buckets. Their confidence bounds
   select the candidate pairs that could reach the threshold.
4. Full vectors are joined in for candidate pairs only. Each task emits link counts and a spanning
   forest rather than individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.llm.binary_codes import (
    QuantizedVectors,
    encode,
    may_reach_threshold,
    random_rotation,
)
from driftmend.llm.linking import (
    TILE_KEY,
    split_into_tiles,
    build_spanning_forest,
    with_components,
)
from driftmend.operators.joins import join_by_size, join_salted
from driftmend.runtime import checkpoint

VECTOR_SPACE_KEY = ("label", "n_dimensions")
"""Vectors are compared only if they match on these columns."""

CONTENT_HASH_COLUMNS = ("hash_high", "hash_low")
BUCKET_KEY = (*VECTOR_SPACE_KEY, "table", "bucket")
INDEX_SCHEMA = (
    "node bigint, label string, n_dimensions int, buckets array<int>,"
    " signs binary, factor float, levels binary, low float, step float"
)
CANDIDATES_SCHEMA = "tile array<bigint>, node bigint, partners binary"
LINKS_SCHEMA = "node bigint, other bigint, n_links bigint"
MAX_HYPERPLANES = 30


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings.

    Vectors are linked if their cosine similarity is at least ``threshold`` (between 0 and 1).
    Bucketing and binary-code pruning each miss a pair exactly at the threshold with probability
    ``miss_rate``, and more similar pairs less often. Pairs below the threshold are never linked.
    ``bucket_rows`` is the target bucket size; buckets above ``part_rows`` are split into tiles.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    bucket_rows: int = 512
    part_rows: int = 1024
    seed: int = 0


def cluster_embeddings(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label`` columns. ``n_links`` counts the
    other rows with the same label and dimension whose double-precision cosine similarity reaches
    the threshold. ``component_id`` is the lowest id in the connected component, and rows with that
    id are kept.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null, NaN or infinity. Duplicate rows link to each other. A row with a null id is clustered too,
    but is kept only if all ids in its component are null. Empty input gives an empty result.
    """
    if not 0 < search.threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    hashed = _add_content_hash(embeddings)
    distinct_vectors = (
        hashed.filter(F.isnotnull("hash_high"))
        .groupBy(*CONTENT_HASH_COLUMNS, *VECTOR_SPACE_KEY, "vector")
        .agg(F.count("*").alias("n_copies"))
    )
    # Assign node ids after checkpointing so they are stable across re-evaluations.
    nodes = checkpoint(distinct_vectors).withColumn(
        "node", F.monotonically_increasing_id()
    )
    candidates = find_candidates(build_vector_index(nodes, search), search)
    links = checkpoint(_verify_candidates(candidates, nodes, search))

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .select(*CONTENT_HASH_COLUMNS, "node", n_links.alias("n_links"))
        .filter("n_links > 0")
    )
    members = checkpoint(
        join_by_size(
            hashed.select("vec_id", *CONTENT_HASH_COLUMNS),
            checkpoint(linked_nodes),
            CONTENT_HASH_COLUMNS,
            "left",
        )
    )
    return with_components(members, links.select("node", "other"), "vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.equal_null("vec_id", "component_id").alias("kept"),
    )


def build_vector_index(nodes: DataFrame, search: SearchConfig) -> DataFrame:
    """Build a checkpointed index of each node's code, correction factor and bucket per table."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(random_rotation)
        get_hyperplanes = cache(_generate_hyperplanes)
        for batch in batches:
            shapes = np.c_[
                batch["n_dimensions"].to_numpy(), batch["n_hyperplanes"].to_numpy()
            ]
            for shape in np.unique(shapes, axis=0).tolist():
                rows = batch.filter((shapes == shape).all(axis=1))
                unit_vectors = _normalize_vectors(rows["vector"])
                dither_keys = rows["hash_low"].to_numpy().view(np.uint64)
                codes = encode(
                    unit_vectors @ get_rotation(shape[0], search.seed), dither_keys
                )
                sign_bits = (
                    np.tensordot(unit_vectors, get_hyperplanes(*shape, search), 1) > 0
                )
                buckets = (sign_bits @ (1 << np.arange(shape[1]))).astype(np.int32)
                columns = {name: rows[name] for name in ("node", *VECTOR_SPACE_KEY)}
                columns["buckets"] = pa.array(list(buckets))
                columns |= {
                    name: _numpy_to_arrow(values)
                    for name, values in codes._asdict().items()
                }
                yield pa.record_batch(columns)

    bucket_bits = F.ceil(F.log2(F.count("*") / search.bucket_rows))
    n_hyperplanes = F.least(F.greatest(bucket_bits, F.lit(0)), F.lit(MAX_HYPERPLANES))
    vector_spaces = checkpoint(
        nodes.groupBy(*VECTOR_SPACE_KEY).agg(n_hyperplanes.alias("n_hyperplanes"))
    )
    return checkpoint(
        join_by_size(nodes, vector_spaces, VECTOR_SPACE_KEY).mapInArrow(
            encode_batches, INDEX_SCHEMA
        )
    )


def find_candidates(index: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the nodes in each ``tile`` that belong to a pair the binary codes cannot rule out.

    ``partners`` is a bitmap over the tile's candidate nodes, ordered by ``node``. Each pair is
    recorded once: on one of its nodes, in the first hash table where the two share a bucket.
    """

    def find_tile_candidates(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        table_idx, _, low_part, high_part = (
            value.as_py() for value in key[len(VECTOR_SPACE_KEY) :]
        )
        tile = tile.sort_by("node")
        codes = QuantizedVectors(
            *(_arrow_to_numpy(tile[name]) for name in QuantizedVectors._fields)
        )
        low_rows, high_rows = (
            np.flatnonzero(tile["part"].to_numpy() == n) for n in (low_part, high_part)
        )
        part_codes = [
            QuantizedVectors(*(values[rows] for values in codes))
            for rows in (low_rows, high_rows)
        ]
        left, right = np.nonzero(
            may_reach_threshold(*part_codes, search.threshold, search.miss_rate)
        )
        left, right = low_rows[left], high_rows[right]

        keep_mask = (left < right) | (low_part != high_part)
        for prev_buckets in _arrow_to_numpy(tile["buckets"]).T[:table_idx]:
            keep_mask &= prev_buckets[left] != prev_buckets[right]
        candidate_rows, pair_indices = np.unique(
            np.r_[left[keep_mask], right[keep_mask]], return_inverse=True
        )
        pair_mask = np.zeros((len(candidate_rows), len(candidate_rows)), bool)
        pair_mask[tuple(pair_indices.reshape(2, -1))] = True
        # A node belongs to exactly one bucket per table, so any member identifies the bucket.
        tile_id = [table_idx, tile["node"][0].as_py(), low_part, high_part]
        return pa.table(
            {
                "tile": pa.array([tile_id] * len(candidate_rows), pa.list_(pa.int64())),
                "node": tile["node"].take(candidate_rows),
                "partners": _numpy_to_arrow(np.packbits(pair_mask, axis=1)),
            }
        )

    entries = index.select("*", F.posexplode("buckets").alias("table", "bucket"))
    entries = entries.withColumn("buckets", F.slice("buckets", 1, F.col("table") + 1))
    tiles = split_into_tiles(entries, BUCKET_KEY, "node", search.part_rows)
    return tiles.groupBy(*BUCKET_KEY, *TILE_KEY).applyInArrow(
        find_tile_candidates, CANDIDATES_SCHEMA
    )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, search: SearchConfig
) -> DataFrame:
    """Verify candidate pairs using exact cosine similarity.

    Returns one row per tile and linked ``node``, with the number of rows it links to and a
    representative node of its component (``other``).
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        unit_vectors = _normalize_vectors(tile["vector"])
        pair_mask = np.unpackbits(
            _arrow_to_numpy(tile["partners"]), axis=1, count=len(tile)
        ).view(bool)
        left, right = np.nonzero(
            pair_mask & (unit_vectors @ unit_vectors.T >= search.threshold)
        )
        node_ids = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.bincount(
            np.r_[left, right], n_copies[np.r_[right, left]], len(tile)
        )
        members, roots = build_spanning_forest(left, right, len(tile))
        root_ids = node_ids.copy()
        root_ids[members] = node_ids[roots]
        links = pa.table(
            {"node": node_ids, "other": root_ids, "n_links": n_links.astype(np.int64)}
        )
        return links.filter(n_links > 0)

    vectors = nodes.select("node", "vector", "n_copies")
    candidate_vectors = join_salted(checkpoint(candidates), vectors, ["node"])
    return candidate_vectors.groupBy("tile").applyInArrow(verify_tile, LINKS_SCHEMA)


def _add_content_hash(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit hash of each row's label and vector, or nulls if either is invalid."""
    df = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("string"),
        F.size("embedding").alias("n_dimensions"),
        F.col("embedding").alias("vector"),
    )
    is_valid = (
        F.isnotnull("label")
        & F.forall("vector", lambda value: F.abs(value) < math.inf)
        & F.exists("vector", lambda value: value != 0)
    )
    return df.withColumn("usable", is_valid).withColumns(
        {
            name: F.when(F.col("usable"), F.xxhash64(F.lit(name), "label", "vector"))
            for name in CONTENT_HASH_COLUMNS
        }
    )


def _generate_hyperplanes(
    n_dimensions: int, per_table: int, search: SearchConfig
) -> np.ndarray:
    """Generate hyperplane normals for enough hash tables to meet the target miss rate.

    The result has shape ``(n_dimensions, n_tables, per_table)``.
    """
    collision_prob = (1 - math.acos(search.threshold) / math.pi) ** per_table
    n_tables = (
        math.ceil(math.log(search.miss_rate, 1 - collision_prob)) if per_table else 1
    )
    rng = np.random.default_rng([search.seed, n_dimensions, per_table, n_tables])
    return rng.standard_normal((n_dimensions, n_tables, per_table))


def _normalize_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _arrow_to_numpy(column).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring extreme values.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _numpy_to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to a numeric column, or a byte matrix to a binary column."""
    return (
        pa.array(values)
        if values.ndim == 1
        else pa.array(map(bytes, values), pa.binary())
    )


def _arrow_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a float column to a 1-D array, or equal-length lists or binaries to a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    if pa.types.is_floating(column.type):
        return column.to_numpy()
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )
