"""Shared helpers for near-duplicate detection: bounded comparison tasks and connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.operators.joins import join_by_size
from driftmend.runtime import checkpoint

TILE_KEY = ("low_part", "high_part")


def split_into_tiles(
    df: DataFrame, bucket_columns: Sequence[str], member_column: str, rows_per_part: int
) -> DataFrame:
    """Split oversized buckets into bounded tiles so that every pair of members shares a tile.

    A bucket with more than ``rows_per_part`` rows is hash-partitioned by ``member_column`` into
    parts of about that size. Each pair of parts forms a tile, as does each part on its own. Adds
    ``part`` and the :data:`TILE_KEY` columns. A bucket within the limit is a single tile.
    """
    oversized_buckets = (
        df.groupBy(*bucket_columns)
        .agg(F.ceil(F.count("*") / rows_per_part).cast("int").alias("n_parts"))
        .filter("n_parts > 1")
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    return (
        join_by_size(df, checkpoint(oversized_buckets), bucket_columns, "left")
        .withColumn("part", F.pmod(F.hash(member_column), n_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .withColumn("low_part", F.least("part", "other"))
        .withColumn("high_part", F.greatest("part", "other"))
        .drop("n_parts", "other")
    )


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, ...]:
    """Reduce the edges ``(src[i], dst[i])`` to fewer than ``n_nodes`` with the same connectivity.

    Tasks call this before emitting edges, so a dense component costs only one row per member.
    """
    nodes = np.arange(n_nodes)
    roots = nodes.copy()
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    non_roots = nodes[roots != nodes]
    return non_roots, roots[non_roots]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``links`` to its ``root``, the smallest node in its component.

    ``links`` has two integer columns, ``node`` and ``other``. In each iteration, every node takes
    its smallest neighbour as its parent and links to its grandparent (pointer jumping), and each
    remaining edge moves to the parents of its endpoints. The edge count never grows, path lengths
    halve each time, and adjacency lists are never collected. Each iteration is checkpointed, so
    losing an executor costs at most one iteration.
    """
    edges = checkpoint(_canonicalize_links(links))
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("other").alias("parent")))
        with_parents = join_by_size(edges, parents, ["node"])
        with_parents = join_by_size(
            with_parents, parents.toDF("other", "above"), ["other"], "left"
        )
        is_parent_edge = F.col("other") == F.col("parent")
        if with_parents.filter(~is_parent_edge | F.isnotnull("above")).isEmpty():
            return parents.toDF("node", "root")
        next_edges = with_parents.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("above", "other").alias("other"),
        )
        edges = checkpoint(_canonicalize_links(next_edges))


def with_components(members: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Add the ``root`` of each member's ``node``, and a ``component_id``.

    ``component_id`` is the smallest member id in the component. Multiple members may share a node.
    A member with a null node forms a singleton component.
    """
    with_roots = join_by_size(members, connected_components(links), ["node"], "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    component_ids = (
        with_roots.filter(F.isnotnull("root"))
        .groupBy("root")
        .agg(F.min(id_column).alias("component_id"), F.count("*").alias("n_members"))
        .filter("n_members > 1")
        .drop("n_members")
    )
    with_component_ids = join_by_size(
        with_roots, checkpoint(component_ids), ["root"], "left"
    )
    return with_component_ids.withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )


def _canonicalize_links(links: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return links.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
