"""Downstream traversal of a lineage graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.operators.joins import join_by_size, checkpoint_with_size
from driftmend.runtime import checkpoint

# The visited set is a union of one DataFrame per hop. At this interval it is checkpointed to keep
# the query plan small in deep graphs, and edges into visited nodes are pruned.
HOPS_PER_COMPACTION = 12


def find_downstream_nodes(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``sources`` and every ``node`` that transitively depends on one of them.

    ``sources`` has the column ``node``, and ``edges`` has ``node`` and its ``upstream``. In the
    result, ``hops`` is the distance to the nearest source and ``cause`` is the smallest source at
    that distance. The search is breadth-first: each hop joins only the frontier, and the search
    ends when the frontier is empty, so cycles are safe and there is no depth limit.
    """
    seed_cols = (
        F.col("node").alias("upstream"),
        F.lit(0).alias("hops"),
        F.col("node").alias("cause"),
    )
    frontier = checkpoint_with_size(sources.select(*seed_cols).distinct())
    edges = checkpoint(edges.select("node", "upstream"))
    visited = frontier.rows.withColumnRenamed("upstream", "node")
    hops = 0
    while frontier.n_bytes:
        hops += 1
        neighbors = join_by_size(edges, frontier, ["upstream"])
        frontier = checkpoint_with_size(
            visited.union(neighbors.select("node", F.lit(hops), "cause"))
            .groupBy(F.col("node").alias("upstream"))
            .agg(F.min("hops").alias("hops"), F.min("cause").alias("cause"))
            .filter(F.col("hops") == hops)
        )
        visited = visited.union(frontier.rows)
        if hops % HOPS_PER_COMPACTION == 0:
            compacted = checkpoint_with_size(visited)
            visited = compacted.rows
            edges = checkpoint(join_by_size(edges, compacted, ["node"], "anti"))
    return visited
