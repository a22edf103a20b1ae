"""Impact analysis and SQL rewriting for a column rename across a catalog of SQL assets.

The catalog has one row per ``asset_name``, with its ``sql_text`` and its upstream dependencies in
``depends_on``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.functions.sql_text import (
    count_stale_references,
    count_word,
    first_stale_line,
    has_stale_reference,
    contains_text,
    replace_word,
)
from driftmend.operators.lineage import find_downstream_nodes


def find_stale_references(assets: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Return each asset's stale reference count, first stale line and ``is_fixed`` flag."""
    sql = F.col("sql_text")
    old_name_lit = F.lit(old_name)
    return assets.select(
        "asset_name",
        count_stale_references(sql, old_name_lit).alias("n_stale"),
        first_stale_line(sql, old_name_lit).alias("first_stale_line"),
        contains_text(sql, F.lit(new_name)).alias("has_new_name"),
    ).withColumn("is_fixed", (F.col("n_stale") == 0) & F.col("has_new_name"))


def rewrite_assets(assets: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Replace whole-word matches of the old name with the new name.

    Returns ``patched_sql`` and ``n_replaced`` for each asset with at least one match.
    """
    sql = F.col("sql_text")
    old_name_lit = F.lit(old_name)
    return assets.select(
        "asset_name",
        replace_word(sql, old_name_lit, F.lit(new_name)).alias("patched_sql"),
        count_word(sql, old_name_lit).alias("n_replaced"),
    ).filter(F.col("n_replaced") > 0)


def find_impacted_assets(assets: DataFrame, old_name: str) -> DataFrame:
    """Return the assets that reference the old name and all their transitive dependents.

    ``cause`` is the nearest asset that references the old name, and ``hops`` is the distance to it.
    """
    nodes = assets.withColumnRenamed("asset_name", "node")
    stale_nodes = nodes.filter(has_stale_reference(F.col("sql_text"), F.lit(old_name)))
    edges = nodes.select(
        "node", F.explode(F.array_distinct("depends_on")).alias("upstream")
    )
    return find_downstream_nodes(stale_nodes, edges).withColumnRenamed(
        "node", "asset_name"
    )
