"""Deduplication and version comparison for records that share a key.

Key comparison is null-safe. The latest row has the greatest ``order_by`` values, with nulls ranked
lowest. Remaining ties are broken by the other columns in schema order, so results never depend on
input order. List the most selective key column first, because Spark's sorts compare it fastest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftmend.functions.columns import any_of, is_true, named
from driftmend.functions.keys import fingerprint
from driftmend.operators.joins import join_by_size, checkpoint_with_size


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate to the latest full row per key. ``count_as`` adds the row count per key.

    Each task shuffles at most one row per key, regardless of the number of duplicates.
    """
    aggs = [
        F.max(F.struct(*_build_ranking_columns(df, keys, order_by))).alias("_winner")
    ]
    output_cols = [
        named(name) if name in keys else F.col("_winner")[name] for name in df.columns
    ]
    output_cols = [column.alias(name) for column, name in zip(output_cols, df.columns)]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
        output_cols.append(F.col(count_as))
    return df.groupBy(*keys).agg(*aggs).select(output_cols)


def flag_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_as: str
) -> DataFrame:
    """Keep all rows and flag exactly one per key as the latest, even among exact duplicates.

    Rows are ranked within their input partition first, and only each partition's top row is ranked
    again per key. This avoids sending all rows of a skewed key to one task.
    """
    sort_cols = [
        column.desc_nulls_last()
        for column in _build_ranking_columns(df, keys, order_by)
    ]
    is_latest = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*sort_cols)) == 1
    )
    return (
        df.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(~is_latest, F.col("_heat")))
        .withColumn(flag_as, is_latest & F.isnull("_heat"))
        .drop("_heat")
    )


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return all rows whose key is duplicated in at least one ``within`` group.

    Only key hashes are counted, so collisions can cause rare false positives. Use this as a cheap
    prefilter that removes most rows before an exact but expensive step.
    """
    hashed = df.withColumn("_key", fingerprint(keys))
    dup_keys = (
        hashed.groupBy("_key", *within)
        .count()
        .filter(F.col("count") > 1)
        .select("_key")
    )
    return join_by_size(hashed, checkpoint_with_size(dup_keys), ["_key"], "semi").drop(
        "_key"
    )


def find_conflicting_ties(
    df: DataFrame,
    keys: Sequence[str],
    load_time: str,
    values: Sequence[str],
    is_valid: Column,
) -> DataFrame:
    """Find keys whose latest load contains conflicting versions of ``values``.

    Returns the key and ``load_time``, ``n_rows``, ``n_versions``, the ``least`` and ``greatest`` of
    the first value column, and ``survival_at_stake``, which is true if some but not all versions
    satisfy ``is_valid``.
    """
    candidates = find_duplicate_candidates(df, keys, within=[load_time])
    versions = candidates.groupBy(*keys, load_time, *values).agg(
        F.count("*").alias("n_rows")
    )
    load_stats = versions.groupBy(*keys, load_time).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min(values[0]).alias("least"),
        F.max(values[0]).alias("greatest"),
        (F.bool_or(is_true(is_valid)) & ~F.bool_and(is_true(is_valid))).alias(
            "survival_at_stake"
        ),
    )
    return keep_latest(load_stats, keys, [load_time]).filter(F.col("n_versions") > 1)


def find_revisions(
    df: DataFrame, keys: Sequence[str], load_time: str, values: Sequence[str]
) -> DataFrame:
    """Find the loads in which a key's ``values`` changed from its previous version.

    Returns the key, ``load_time``, ``previous_at`` and an ``old_``/``new_`` pair per value column.
    Rows are deduplicated per key and load first, so the number of loads bounds each window's size.
    """
    versions = keep_latest(
        df.select(*keys, load_time, *values), [*keys, load_time], values
    )
    window = Window.partitionBy(*keys).orderBy(load_time)
    diff_cols = []
    for name in values:
        diff_cols += [
            F.lag(name).over(window).alias(f"old_{name}"),
            F.col(name).alias(f"new_{name}"),
        ]
    has_changed = any_of(~F.equal_null(f"old_{name}", f"new_{name}") for name in values)
    return versions.select(
        *keys, load_time, F.lag(load_time).over(window).alias("previous_at"), *diff_cols
    ).filter(F.isnotnull("previous_at") & has_changed)


def summarize_key_loads(
    df: DataFrame, keys: Sequence[str], load_time: str
) -> DataFrame:
    """Return ``n_rows`` per key and load, with ``is_first`` flagging each key's earliest load."""
    counts = df.groupBy(*keys, load_time).agg(F.count("*").alias("n_rows"))
    window = Window.partitionBy(*keys).orderBy(load_time)
    return counts.withColumn("is_first", F.row_number().over(window) == 1)


def _build_ranking_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    return [
        named(name)
        for name in dict.fromkeys([*order_by, *df.columns])
        if name not in keys
    ]
