"""Approximate profiles, each computed in one scan that shuffles fixed-size sketches, not rows.

Each input partition builds one sketch per group. Sketches are merged in two stages, first within
merge buckets and then across them, so that no task has to read a sketch from every partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from driftmend.functions.columns import named
from driftmend.functions.keys import fingerprint
from driftmend.runtime import checkpoint

MERGE_BUCKETS = 512
# 2^14 slots give the HyperLogLog and theta sketches a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14
# A KLL sketch of this size has a normalized rank error below 0.07% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact ``n_values`` and estimated ``approx_distinct`` per group and ``column_name``."""

    def build_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_LOG_SIZE
        )

    estimate = F.least(F.hll_sketch_estimate("sketch"), F.col("n_values"))
    sketches = _build_column_sketches(
        df, columns, by, build_sketch, F.hll_union_agg("sketch")
    )
    return sketches.withColumn("approx_distinct", estimate).drop("sketch")


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate each ``pct`` per group and non-empty column. ``approx_value`` is an input value."""

    def build_sketch(value: Column) -> Column:
        return F.kll_sketch_agg_double(value.cast("double"), QUANTILE_SKETCH_SIZE)

    merge_agg = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    values = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    pct_values = F.explode(F.map_from_arrays(F.lit(list(percentiles)), values))
    return (
        _build_column_sketches(df, columns, by, build_sketch, merge_agg)
        .filter(F.col("n_values") > 0)
        .select(*by, "column_name", "n_values", pct_values.alias("pct", "approx_value"))
        .select(*by, "column_name", "pct", "n_values", "approx_value")
    )


def approx_key_overlaps(
    df: DataFrame, keys: Sequence[str], load_time: str
) -> DataFrame:
    """Estimate how many keys each load (``_a``) shares with each later load (``_b``).

    Returns ``load_``, exact ``rows_`` and estimated ``keys_`` for both loads, and ``shared_keys``.
    The input is aggregated to one theta sketch per load first, so the cost of numbering and pairing
    the loads is independent of the row count.
    """
    sketch_agg = F.theta_sketch_agg(fingerprint(keys), SKETCH_LOG_SIZE)
    merge_agg = F.theta_union_agg("sketch", SKETCH_LOG_SIZE)
    loads = checkpoint(
        _group_by_merge_bucket(df, [load_time])
        .agg(F.count("*").alias("rows"), sketch_agg.alias("sketch"))
        .groupBy(F.col(load_time).alias("load"))
        .agg(F.sum("rows").alias("rows"), merge_agg.alias("sketch"))
        .withColumn("keys", F.least(F.theta_sketch_estimate("sketch"), F.col("rows")))
    )
    load_numbers = loads.select(
        "load", F.row_number().over(Window.orderBy("load")).alias("n")
    )
    loads = loads.join(load_numbers, "load")

    def suffix_columns(suffix: str) -> DataFrame:
        return loads.toDF(*[f"{name}_{suffix}" for name in loads.columns])

    overlap_estimate = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        suffix_columns("b")
        .filter(F.col("n_b") > 1)
        .repartition("n_b")
        .withColumn("n_a", F.explode(F.sequence(F.lit(1), F.col("n_b") - 1)))
        .join(suffix_columns("a"), "n_a")
        .withColumn(
            "shared_keys", F.least(overlap_estimate, F.col("keys_a"), F.col("keys_b"))
        )
        .select(
            "load_a", "load_b", "rows_a", "rows_b", "keys_a", "keys_b", "shared_keys"
        )
    )


def _group_by_merge_bucket(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *by, "_lane"
    )


def _build_column_sketches(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_sketch: Callable[[Column], Column],
    merge_agg: Column,
) -> DataFrame:
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(named(name)).alias("n_values"),
            build_sketch(named(name)).alias("sketch"),
        )
        for name in columns
    ]
    return (
        _group_by_merge_bucket(df, by)
        .agg(F.array(*sketches).alias("sketches"))
        .select(*by, F.inline("sketches"))
        .groupBy(*by, "column_name")
        .agg(F.sum("n_values").alias("n_values"), merge_agg.alias("sketch"))
    )
