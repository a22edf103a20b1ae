"""Exact order statistics per group, without sorting a whole group in one task.

A window over a whole group is prone to skew: a vendor with a third of all rows would go to one
task. Instead, rows are aggregated to value counts, which are split into range buckets of roughly
equal size. A running total is then the sum of the preceding buckets, from a small offset table,
plus a running total within the bucket. Bucket boundaries are approximate, but they affect only
load balancing, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftmend.operators.joins import join_by_size, join_null_safe, checkpoint_with_size
from driftmend.runtime import checkpoint, get_shuffle_partitions

RANGES_PER_SHUFFLE_PARTITION = 2


def compute_running_totals(
    counts: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute running totals of ``weights`` in ascending ``value`` order within each group.

    ``counts`` has one row per group and non-null ``value``. For each weight column ``w``, adds
    ``w_upto``, the cumulative sum including the current row, and ``w_total``, the group total.
    """
    bucketed = _assign_range_buckets(counts)
    return _cumsum_with_offsets(
        bucketed, _compute_range_offsets(bucketed, by, weights), by, weights
    )


def compute_exact_medians(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute each group's ``median``: the value at rank ceil(n / 2) of its n non-null values."""
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*by, F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    bucketed = _assign_range_buckets(counts)
    median_rank = F.expr("(n_total + 1) DIV 2")
    median_buckets = _compute_range_offsets(bucketed, by, ["n"]).filter(
        median_rank.between(
            F.col("n_before") + 1, F.col("n_before") + F.col("n_inside")
        )
    )
    return (
        _cumsum_with_offsets(bucketed, median_buckets, by, ["n"])
        .filter(median_rank.between(F.col("n_upto") - F.col("n") + 1, F.col("n_upto")))
        .select(*by, F.col("value").alias("median"))
    )


def find_outliers_above_median(
    df: DataFrame, by: Sequence[str], column: str, factor: float
) -> DataFrame:
    """Return rows whose ``column`` exceeds ``factor`` times their group's ``median``."""
    with_median = join_by_size(
        df, checkpoint_with_size(compute_exact_medians(df, by, column)), by
    )
    return with_median.filter(F.col(column) > factor * F.col("median"))


def _assign_range_buckets(counts: DataFrame) -> DataFrame:
    counts = checkpoint(counts)
    n_buckets = RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(
        counts.sparkSession
    )
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    boundaries = counts.approxQuantile("value", probabilities, 0.25 / n_buckets)
    splits = sorted({-math.inf, 0.0, math.inf, *boundaries})
    bucketizer = Bucketizer(
        splits=splits, inputCol="value", outputCol="_range", handleInvalid="keep"
    )
    return bucketizer.transform(counts)


def _compute_range_offsets(
    bucketed: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("_range")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = bucketed.groupBy(*by, "_range").agg(
        *[F.sum(w).alias(f"{w}_inside") for w in weights]
    )
    offsets = {}
    for weight in weights:
        bucket_sum = F.col(f"{weight}_inside")
        offsets[f"{weight}_before"] = (
            F.sum(bucket_sum).over(cumulative_window) - bucket_sum
        )
        offsets[f"{weight}_total"] = F.sum(bucket_sum).over(group_window)
    return sums.withColumns(offsets)


def _cumsum_with_offsets(
    bucketed: DataFrame, offsets: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*by, "_range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return join_null_safe(bucketed, offsets, [*by, "_range"]).select(
        *by,
        "value",
        *weights,
        *[
            (F.col(f"{w}_before") + F.sum(w).over(window)).alias(f"{w}_upto")
            for w in weights
        ],
        *[f"{w}_total" for w in weights],
    )
