"""Row-level and key-based diffs between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import any_of, is_true, named
from driftmend.operators.joins import join_null_safe
from driftmend.operators.schema import FLOAT_TYPES


def union_old_and_new(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` from both DataFrames, with an ``is_new`` flag identifying the source.

    One aggregation over the union replaces two aggregations and a join.
    """
    selected_cols = [named(name) for name in columns]
    return old_df.select(*selected_cols, F.lit(False).alias("is_new")).union(
        new_df.select(*selected_cols, F.lit(True).alias("is_new"))
    )


def count_rows_by_side(unioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return row counts ``n_old`` and ``n_new`` per group of a :func:`union_old_and_new` result."""
    return unioned_df.groupBy(*map(named, by)).agg(
        F.count_if(~F.col("is_new")).alias("n_old"), F.count_if("is_new").alias("n_new")
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff tables without a key, returning distinct rows whose ``n_old`` and ``n_new`` differ."""
    counts = count_rows_by_side(
        union_old_and_new(old_df, new_df, old_df.columns), old_df.columns
    )
    return counts.filter(F.col("n_old") != F.col("n_new"))


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Diff tables that have one row per key, returning the keys that differ.

    ``diff_kind`` is "added", "removed" or "changed", and each non-key column appears with ``old_``
    and ``new_`` prefixes. Floating-point values are equal if they differ by at most ``tolerance``.
    """
    value_types = {
        name: data_type for name, data_type in old_df.dtypes if name not in keys
    }

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        value_cols = [named(name).alias(f"{prefix}_{name}") for name in value_types]
        return df.select(*keys, *value_cols, F.lit(True).alias(f"_in_{prefix}"))

    def has_changed(name: str) -> Column:
        old_value = named(f"old_{name}")
        new_value = named(f"new_{name}")
        is_equal = old_value.eqNullSafe(new_value)
        if value_types[name] in FLOAT_TYPES:
            is_equal = is_equal | is_true(F.abs(new_value - old_value) <= tolerance)
        return ~is_equal

    diff_kind = (
        F.when(F.isnull("_in_old"), "added")
        .when(F.isnull("_in_new"), "removed")
        .when(any_of(map(has_changed, value_types)), "changed")
    )
    return (
        join_null_safe(
            prefix_columns(old_df, "old"), prefix_columns(new_df, "new"), keys, "full"
        )
        .withColumn("diff_kind", diff_kind)
        .filter(F.isnotnull("diff_kind"))
        .drop("_in_old", "_in_new")
    )
