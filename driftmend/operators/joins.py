"""Null-safe joins, salted joins for skewed keys, and lookup joins."""

import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from driftmend.functions.columns import all_of, named
from driftmend.functions.keys import fingerprint
from driftmend.runtime import checkpoint, get_shuffle_partitions

OneSidedJoinType = Literal["inner", "left", "semi", "anti"]
"""Join types whose right side can be replicated across tasks without changing the result."""

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# A single task easily handles this many rows, so keys at or below this count are not worth salting.
HOT_KEY_ROW_THRESHOLD = 100_000
_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


class SizedDataFrame(NamedTuple):
    """A checkpointed DataFrame and its estimated size in bytes, which is 0 only if it is empty."""

    rows: DataFrame
    n_bytes: int


def checkpoint_with_size(df: DataFrame) -> SizedDataFrame:
    """Checkpoint ``df`` and estimate its size once, for reuse across :func:`join_by_size` calls."""
    checkpointed = checkpoint(df)
    return SizedDataFrame(checkpointed, _estimate_size_bytes(checkpointed))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each join key appears once in the result."""
    if not keys:
        raise ValueError("A join needs at least one key")
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(F.equal_null(key, alias) for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: OneSidedJoinType = "inner",
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Run :func:`join_null_safe`, salting hot keys to handle skew on the left side.

    A key is hot if it exceeds the target row count of a shuffle partition, so there are fewer hot
    keys than partitions. A hot key's left rows are salted by input partition ID, and its right rows
    are replicated for each salt value. All other keys join as usual.
    """
    n_rows = left.count()
    rows_per_task = max(
        hot_key_rows, n_rows / get_shuffle_partitions(left.sparkSession)
    )
    # Hashes depend on the data type, so cast both sides' keys to a common type before hashing.
    common_types = left.select(*keys).union(right.select(*keys)).dtypes
    key_hash = fingerprint(
        [F.col(name).cast(data_type) for name, data_type in common_types]
    )
    counts = left.groupBy(key_hash).count().filter(F.col("count") > rows_per_task)
    if n_rows <= rows_per_task or not (hot_keys := dict(counts.collect())):
        return join_null_safe(left, right, keys, how)

    salt_counts = [math.ceil(count / rows_per_task) for count in hot_keys.values()]
    salts_per_key = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<bigint>"), F.lit(salt_counts)
    )
    n_salts = F.when(key_hash.isin(*hot_keys), salts_per_key[key_hash]).otherwise(1)
    return join_null_safe(
        left.withColumn("_share", F.spark_partition_id() % n_salts),
        right.withColumn("_share", F.explode(F.sequence(F.lit(0), n_salts - 1))),
        [*keys, "_share"],
        how,
    ).drop("_share")


def join_by_size(
    left: DataFrame,
    right: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: OneSidedJoinType = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if ``right`` is small enough; otherwise use :func:`join_salted`.

    Spark cannot estimate the size of an aggregate, and would shuffle all of ``left`` before
    detecting that ``right`` is small. ``right`` is read twice unless it comes from
    :func:`checkpoint_with_size`.
    """
    if not isinstance(right, SizedDataFrame):
        right = SizedDataFrame(right, _estimate_size_bytes(right))
    if right.n_bytes <= max_broadcast_bytes:
        return join_null_safe(left, F.broadcast(right.rows), keys, how)
    return join_salted(left, right.rows, keys, how)


def enrich_with_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    lookup_key: str,
    defaults: Mapping[str, object],
) -> DataFrame:
    """Left-join ``lookup`` to ``df``, filling in ``defaults`` for null and unmatched join keys.

    ``lookup_key`` stays in the result and is null for unmatched rows. No broadcast hint is used:
    Spark broadcasts a lookup whose stored size is under its threshold, and otherwise shuffles and
    splits skewed partitions.
    """
    joined = df.join(lookup, F.col(join_key) == F.col(lookup_key), "left")
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per row and per field, plus the length of variable-width values."""
    lengths = [
        F.coalesce(F.octet_length(named(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    row_bytes = sum(lengths, F.lit(8 + 8 * len(df.columns)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
