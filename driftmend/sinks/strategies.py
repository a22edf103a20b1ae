"""Idempotent incremental write strategies that rewrite only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true, named
from driftmend.functions.times import is_on_days
from driftmend.operators.checks import CheckFailedError
from driftmend.operators.joins import (
    SizedDataFrame,
    join_by_size,
    join_null_safe,
    checkpoint_with_size,
)
from driftmend.run_window import RunWindow
from driftmend.runtime import checkpoint
from driftmend.sinks.table import Table


def replace_interval(table: Table, df: DataFrame, window: RunWindow) -> None:
    """Replace the table's rows in ``window`` with the rows of ``df`` in that window.

    Only partially covered partitions (at most two) are read and rewritten.
    """
    unaligned_bounds = [
        bound
        for bound in (window.start, window.end)
        if not _is_partition_start(table, bound)
    ]
    partial_partitions = table.partitions_for(
        bound.date() for bound in unaligned_bounds
    )
    days = [
        day
        for day in window.days()
        if partial_partitions.isdisjoint(table.partitions_for([day]))
    ]
    in_full_partitions = F.lit(False)
    if days:
        in_full_partitions = RunWindow.of(
            days[0], days[-1] + timedelta(days=1)
        ).contains(table.time_column)
        table.replace(df.filter(in_full_partitions), table.partitions_for(days))
    if partial_partitions:
        _replace_where(
            table,
            df.filter(~in_full_partitions),
            window.contains(table.time_column),
            partial_partitions,
        )


def replace_days(table: Table, df: DataFrame, days: Collection[date]) -> None:
    """Replace the table's rows on ``days`` with the rows of ``df`` on those days."""
    predicate = is_on_days(table.time_column, days)
    if table.grain == "day":
        table.replace(df.filter(predicate), table.partitions_for(days))
    else:
        _replace_where(table, df, predicate, table.partitions_for(days))


def delete_insert(table: Table, batch_df: DataFrame, keys: Sequence[str]) -> None:
    """Delete every existing row whose key is in ``batch_df``, then insert the batch.

    Duplicate keys are allowed on both sides, and key matching is null-safe.
    """
    replace_keys(
        table, batch_df, checkpoint_with_size(batch_df.select(*keys).distinct())
    )


def replace_keys(table: Table, df: DataFrame, keys: SizedDataFrame) -> None:
    """Replace existing rows that match ``keys`` with ``df``, which must contain no other keys."""
    key_columns = keys.rows.columns

    def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
        return join_by_size(existing_df, keys, key_columns, "anti").unionByName(df)

    _create_or_rewrite(
        table,
        df,
        replace_matching_rows,
        _get_affected_partitions(table, keys.rows, key_columns),
    )


def merge(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    update: Collection[str] | None = None,
) -> None:
    """Upsert ``batch_df`` into a table with one row per key. Key matching is null-safe.

    Matched rows take the batch's values, including nulls, for the ``update`` columns (all by
    default). A batch with duplicate keys is rejected before anything is written.
    """
    batch_df = checkpoint(batch_df)
    if duplicate := batch_df.groupBy(*keys).count().filter(F.col("count") > 1).first():
        raise CheckFailedError(f"The batch holds a key more than once: {duplicate}")
    if update is None:
        replace_keys(table, batch_df, checkpoint_with_size(batch_df.select(*keys)))
        return

    def upsert(existing_df: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            precedence = (
                ("_batch", "_stored") if name in update else ("_stored", "_batch")
            )
            return (
                named(name)
                if name in keys
                else F.coalesce(*precedence)[name].alias(name)
            )

        values = F.struct(
            *[named(name) for name in existing_df.columns if name not in keys]
        )
        joined_df = join_null_safe(
            existing_df.select(*keys, values.alias("_stored")),
            batch_df.select(*keys, values.alias("_batch")),
            keys,
            "full",
        )
        return joined_df.select(*map(merge_column, existing_df.columns))

    _create_or_rewrite(
        table, batch_df, upsert, _get_affected_partitions(table, batch_df, keys)
    )


def _is_partition_start(table: Table, timestamp: datetime) -> bool:
    return timestamp.time() == time.min and (table.grain == "day" or timestamp.day == 1)


def _get_affected_partitions(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> set[str] | None:
    """Return the batch's partitions, or ``None`` if any partition could be affected.

    Matching rows are guaranteed to share a partition only if the time column is part of the key.
    """
    return table.partitions_of(batch_df) if table.time_column in keys else None


def _replace_where(
    table: Table, df: DataFrame, predicate: Column, partitions: set[str]
) -> None:
    df = df.filter(predicate)
    _create_or_rewrite(
        table,
        df,
        lambda existing_df: existing_df.filter(~is_true(predicate)).unionByName(df),
        partitions,
    )


def _create_or_rewrite(
    table: Table,
    initial_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    partitions: set[str] | None,
) -> None:
    table.prepare_for_writing()
    if not table.exists():
        table.replace(initial_df)
    elif partitions is None or partitions:
        table.rewrite(transform, partitions)
