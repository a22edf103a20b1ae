"""Incrementally update the staging and report tables from incoming raw files.

Corrections can arrive months late, so the state covers every trip ever seen. It is stored in a
Parquet table of trip versions, partitioned by day: each batch appends its latest version of each
trip, and the affected days are then recomputed. The latest version takes precedence regardless of
duplicates or append order, so replays and late data need no special handling. A version that voids
a trip is retained as a tombstone to suppress older versions. Partitions with many appends are
compacted while the stream runs.

Deployed mappings are read once at startup. A file still missing a column required by staging fails
the stream with an error that names the column.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftmend.operators.dedup import keep_latest
from driftmend.plans.builds import collect_pickup_dates
from driftmend.plans.model import RAW, STAGING_INPUTS, TRIP_KEY, VERSION_ORDER
from driftmend.plans.reporting import build_daily_report
from driftmend.plans.staging import (
    to_staging_schema,
    select_eligible_versions,
    get_latest_valid_trips,
)
from driftmend.plans.warehouse import Warehouse
from driftmend.repair.mapping import with_deployed_mappings
from driftmend.run_window import RunWindow
from driftmend.runtime import configured
from driftmend.sinks.strategies import replace_days
from driftmend.sinks.table import Table, partition_of_file
from driftmend.streaming.running import (
    StreamConfig,
    read_file_stream,
    validate_batch_files,
)

STAGING_VERSIONS = "state.staging_versions"
REPORT_VERSIONS = "state.report_versions"
APPENDS_PER_COMPACTION = 8


def maintain_staging(
    warehouse: Warehouse, inbox: str, window: RunWindow, progress: StreamConfig
) -> StreamingQuery:
    """After each batch, overwrite the staging days that have new, corrected or voided trips.

    Set the warehouse grain to "day" to avoid rewriting the other days of each affected month.
    """

    def refresh(staged_df: DataFrame, days: set[date]) -> None:
        replace_days(warehouse.staging, staged_df, days)

    return _start_trip_stream(
        warehouse, inbox, window, STAGING_VERSIONS, refresh, progress
    )


def maintain_report(
    warehouse: Warehouse, inbox: str, window: RunWindow, progress: StreamConfig
) -> StreamingQuery:
    """After each batch, rebuild the report for the affected days, dropping any empty groups."""

    def refresh(staged_df: DataFrame, days: set[date]) -> None:
        replace_days(warehouse.report, build_daily_report(staged_df), days)

    return _start_trip_stream(
        warehouse, inbox, window, REPORT_VERSIONS, refresh, progress
    )


def get_versions_table(warehouse: Warehouse, name: str) -> Table:
    """Return the state table that stores a stream's trip versions."""
    return Table(warehouse.spark, warehouse.path_of(name), "pickup_datetime", "day")


def _start_trip_stream(
    warehouse: Warehouse,
    inbox: str,
    window: RunWindow,
    versions_table_name: str,
    refresh: Callable[[DataFrame, set[date]], None],
    progress: StreamConfig,
) -> StreamingQuery:
    aliases = with_deployed_mappings(warehouse).aliases

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validate_batch_files(batch_df, STAGING_INPUTS, aliases)
        versions = get_versions_table(
            replace(warehouse, spark=batch_df.sparkSession), versions_table_name
        )
        eligible_df = select_eligible_versions(batch_df, window)
        days = collect_pickup_dates(eligible_df, window)
        versions.append(_get_latest_versions(eligible_df))
        _compact(versions, days)
        refresh(
            to_staging_schema(
                get_latest_valid_trips(versions.read_days(days)),
                warehouse.lookup.read(),
            ),
            days,
        )

    schema = {name: RAW.schema[name] for name in STAGING_INPUTS}
    stream_df = read_file_stream(warehouse.spark, inbox, schema, aliases)
    n_cores = warehouse.spark.sparkContext.defaultParallelism
    # A batch spans many small daily partitions. The query retains these settings, so file listing
    # and writes use one task per core instead of one task per partition or a single task.
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores),
    }
    with configured(warehouse.spark, settings):
        return progress.start(stream_df.writeStream.foreachBatch(process_batch))


def _compact(versions: Table, days: set[date]) -> None:
    writes = versions.files_by_write(versions.partitions_for(days)).values()
    append_counts = Counter(
        day for files in writes for day in set(map(partition_of_file, files))
    )
    if partitions_to_compact := [
        day for day, n in append_counts.items() if n >= APPENDS_PER_COMPACTION
    ]:
        versions.rewrite(_get_latest_versions, partitions_to_compact)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_latest(versions, TRIP_KEY, VERSION_ORDER)
