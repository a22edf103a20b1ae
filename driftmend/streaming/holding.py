"""Streaming ingestion into the raw table that quarantines files affected by a column rename.

Each file is read with its own schema. A file missing a column required by staging is quarantined:
it is left in place, the missing column is recorded in the "held_files" log, and other files keep
loading. Once a deployed mapping supplies the column, the next start or batch releases the file.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftmend.operators.joins import join_by_size, checkpoint_with_size
from driftmend.operators.schema import (
    MissingColumnsError,
    merge_aliases,
    require_columns,
)
from driftmend.plans.model import STAGING_INPUTS
from driftmend.plans.staging import clean_trips, with_payment_names
from driftmend.plans.warehouse import Warehouse
from driftmend.repair.mapping import with_deployed_mappings
from driftmend.run_window import RunWindow
from driftmend.runtime import create_dataframe, run_concurrently
from driftmend.streaming.ingestion import append_idempotent
from driftmend.streaming.running import (
    FILES_PER_BATCH,
    StreamConfig,
    read_path_stream,
    with_lineage,
)

QUARANTINE_LOG = "held_files"
QUARANTINE_LOG_SCHEMA = "source_path string, released boolean, error string"


def ingest_or_quarantine(
    warehouse: Warehouse,
    inbox: str,
    stream_config: StreamConfig,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest files arriving in ``inbox`` exactly once, quarantining those with missing columns."""
    applied_aliases: dict[str, str] = {}

    def apply_latest_mappings() -> Warehouse:
        mapped_warehouse = with_deployed_mappings(warehouse)
        if mapped_warehouse.aliases != applied_aliases:
            release_quarantined_files(mapped_warehouse)
            applied_aliases.update(mapped_warehouse.aliases)
        return mapped_warehouse

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        errors = _append_valid_files(
            apply_latest_mappings(), [row.source_path for row in batch_df.collect()]
        )
        _log_quarantine_status(warehouse, errors, released=False)

    apply_latest_mappings()
    paths_df = read_path_stream(warehouse.spark, inbox, max_files_per_batch)
    return stream_config.start(paths_df.writeStream.foreachBatch(process_batch))


def get_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Return every ``source_path`` ever quarantined, with its ``released`` flag and ``error``."""
    log = warehouse.log(QUARANTINE_LOG)
    log_df = (
        log.read()
        if log.exists()
        else create_dataframe(warehouse.spark, [], QUARANTINE_LOG_SCHEMA)
    )
    return log_df.groupBy("source_path").agg(
        F.bool_or("released").alias("released"), F.max("error").alias("error")
    )


def release_quarantined_files(warehouse: Warehouse) -> None:
    """Append quarantined files that have all required columns under the warehouse's aliases."""
    pending = get_quarantined_files(warehouse).filter("NOT released").toLocalIterator()
    while paths := [row.source_path for row in islice(pending, FILES_PER_BATCH)]:
        errors = _append_valid_files(warehouse, paths)
        _log_quarantine_status(
            warehouse,
            {path: None for path in paths if path not in errors},
            released=True,
        )


def reconcile_loads(warehouse: Warehouse, window: RunWindow) -> DataFrame:
    """Count raw, previously quarantined and staged rows per load, taxi type and payment name."""
    raw_table = with_deployed_mappings(warehouse).raw
    group_keys = ["extracted_at", "taxi_type"]
    quarantined_df = checkpoint_with_size(
        get_quarantined_files(warehouse).select("source_path", F.lit(1).alias("n_held"))
    )
    raw_df = join_by_size(raw_table.read(), quarantined_df, ["source_path"], "left")
    trips_df = clean_trips(raw_table.read(window, STAGING_INPUTS), window)
    flags_df = raw_df.select(
        *group_keys, "payment_type", F.lit(1).alias("n_rows"), "n_held"
    ).unionByName(
        trips_df.select(*group_keys, "payment_type", F.lit(1).alias("n_staged")),
        allowMissingColumns=True,
    )
    return (
        with_payment_names(flags_df, warehouse.lookup.read())
        .groupBy(*group_keys, "payment_type_name")
        .agg(*[F.count(name).alias(name) for name in ("n_rows", "n_held", "n_staged")])
    )


def _append_valid_files(warehouse: Warehouse, paths: Sequence[str]) -> dict[str, str]:
    """Append files that have all required columns after aliasing; return errors for the rest."""
    spark = warehouse.spark
    paths_by_schema = defaultdict(list)
    errors = {}
    schemas = run_concurrently(
        spark, lambda path: spark.read.parquet(unquote(path)).schema, paths
    )
    for path, schema in zip(paths, schemas):
        paths_by_schema[schema].append(path)
    for schema, group_paths in paths_by_schema.items():
        df = spark.read.schema(schema).parquet(*map(unquote, group_paths))
        try:
            require_columns(merge_aliases(df, warehouse.aliases), STAGING_INPUTS)
        except MissingColumnsError as error:
            errors.update(dict.fromkeys(group_paths, str(error)))
        else:
            append_idempotent(
                warehouse,
                merge_aliases(with_lineage(df), warehouse.aliases),
                group_paths,
            )
    return errors


def _log_quarantine_status(
    warehouse: Warehouse, errors: Mapping[str, str | None], released: bool
) -> None:
    entries = [
        {"source_path": p, "released": released, "error": errors[p]} for p in errors
    ]
    if entries:
        warehouse.record(
            QUARANTINE_LOG,
            create_dataframe(warehouse.spark, entries, QUARANTINE_LOG_SCHEMA),
        )
