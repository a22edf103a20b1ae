"""Exactly-once streaming ingestion of the publisher's monthly files."""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftmend.filesystem import Folder
from driftmend.operators.joins import join_null_safe
from driftmend.operators.schema import Schema, to_ddl, find_missing_columns, union_all
from driftmend.plans.ingestion import with_load_timestamp, normalize_load_schema
from driftmend.plans.model import MONEY_COLUMNS, STAGING_INPUTS
from driftmend.plans.warehouse import Warehouse
from driftmend.repair.mapping import with_deployed_mappings
from driftmend.run_window import utc_now
from driftmend.runtime import create_dataframe
from driftmend.sources.monthly_files import (
    extract_file_name,
    normalize_column_names,
    our_name,
)
from driftmend.streaming.running import (
    LINEAGE_COLUMNS,
    StreamConfig,
    read_file_stream,
    validate_batch_files,
)

STARTED_FILES = "state.begun_files"

# Source file schemas, declared explicitly because the stream cannot infer them from the files.
_COMMON_COLUMN_TYPES = {
    "VendorID": "bigint",
    "trip_distance": "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    **{name: "double" for name in MONEY_COLUMNS if name != "airport_fee"},
}
FILE_SCHEMAS = {
    "yellow": {
        **_COMMON_COLUMN_TYPES,
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "double",
        "airport_fee": "double",
    },
    "green": {
        **_COMMON_COLUMN_TYPES,
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "bigint",
        "ehail_fee": "double",
        "trip_type": "int",
    },
}


def ingest_files(
    warehouse: Warehouse,
    source_folder: str,
    stream_config: StreamConfig,
    schemas: Mapping[str, Schema] = FILE_SCHEMAS,
    extracted_at: datetime | None = None,
) -> StreamingQuery:
    """Stream files of all taxi types into the raw table, with one load timestamp per query start.

    Rows include ``source_file`` and the lineage columns. Deployed mappings are read once at
    startup. A file still missing a column required by staging fails the stream with an error that
    names the column.
    """
    warehouse = with_deployed_mappings(warehouse)
    required_columns = [
        name for name in STAGING_INPUTS if name not in ("taxi_type", "extracted_at")
    ]

    def read_taxi_stream(taxi_type: str) -> DataFrame:
        source_names = {our_name(name): name for name in schemas[taxi_type]}
        aliases = {
            alias: source_names.get(name) for alias, name in warehouse.aliases.items()
        }
        pattern = f"{source_folder}/{taxi_type}_tripdata_*.parquet"
        df = read_file_stream(warehouse.spark, pattern, schemas[taxi_type], aliases)
        tags = {
            "taxi_type": F.lit(taxi_type),
            "source_file": extract_file_name(F.col("source_path")),
        }
        return normalize_column_names(df.withColumns(tags))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_idempotent(
            warehouse,
            batch_df,
            validate_batch_files(batch_df, required_columns, warehouse.aliases),
        )

    stream_df = normalize_load_schema(
        with_load_timestamp(
            union_all(map(read_taxi_stream, schemas)), extracted_at or utc_now()
        )
    )
    if not warehouse.raw.exists():
        warehouse.raw.append(
            create_dataframe(warehouse.spark, [], to_ddl(dict(stream_df.dtypes)))
        )
    return stream_config.start(stream_df.writeStream.foreachBatch(process_batch))


def append_idempotent(
    warehouse: Warehouse, df: DataFrame, paths: Sequence[str]
) -> None:
    """Append ``df``, read from ``paths``, to the raw table, skipping rows already written.

    A marker is created for each file before its rows are written. An existing marker indicates a
    retry; only then is the stored lineage read, to exclude rows written by an earlier attempt.
    """
    marker_folder = Folder(warehouse.spark, warehouse.path_of(STARTED_FILES))
    markers = {path: hashlib.sha256(path.encode()).hexdigest() for path in paths}
    if retried_paths := [path for path in paths if marker_folder.has(markers[path])]:
        for version_df in warehouse.raw.read_versions():
            if not find_missing_columns(version_df, LINEAGE_COLUMNS):
                existing_df = version_df.filter(
                    F.col("source_path").isin(retried_paths)
                ).select(*LINEAGE_COLUMNS)
                df = join_null_safe(df, existing_df, LINEAGE_COLUMNS, "anti")
    for marker in markers.values():
        marker_folder.mark(marker)
    warehouse.raw.append(df)
