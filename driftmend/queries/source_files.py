"""Queries on source data before ingestion: one table per taxi type, with ``source_file``."""

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.operators.schema import to_ddl, union_all
from driftmend.plans.model import TAXI_TYPES
from driftmend.plans.warehouse import Warehouse
from driftmend.queries.dataset import read_table
from driftmend.run_window import RunWindow
from driftmend.runtime import create_dataframe
from driftmend.sources.monthly_files import (
    audit_file_months,
    list_expected_files,
    normalize_column_names,
)
from driftmend.sources.python_source import read_python_source

TASK_SCHEMA = {"taxi_type": "string", "file_month": "string", "source_file": "string"}
FILE_SPLIT_SCHEMA = {**TASK_SCHEMA, "path": "string", "row_group": "int"}
OUTPUT_TRIP_SCHEMA = {
    "taxi_type": "string",
    "file_month": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "payment_type": "bigint",
    "total_amount": "double",
}


def file_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups outside each source file's month, which a reload would miss."""
    tables = [
        normalize_column_names(read_table(spark, data_dir, f"{taxi_type}_tripdata"))
        for taxi_type in TAXI_TYPES
    ]
    return audit_file_months(union_all(tables), "source_file", "pickup_datetime")


def python_table_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trips per taxi type and month from a Python source using Arrow's Parquet reader.

    Each task is split into the row groups that may contain its rows. The splits are then read
    separately, so that a whole month does not have to pass through a single worker.
    """

    def find_row_groups(task: dict[str, Any]) -> pa.Table:
        (fragment,) = ds.dataset(task["path"], format="parquet").get_fragments()
        row_groups = fragment.subset(
            ds.field("source_file") == task["source_file"]
        ).row_groups
        return pa.Table.from_pylist(
            [{**task, "row_group": group.id} for group in row_groups]
        )

    def read_row_group(split: dict[str, Any]) -> Iterator[pa.RecordBatch]:
        prefix = "tpep" if split["taxi_type"] == "yellow" else "lpep"
        columns = {name: ds.field(name) for name in OUTPUT_TRIP_SCHEMA} | {
            "taxi_type": ds.scalar(split["taxi_type"]),
            "file_month": ds.scalar(split["file_month"]),
            "pickup_datetime": ds.field(f"{prefix}_pickup_datetime"),
            "dropoff_datetime": ds.field(f"{prefix}_dropoff_datetime"),
        }
        (fragment,) = ds.dataset(split["path"], format="parquet").get_fragments()
        return fragment.subset(row_group_ids=[split["row_group"]]).to_batches(
            columns=columns, filter=ds.field("source_file") == split["source_file"]
        )

    months = RunWindow.of("2022-01-01", "2022-08-01").months()
    tasks = [
        {
            "taxi_type": file.taxi_type,
            "file_month": f"{file.month:%Y-%m}",
            "source_file": file.name,
        }
        for file in list_expected_files(TAXI_TYPES, months)
    ]
    tasks_with_paths = create_dataframe(spark, tasks, to_ddl(TASK_SCHEMA)).join(
        _list_parquet_files(spark, data_dir), "taxi_type"
    )
    splits = read_python_source(tasks_with_paths, find_row_groups, FILE_SPLIT_SCHEMA)
    table = Warehouse.in_scratch(spark).table("ingestion.python_trips")
    table.append(read_python_source(splits, read_row_group, OUTPUT_TRIP_SCHEMA))
    return table.read()


def _list_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``path`` of every Parquet file in each taxi type's table."""
    return union_all(
        read_table(spark, data_dir, f"{taxi_type}_tripdata").select(
            F.lit(taxi_type).alias("taxi_type"),
            F.col("_metadata.file_path").alias("path"),
        )
        for taxi_type in TAXI_TYPES
    ).distinct()
