"""Incremental table updates: appends, upserts, partial rebuilds and backfills."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from driftmend.functions.times import is_on_days
from driftmend.operators.dedup import keep_latest
from driftmend.plans.builds import (
    process_late_load,
    backfill,
    rebuild,
    refresh_window,
    undo_rename,
)
from driftmend.plans.ingestion import with_load_timestamp
from driftmend.plans.model import TRIP_KEY, VERSION_ORDER
from driftmend.plans.publishing import publish_validated_months
from driftmend.plans.staging import build_staging
from driftmend.plans.warehouse import Warehouse
from driftmend.queries.dataset import (
    JANUARY_TO_AUGUST,
    KEY_COLUMNS,
    COLUMN_RENAMES,
    YEAR_2022,
    read_all_loads,
    read_table,
    read_tables,
    create_seeded_warehouse,
)
from driftmend.run_window import RunWindow
from driftmend.sinks.strategies import delete_insert, merge, replace_interval

RERUN_LOAD_TIME = datetime(2022, 8, 15, 6)


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new loads to the raw table, then rerun the append, duplicating their rows."""
    raw, incoming = read_tables(spark, data_dir, "raw_trips", "incoming_trips")
    table = create_seeded_warehouse(raw).raw
    table.append(incoming)
    table.append(with_load_timestamp(incoming, RERUN_LOAD_TIME))
    return table.read()


def append_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a load with renamed, retyped and new columns, and read all loads with one schema."""
    aliases = {alias: name for name, alias in COLUMN_RENAMES.items()}
    table = Warehouse.in_scratch(spark, aliases).raw
    for load in read_tables(spark, data_dir, "raw_trips", "drifted_trips"):
        table.append(load)
    amount_columns = ["tip_amount", "total_amount", "airport_fee", "booking_fee"]
    return table.read().select(
        *KEY_COLUMNS, "payment_type", *amount_columns, "extracted_at"
    )


def replace_time_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging for mid-May through July with the new loads, leaving other rows unchanged."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    staging = Warehouse.in_scratch(spark).staging
    staging.replace(build_staging(raw, lookup, YEAR_2022))
    window = RunWindow.of("2022-05-15", "2022-08-01")
    replace_interval(
        staging, build_staging(read_all_loads(spark, data_dir), lookup, window), window
    )
    return staging.read()


def merge_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new loads' trips into a stored table with one row per trip."""
    value_columns = [
        "payment_type",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "extracted_at",
    ]
    existing, batch = [
        keep_latest(df.select(*KEY_COLUMNS, *value_columns), TRIP_KEY, VERSION_ORDER)
        for df in read_tables(spark, data_dir, "raw_trips", "incoming_trips")
    ]
    table = Warehouse.in_scratch(spark).trip_table("staging.latest_trips")
    table.replace(existing)
    merge(table, batch, TRIP_KEY)
    return table.read()


def delete_insert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all stored rows that match an incoming trip key, then insert the incoming rows."""
    raw, incoming = read_tables(spark, data_dir, "raw_trips", "incoming_trips")
    table = Warehouse.in_scratch(spark).trip_table("ingestion.current_trips")
    table.replace(raw)
    delete_insert(table, incoming, TRIP_KEY)
    return table.read()


def full_refresh_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite tables built from the new loads with a seven-year full refresh from raw data."""
    raw, incoming = read_tables(spark, data_dir, "raw_trips", "incoming_trips")
    lookup = read_table(spark, data_dir, "payment_lookup")
    warehouse = Warehouse.in_scratch(spark)
    rebuild(warehouse, incoming, lookup, YEAR_2022)
    rebuild(warehouse, raw, lookup, RunWindow.of("2019-01-01", "2025-11-30"))
    return warehouse.report.read()


def resume_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a January-to-July backfill interrupted after writing March but before logging it."""
    lookup = read_table(spark, data_dir, "payment_lookup")
    warehouse = create_seeded_warehouse(read_all_loads(spark, data_dir), lookup)
    backfill(warehouse, RunWindow.of("2022-01-01", "2022-03-01"), "first_build")
    refresh_window(warehouse, RunWindow.month(date(2022, 3, 1)))
    backfill(warehouse, RunWindow.of("2022-01-01", "2022-08-01"), "first_build")
    return warehouse.report.read()


def late_arrival_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the report with late and corrected trips; ``refreshed`` flags the rebuilt days."""
    warehouse = create_seeded_warehouse(
        *read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    )
    refresh_window(warehouse, YEAR_2022)
    refreshed_days = process_late_load(
        warehouse, read_table(spark, data_dir, "incoming_trips"), YEAR_2022
    )
    return warehouse.report.read().withColumn(
        "refreshed", is_on_days("pickup_date", refreshed_days)
    )


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the January-to-August months that pass validation; return one decision per month."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    return publish_validated_months(
        Warehouse.in_scratch(spark), raw, lookup, JANUARY_TO_AUGUST
    )


def reset_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revert the raw table's payment column rename and rebuild, twice to exercise idempotency."""
    warehouse = create_seeded_warehouse(
        *read_tables(spark, data_dir, "drifted_trips", "payment_lookup")
    )
    for _ in range(2):
        undo_rename(
            warehouse, COLUMN_RENAMES["payment_type"], "payment_type", YEAR_2022
        )
    return warehouse.report.read()
