"""Queries on duplicate, revised and rejected trips."""

from pyspark.sql import DataFrame, SparkSession

from driftmend.operators.dedup import keep_latest, find_revisions
from driftmend.plans.audits import (
    summarize_loads_by_month,
    quarantine_dropped_rows,
    find_trip_id_collisions,
    undecided_trips,
    summarize_unknown_payments,
)
from driftmend.plans.model import RAW, TRIP_KEY, VERSION_ORDER, VERSION_VALUES
from driftmend.plans.staging import clean_trips
from driftmend.plans.warehouse import Warehouse
from driftmend.queries.dataset import (
    KEY_COLUMNS,
    YEAR_2022,
    read_all_loads,
    read_table,
    read_tables,
)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full raw row per trip, with the trip's row count before deduplication."""
    raw = read_table(spark, data_dir, "raw_trips")
    return keep_latest(raw, TRIP_KEY, VERSION_ORDER, count_as="n_copies")


def dedup_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per primary key. The key includes the fare, so each fare is kept."""
    value_columns = [
        "taxi_type",
        "passenger_count",
        "trip_distance",
        "payment_type",
        "total_amount",
    ]
    raw = read_table(spark, data_dir, "raw_trips").select(
        *RAW.primary_key, *value_columns, "extracted_at"
    )
    return keep_latest(
        raw, RAW.primary_key, [*VERSION_ORDER, "passenger_count", "taxi_type"]
    )


def dedup_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 2022 trips with conflicting rows in their latest load.

    Flags trips where the tie-break determines whether the trip passes validation.
    """
    return _move_key_columns_first(
        undecided_trips(read_table(spark, data_dir, "raw_trips"), YEAR_2022)
    )


def trip_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each load made to previously loaded trips."""
    revisions = find_revisions(
        read_all_loads(spark, data_dir), TRIP_KEY, "extracted_at", VERSION_VALUES
    )
    return _move_key_columns_first(revisions)


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip IDs shared by multiple clean trips in 2022."""
    return find_trip_id_collisions(
        clean_trips(read_table(spark, data_dir, "raw_trips"), YEAR_2022)
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped when staging 2022, and count all rows by staging outcome."""
    table = Warehouse.in_scratch(spark).table("staging.quarantine")
    return quarantine_dropped_rows(
        table, read_table(spark, data_dir, "raw_trips"), YEAR_2022
    )


def late_rows_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each load by pickup month to show which windows need rebuilding."""
    return summarize_loads_by_month(read_all_loads(spark, data_dir))


def unknown_payment_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the 2022 report's "unknown" payments by payment code and cause."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    return summarize_unknown_payments(clean_trips(raw, YEAR_2022), lookup)


def _move_key_columns_first(df: DataFrame) -> DataFrame:
    return df.select(*dict.fromkeys([*KEY_COLUMNS, *df.columns]))
