"""Queries that build, publish and export the clean trips and the daily report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.operators.checks import count_rows
from driftmend.operators.schema import union_all
from driftmend.plans.builds import rebuild, rebuild_from_stored
from driftmend.plans.model import LOOKUP, RAW, REPORT, STAGING
from driftmend.plans.reporting import (
    get_top_payment_types,
    build_daily_report,
    build_report_from_raw,
    get_top_revenue_day,
)
from driftmend.plans.snapshots import capture_snapshot
from driftmend.plans.staging import build_staging
from driftmend.plans.views import DAILY_REVENUE_VIEW, publish_daily_revenue
from driftmend.plans.warehouse import Warehouse
from driftmend.queries.dataset import (
    YEAR_2022,
    read_table,
    read_tables,
    create_seeded_warehouse,
)
from driftmend.runtime import new_scratch_path
from driftmend.sinks.exports import write_json_lines
from driftmend.sources.sql import run_query
from driftmend.sources.text_files import read_json, read_numbered_csv

PAYMENTS_BY_ZONE_STATEMENT = """
SELECT trips.pu_location_id,
       coalesce(lookup.payment_type_name, 'unknown') AS payment_type_name,
       count(*) AS n_rows,
       max(trips.total_amount) AS max_total,
       max(trips.pickup_datetime) AS last_pickup
FROM ingestion.trips AS trips
LEFT JOIN ingestion.payment_lookup AS lookup ON trips.payment_type = lookup.payment_type_id
WHERE trips.pickup_datetime >= :start AND trips.pickup_datetime < :end
  AND trips.partition_month >= trunc(:start, 'month') AND trips.partition_month < :end
GROUP BY ALL
"""


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the 2022 staging table, keeping each trip's latest version if valid."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    warehouse = Warehouse.in_scratch(spark)
    warehouse.staging.replace(build_staging(raw, lookup, YEAR_2022))
    staged = warehouse.staging.read()
    warehouse.record_checks([(STAGING, staged)])
    return staged


def trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the 2022 staging and daily report tables, and return the report."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    warehouse = Warehouse.in_scratch(spark)
    rebuild(warehouse, raw, lookup, YEAR_2022)
    return warehouse.report.read()


def highest_grossing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue day of 2022, computed from raw rows in a single query plan."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    return get_top_revenue_day(build_report_from_raw(raw, lookup, YEAR_2022))


def top_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payment type names by clean trip count in 2022."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    return get_top_payment_types(build_report_from_raw(raw, lookup, YEAR_2022))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw, lookup, staging and report tables after a run for 2022."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    staged = build_staging(raw, lookup, YEAR_2022)
    tables = zip(
        (RAW, LOOKUP, STAGING, REPORT),
        (raw, lookup, staged, build_daily_report(staged)),
    )
    return count_rows({table_spec.name: df for table_spec, df in tables})


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored raw rows for 2022 by pickup zone and payment type name using SQL."""
    create_seeded_warehouse(
        *read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    ).publish_names()
    bounds = {"start": YEAR_2022.start.date(), "end": YEAR_2022.end.date()}
    return run_query(spark, PAYMENTS_BY_ZONE_STATEMENT, bounds)


def describe_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's DESCRIBE output before and after schema drift in the raw table."""
    warehouse = create_seeded_warehouse(
        *read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    )
    rebuild_from_stored(warehouse, YEAR_2022)
    warehouse.publish_names()

    def describe_tables(phase: str) -> DataFrame:
        return union_all(
            run_query(spark, f"DESCRIBE {table.name};").select(
                F.lit(phase).alias("phase"), F.lit(table.name).alias("table_name"), "*"
            )
            for table in (RAW, LOOKUP, STAGING, REPORT)
        )

    baseline = describe_tables("baseline")
    warehouse.raw.replace(read_table(spark, data_dir, "drifted_trips"))
    return baseline.union(describe_tables("drifted"))


def daily_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily revenue view, then append the new loads, and read the view."""
    raw, incoming = read_tables(spark, data_dir, "raw_trips", "incoming_trips")
    warehouse = create_seeded_warehouse(raw)
    publish_daily_revenue(warehouse, YEAR_2022)
    warehouse.raw.append(incoming)
    return spark.table(DAILY_REVENUE_VIEW)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean trips for 2022 as JSON Lines, and read the export back."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    path = new_scratch_path(spark, "trips-json")
    write_json_lines(build_staging(raw, lookup, YEAR_2022), path)
    return read_json(spark, path, STAGING.schema)


def capture_golden_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the 2022 report as a sorted CSV baseline for later builds, and read it back."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    path = new_scratch_path(spark, "snapshot")
    capture_snapshot(build_report_from_raw(raw, lookup, YEAR_2022), path)
    return read_numbered_csv(spark, path, REPORT.schema)
