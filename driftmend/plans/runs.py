"""End-to-end pipeline runs, from source file ingestion to reporting."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.plans.builds import build_tables
from driftmend.plans.ingestion import check_raw, ingest_files, load_lookup
from driftmend.plans.model import LOOKUP, STAGING_INPUTS, TAXI_TYPES
from driftmend.plans.reporting import get_top_revenue_day
from driftmend.plans.warehouse import Warehouse
from driftmend.run_window import RunWindow, utc_now
from driftmend.runtime import create_dataframe
from driftmend.sources.monthly_files import NoFilesError

RUN_LOG_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, loaded_rows bigint, staged_rows bigint, "
    "pickup_date date, gross_revenue double, checks_passed boolean"
)


@dataclass(frozen=True)
class SourcePaths:
    """Locations of the monthly source files and the lookup CSV."""

    trips_folder: str
    lookup_csv: str
    taxi_types: Sequence[str] = TAXI_TYPES


@dataclass(frozen=True)
class RunSummary:
    """Row counts, top revenue day and overall check status for a pipeline run."""

    window_start: datetime
    window_end: datetime
    loaded_rows: int = 0
    staged_rows: int | None = None
    pickup_date: date | None = None
    gross_revenue: float | None = None
    checks_passed: bool | None = None


def run_pipeline(
    warehouse: Warehouse,
    source: SourcePaths,
    window: RunWindow,
    extracted_at: datetime | None = None,
) -> RunSummary:
    """Load the lookup and the window's files, then rebuild staging and the report.

    All four tables are checked; failures are logged but do not block writes. A rerun duplicates
    the raw rows and leaves the report unchanged.
    """
    load_lookup(warehouse, source.lookup_csv)
    return _load_and_build(warehouse, source, window, extracted_at)


def run_monthly(
    warehouse: Warehouse, source: SourcePaths, window: RunWindow
) -> DataFrame:
    """Run the pipeline for each month of ``window`` in order, returning one summary row per month.

    The raw table accumulates across runs, while staging and the report retain only the last month
    that had files. A month without files skips the build and does not block later months.
    """
    load_lookup(warehouse, source.lookup_csv)
    summaries = []
    extracted_at = datetime.min
    for month in window.by_month():
        extracted_at = max(utc_now(), extracted_at + timedelta.resolution)
        try:
            summaries.append(_load_and_build(warehouse, source, month, extracted_at))
        except NoFilesError:
            summaries.append(
                _log_run_summary(warehouse, RunSummary(month.start, month.end))
            )
    return create_dataframe(warehouse.spark, map(vars, summaries), RUN_LOG_SCHEMA)


def run_if_empty(warehouse: Warehouse, source: SourcePaths, window: RunWindow) -> bool:
    """Call :func:`run_pipeline` if the raw table is missing or empty; return whether it ran."""
    if not warehouse.raw.is_empty():
        return False
    run_pipeline(warehouse, source, window)
    return True


def _load_and_build(
    warehouse: Warehouse,
    source: SourcePaths,
    window: RunWindow,
    extracted_at: datetime | None,
) -> RunSummary:
    load_report = ingest_files(
        warehouse, source.trips_folder, window, source.taxi_types, extracted_at
    )
    lookup = warehouse.lookup.read()
    built_tables = build_tables(
        warehouse, warehouse.raw.read(window, STAGING_INPUTS), lookup, window
    )
    check_run = warehouse.record_checks(
        [(LOOKUP, lookup), *built_tables], known=check_raw(warehouse)
    )
    # The report has only a few rows per day, so coalesce to one partition to avoid a shuffle.
    report = warehouse.report.read().coalesce(1)
    pickup_date, gross_revenue = get_top_revenue_day(report).first() or (None, None)
    summary = RunSummary(
        window.start,
        window.end,
        loaded_rows=sum(file.n_rows for file in load_report.collect()),
        staged_rows=report.agg(F.sum("trip_count")).first()[0] or 0,
        pickup_date=pickup_date,
        gross_revenue=gross_revenue,
        checks_passed=check_run.passed,
    )
    return _log_run_summary(warehouse, summary)


def _log_run_summary(warehouse: Warehouse, summary: RunSummary) -> RunSummary:
    warehouse.record(
        "runs", create_dataframe(warehouse.spark, [vars(summary)], RUN_LOG_SCHEMA)
    )
    return summary
