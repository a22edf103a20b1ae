"""Full and incremental build jobs for the staging and report tables.

Incremental builds keep an existing staging table in sync with the report. If the warehouse has no
staging table, they build only the report, directly from the raw table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.functions.times import day_of
from driftmend.operators.checks import TableSpec
from driftmend.plans.model import REPORT, STAGING, STAGING_INPUTS
from driftmend.plans.reporting import build_daily_report
from driftmend.plans.staging import select_eligible_versions, build_staging
from driftmend.plans.warehouse import CheckRun, Warehouse
from driftmend.run_window import RunWindow
from driftmend.runtime import collect_bounded, create_dataframe
from driftmend.sinks.strategies import replace_days, replace_interval

BACKFILL_LOG_SCHEMA = "name string, month string"


def build_tables(
    warehouse: Warehouse, raw: DataFrame, lookup: DataFrame, window: RunWindow
) -> list[tuple[TableSpec, DataFrame]]:
    """Build staging and the report from ``raw`` for ``window``, and return both as written.

    This is a full refresh: all existing data in both tables is overwritten, including data outside
    the window.
    """
    warehouse.staging.replace(build_staging(raw, lookup, window))
    staged = warehouse.staging.read(window)
    warehouse.report.replace(build_daily_report(staged))
    return [(STAGING, staged), (REPORT, warehouse.report.read())]


def rebuild(
    warehouse: Warehouse, raw: DataFrame, lookup: DataFrame, window: RunWindow
) -> CheckRun:
    """Call :func:`build_tables`, then run and log the data quality checks for both tables."""
    return warehouse.record_checks(build_tables(warehouse, raw, lookup, window))


def rebuild_from_stored(warehouse: Warehouse, window: RunWindow) -> CheckRun:
    """Run :func:`rebuild` from the stored raw and lookup tables, without re-ingesting data."""
    raw = warehouse.raw.read(window, required=STAGING_INPUTS)
    return rebuild(warehouse, raw, warehouse.lookup.read(), window)


def undo_rename(
    warehouse: Warehouse, current: str, original: str, window: RunWindow
) -> bool:
    """Restore a raw table column's original name if needed, then rebuild.

    Returns whether the column was renamed.
    """
    renamed = warehouse.raw.rename_column(current, original)
    rebuild_from_stored(warehouse, window)
    return renamed


def refresh_window(warehouse: Warehouse, window: RunWindow) -> None:
    """Rebuild the days that overlap ``window``, leaving all other days unchanged."""
    window = window.whole_days()
    raw = warehouse.raw.read(window, required=STAGING_INPUTS)
    staged = build_staging(raw, warehouse.lookup.read(), window)
    if _has_staging_table(warehouse):
        replace_interval(warehouse.staging, staged, window)
        refresh_report_from_staging(warehouse, window)
    else:
        replace_interval(warehouse.report, build_daily_report(staged), window)


def refresh_report_from_staging(warehouse: Warehouse, window: RunWindow) -> None:
    """Recompute the report days that overlap ``window`` from the stored staging table."""
    days = window.whole_days()
    replace_interval(
        warehouse.report, build_daily_report(warehouse.staging.read(days)), days
    )


def backfill(warehouse: Warehouse, window: RunWindow, name: str) -> list[RunWindow]:
    """Backfill ``window`` month by month, and return the months that were built.

    A month is logged under ``name`` only after it is written. Rerunning with the same name skips
    completed months and retries any month that was interrupted.
    """
    completed = _get_completed_months(warehouse, window, name)
    pending = [month for month in window.by_month() if str(month) not in completed]
    for month in pending:
        refresh_window(warehouse, month)
        entry = {"name": name, "month": str(month)}
        warehouse.record(
            "backfills", create_dataframe(warehouse.spark, [entry], BACKFILL_LOG_SCHEMA)
        )
    return pending


def collect_pickup_dates(versions: DataFrame, window: RunWindow) -> set[date]:
    """Collect distinct pickup dates. Rows must lie in ``window``, which bounds the result size."""
    pickup_dates = versions.select(day_of("pickup_datetime")).distinct()
    return {
        row[0]
        for row in collect_bounded(pickup_dates, len(window.days()), "pickup dates")
    }


def process_late_load(
    warehouse: Warehouse, load: DataFrame, window: RunWindow
) -> set[date]:
    """Append ``load`` to the raw table, rebuild only the affected days, and return those days.

    All versions of a trip share its pickup time, so no other day can change. A rerun appends
    duplicate raw rows but leaves the report unchanged.
    """
    affected_days = collect_pickup_dates(select_eligible_versions(load, window), window)
    warehouse.raw.append(load)
    raw = warehouse.raw.read_days(affected_days, required=STAGING_INPUTS)
    staged = build_staging(raw, warehouse.lookup.read(), window)
    if _has_staging_table(warehouse):
        replace_days(warehouse.staging, staged, affected_days)
        staged = warehouse.staging.read_days(affected_days)
    replace_days(warehouse.report, build_daily_report(staged), affected_days)
    return affected_days


def _has_staging_table(warehouse: Warehouse) -> bool:
    warehouse.staging.prepare_for_writing()
    return warehouse.staging.exists()


def _get_completed_months(
    warehouse: Warehouse, window: RunWindow, name: str
) -> set[str]:
    log = warehouse.log("backfills")
    if not log.exists():
        return set()
    months = [str(month) for month in window.by_month()]
    entries = log.read().filter((F.col("name") == name) & F.col("month").isin(months))
    completed = collect_bounded(
        entries.select("month").distinct(), len(months), "months"
    )
    return {entry.month for entry in completed}
