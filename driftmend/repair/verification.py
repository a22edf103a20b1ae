"""Verify a repair by rebuilding, running the checks and rerunning the top revenue day query."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from driftmend.operators.schema import MissingColumnsError
from driftmend.plans.builds import rebuild
from driftmend.plans.model import REPORT, STAGING
from driftmend.plans.reporting import get_top_revenue_day
from driftmend.plans.warehouse import CheckRun, Warehouse
from driftmend.run_window import RunWindow
from driftmend.runtime import create_dataframe

GREEN, RED = "green", "red"
VERIFICATION_SCHEMA = (
    "variant string, run_status string, answer_status string, healed boolean, pickup_date date, "
    "gross_revenue double, error string"
)


@dataclass(frozen=True)
class Verification:
    """Whether a rebuild passed its checks, and whether it produced a valid top revenue day."""

    variant: str
    run_status: str = RED
    answer_status: str = RED
    healed: bool = False
    pickup_date: date | None = None
    gross_revenue: float | None = None
    error: str | None = None


def verify_rebuild(
    warehouse: Warehouse,
    variant: str,
    raw_df: DataFrame,
    lookup_df: DataFrame,
    window: RunWindow,
) -> Verification:
    """Rebuild ``warehouse`` from ``raw_df``, validate the result and log it under ``variant``.

    A missing column does not raise; it returns a red result whose error names the column.
    """
    try:
        checks = rebuild(warehouse, raw_df, lookup_df, window)
    except MissingColumnsError as error:
        return _log_verification(warehouse, Verification(variant, error=str(error)))
    return _log_verification(
        warehouse, _build_verification(variant, checks, warehouse.report.read())
    )


def verify_unpublished(
    warehouse: Warehouse, variant: str, staged_df: DataFrame, report_df: DataFrame
) -> Verification:
    """Validate tables before they are persisted, writing only log entries to ``warehouse``."""
    checks = warehouse.record_checks([(STAGING, staged_df), (REPORT, report_df)])
    return _log_verification(warehouse, _build_verification(variant, checks, report_df))


def _build_verification(
    variant: str, checks: CheckRun, report_df: DataFrame
) -> Verification:
    pickup_date, gross_revenue = get_top_revenue_day(report_df).first() or (None, None)
    has_revenue = gross_revenue is not None and gross_revenue > 0
    return Verification(
        variant,
        run_status=GREEN if checks.passed else RED,
        answer_status=GREEN if has_revenue else RED,
        healed=checks.passed and has_revenue,
        pickup_date=pickup_date,
        gross_revenue=gross_revenue,
    )


def _log_verification(warehouse: Warehouse, result: Verification) -> Verification:
    warehouse.record(
        "verifications",
        create_dataframe(warehouse.spark, [vars(result)], VERIFICATION_SCHEMA),
    )
    return result
