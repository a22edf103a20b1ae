"""Write-audit-publish: validate cleaned trips before publishing them to the staging table."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from driftmend.functions.times import month_of
from driftmend.plans.model import STAGING
from driftmend.plans.reporting import build_month_spine
from driftmend.plans.staging import build_staging
from driftmend.plans.warehouse import APPROVE, REJECT, Decision, Warehouse
from driftmend.run_window import RunWindow
from driftmend.runtime import checkpoint, create_dataframe

VERDICT_SCHEMA = "run_month date, staged_rows bigint, violations bigint, decision string, audit_id string"


def publish_validated_months(
    warehouse: Warehouse, raw: DataFrame, lookup: DataFrame, window: RunWindow
) -> DataFrame:
    """Stage every month that overlaps ``window`` and overwrite those that pass validation.

    A month passes if it has no check violations and has some revenue, so an empty month cannot
    overwrite stored trips. Rejected months are left unchanged. Every decision is written to the
    audit log and returned with the month's resulting ``published_rows``.

    All versions of a trip share a pickup month, so one staging pass covers all months.
    """
    window = window.whole_months()
    run_month = month_of("pickup_datetime").alias("run_month")
    staged = checkpoint(build_staging(raw, lookup, window))
    verdicts = _validate_months(staged, window)
    audit_ids = warehouse.record_decisions(
        [_verdict_to_decision(verdict) for verdict in verdicts]
    )

    approved_months = [
        verdict.run_month for verdict in verdicts if verdict.decision == APPROVE
    ]
    target = warehouse.staging
    if approved_months:
        days = [
            day for month in approved_months for day in RunWindow.month(month).days()
        ]
        target.replace(
            staged.filter(run_month.isin(approved_months)), target.partitions_for(days)
        )

    records = [
        {**row.asDict(), "audit_id": id_} for row, id_ in zip(verdicts, audit_ids)
    ]
    published = target.read(window) if target.exists() else staged.limit(0)
    published_counts = published.groupBy(run_month).agg(
        F.count("*").alias("published_rows")
    )
    return (
        create_dataframe(warehouse.spark, records, VERDICT_SCHEMA)
        .join(published_counts, "run_month", "left")
        .fillna(0, ["published_rows"])
        .select(
            "run_month",
            "staged_rows",
            "violations",
            "decision",
            "published_rows",
            "audit_id",
        )
    )


def _validate_months(staged: DataFrame, window: RunWindow) -> list[Row]:
    monthly_counts = staged.groupBy(month_of("pickup_datetime").alias("run_month")).agg(
        F.count("*").alias("staged_rows"),
        sum(F.count_if(~check.holds()) for check in STAGING.checks).alias("violations"),
        F.count_if(F.col("total_amount") > 0).alias("paid_trips"),
    )
    is_valid = (F.col("violations") == 0) & (F.col("paid_trips") > 0)
    return (
        build_month_spine(staged.sparkSession, window)
        .join(monthly_counts, "run_month", "left")
        .fillna(0)
        .withColumn("decision", F.when(is_valid, APPROVE).otherwise(REJECT))
        .collect()
    )


def _verdict_to_decision(verdict: Row) -> Decision:
    evidence = [
        f"{name}={verdict[name]}"
        for name in ("staged_rows", "violations", "paid_trips")
    ]
    return Decision(
        f"{STAGING.name} {verdict.run_month:%Y-%m}", verdict.decision, evidence
    )
