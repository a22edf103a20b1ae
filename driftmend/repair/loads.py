"""End-to-end schema drift repair for a load: diagnose, evaluate candidates, verify and publish."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.drift.schema import (
    score_rename_candidates,
    compare_schemas,
    find_uncastable_columns,
)
from driftmend.drift.values import detect_label_shift
from driftmend.functions.columns import named
from driftmend.operators.joins import join_by_size, checkpoint_with_size
from driftmend.operators.schema import (
    to_ddl,
    find_missing_columns,
    get_column_types,
    union_all,
)
from driftmend.plans.builds import collect_pickup_dates
from driftmend.plans.model import (
    LOAD_SCHEMA,
    LOOKUP,
    RAW,
    STAGING_INPUTS,
    TRIP_KEY,
    UNKNOWN_PAYMENT,
    VERSION_ORDER,
)
from driftmend.plans.reporting import build_daily_report
from driftmend.plans.staging import (
    to_staging_schema,
    select_eligible_versions,
    is_eligible,
    build_staging,
    get_latest_valid_trips,
    with_trip_id,
)
from driftmend.plans.warehouse import APPROVE, REJECT, Decision, Warehouse
from driftmend.repair.mapping import deploy_mapping, with_deployed_mappings
from driftmend.repair.trials import RepairCase, TrialResult, run_trials
from driftmend.repair.verification import verify_unpublished
from driftmend.run_window import RunWindow
from driftmend.runtime import checkpoint, create_dataframe
from driftmend.sinks.strategies import replace_days, replace_interval, replace_keys

HEALED = "healed"
NEEDS_HUMAN = "needs_human"
NOOP = "noop"

OUTCOME_SCHEMA = (
    "load_name string, final_status string, old_column string, new_column string, "
    "staged_rows bigint, pickup_date date, gross_revenue double, reason string"
)
VERDICT_SCHEMA = (
    "load_name string, old_column string, new_column string, passed boolean, staged_rows bigint, "
    "null_dropoffs bigint, paid_trips bigint, known_trips bigint, changed_trips bigint"
)
# The part of the trip key retained in staging. Not unique: a few distinct trips may share it.
STAGING_UPSERT_KEY = ("pickup_datetime", "trip_id", "passenger_count")

Publisher = Callable[[Warehouse, RepairCase, DataFrame, DataFrame], None]
"""Callback that publishes a verified repair, given the patched load and its staged trips."""


@dataclass(frozen=True)
class RepairPolicy:
    """Limits on automatic repair before escalating to manual review.

    At most ``max_candidates`` are evaluated, chosen by value overlap with the missing column. The
    rest are logged without a verdict; ``None`` evaluates all. If ``max_name_shift`` is set, a load
    needs manual review when the relative change in any payment name's share reaches that threshold.
    """

    max_candidates: int | None = 5
    max_name_shift: float | None = None


@dataclass(frozen=True)
class RepairOutcome:
    """Final status and reason for a repair. The row count and top revenue day cover only this load."""

    load_name: str
    final_status: str
    reason: str
    old_column: str | None = None
    new_column: str | None = None
    staged_rows: int | None = None
    pickup_date: date | None = None
    gross_revenue: float | None = None


def repair_load(
    target: Warehouse,
    load_name: str,
    case: RepairCase,
    policy: RepairPolicy = RepairPolicy(),
) -> RepairOutcome:
    """Find the new name of a load's missing column and publish the load's trips if verified.

    Candidates are the load's new columns with the same type as the missing one. The load is "healed"
    only if exactly one reproduces the known trips and its staged trips pass verification. The load's
    trips are then upserted into ``target``, leaving other trips unchanged, the report is refreshed
    for the affected dates, and the mapping is deployed. A load with no missing columns is a "noop"
    and anything else is "needs_human"; in both cases only log entries are written to ``target``.
    """
    case = replace(case, window=case.window.whole_days())
    return _log_outcome(
        target, _run_repair(target, load_name, case, policy, _upsert_affected_trips)
    )


def repair_stored_loads(
    warehouse: Warehouse, window: RunWindow, max_name_shift: float | None = None
) -> RepairOutcome:
    """Repair stored loads with a missing column and rebuild ``window`` from all loads.

    Every candidate is evaluated. The remaining loads serve as the baseline; their own data quality
    failures are logged but do not block the repair. If the column was renamed across the whole
    table and no such loads remain, the staging table from before the rename is used instead. A type
    change that a build cannot cast back to the declared type requires manual review.
    """
    warehouse, window = with_deployed_mappings(warehouse), window.whole_days()
    loads = [df for df in warehouse.raw.read_versions(window) if not df.isEmpty()]
    drifted_loads = [df for df in loads if find_missing_columns(df, STAGING_INPUTS)]
    baseline_loads = [
        df for df in loads if not find_missing_columns(df, STAGING_INPUTS)
    ]
    if uncastable_columns := sorted(
        {name for df in loads for name in _find_uncastable_columns(df, window)}
    ):
        reason = f"some values cannot be cast back to the declared type: {', '.join(uncastable_columns)}"
        return _log_outcome(
            warehouse,
            RepairOutcome(
                RAW.name, NEEDS_HUMAN, reason, old_column=uncastable_columns[0]
            ),
        )

    baseline = union_all(
        [create_dataframe(warehouse.spark, [], to_ddl(LOAD_SCHEMA)), *baseline_loads]
    )
    case = RepairCase(
        _union_common_columns(drifted_loads) if drifted_loads else baseline,
        baseline,
        warehouse.lookup.read(),
        window,
        (
            warehouse.staging.read(window)
            if not baseline_loads and warehouse.staging.exists()
            else None
        ),
    )
    policy = RepairPolicy(max_candidates=None, max_name_shift=max_name_shift)
    return _log_outcome(
        warehouse, _run_repair(warehouse, RAW.name, case, policy, _overwrite_window)
    )


class _UnverifiedRepairError(Exception):
    """Raised when a repair cannot be verified automatically and requires manual review."""


def _run_repair(
    target: Warehouse,
    load_name: str,
    case: RepairCase,
    policy: RepairPolicy,
    publish: Publisher,
) -> RepairOutcome:
    schema_diff = compare_schemas(case.baseline, case.load)
    target.record(
        "diagnoses", schema_diff.select(F.lit(load_name).alias("load_name"), "*")
    )
    if not (missing_columns := find_missing_columns(case.load, STAGING_INPUTS)):
        return RepairOutcome(
            load_name, NOOP, "the load has every column that staging reads"
        )
    try:
        if len(missing_columns) > 1:
            raise _UnverifiedRepairError(
                f"the load lacks several columns: {', '.join(missing_columns)}"
            )
        return _recover_missing_column(
            target, load_name, case, missing_columns[0], policy, publish
        )
    except _UnverifiedRepairError as error:
        return RepairOutcome(
            load_name, NEEDS_HUMAN, str(error), old_column=missing_columns[0]
        )


def _log_outcome(target: Warehouse, outcome: RepairOutcome) -> RepairOutcome:
    decision = {HEALED: APPROVE, NEEDS_HUMAN: REJECT, NOOP: "NOOP"}[
        outcome.final_status
    ]
    evidence = [outcome.final_status, outcome.reason]
    target.record_decisions([Decision(outcome.load_name, decision, evidence)])
    return outcome


def _recover_missing_column(
    target: Warehouse,
    load_name: str,
    case: RepairCase,
    column: str,
    policy: RepairPolicy,
    publish: Publisher,
) -> RepairOutcome:
    if not (candidates := _find_candidate_columns(case, column)):
        raise _UnverifiedRepairError("0 candidates")
    trials = run_trials(
        case,
        column,
        _select_most_similar_columns(case, column, candidates, policy.max_candidates),
    )
    _record_verdicts(target, load_name, column, candidates, trials.results)
    passing_candidates = [
        source for source, trial in trials.results.items() if trial.passed
    ]
    if len(passing_candidates) != 1:
        n_tried = len(trials.results)
        raise _UnverifiedRepairError(
            f"{len(candidates)} candidates, {n_tried} tried, {len(passing_candidates)} passed"
        )
    (source,) = passing_candidates

    patched = case.load.withColumnRenamed(source, column)
    if policy.max_name_shift is not None:
        _require_stable_payment_shares(case, patched, policy.max_name_shift)
    staged = to_staging_schema(trials.clean_trips(source), case.lookup)
    verification = verify_unpublished(
        target, load_name, staged, build_daily_report(staged)
    )
    if not verification.healed:
        raise _UnverifiedRepairError(
            f"the trial is {verification.run_status}, its answer {verification.answer_status}"
        )
    publish(target, case, patched, staged)
    # Deploy the mapping last: once it exists, a rerun would find nothing left to repair.
    deploy_mapping(target, column, source)
    return RepairOutcome(
        load_name,
        HEALED,
        f"{source} reproduces {column} on {trials.results[source].known_trips} known trips",
        old_column=column,
        new_column=source,
        staged_rows=trials.results[source].staged_rows,
        pickup_date=verification.pickup_date,
        gross_revenue=verification.gross_revenue,
    )


def _upsert_affected_trips(
    target: Warehouse, case: RepairCase, patched: DataFrame, staged: DataFrame
) -> None:
    """Rebuild the staging rows for the load's upsert keys from both load and baseline versions.

    Including the baseline ensures that a newer existing version takes precedence, and that a
    different trip with the same upsert key is preserved.
    """
    target.staging.prepare_for_writing()
    if not (target.staging.exists() or target.report.exists()):
        target.staging.replace(staged)
        target.report.replace(build_daily_report(staged))
        return

    load_versions = select_eligible_versions(patched, case.window)
    baseline_versions = select_eligible_versions(case.known_rows(patched), case.window)
    affected_dates = collect_pickup_dates(load_versions, case.window)
    if target.staging.exists():
        upsert_keys = checkpoint_with_size(
            with_trip_id(load_versions).select(*STAGING_UPSERT_KEY).distinct()
        )
        matched_versions = join_by_size(
            with_trip_id(baseline_versions), upsert_keys, STAGING_UPSERT_KEY, "semi"
        ).drop("trip_id")
        restaged = to_staging_schema(
            get_latest_valid_trips(load_versions.union(matched_versions)), case.lookup
        )
        replace_keys(target.staging, restaged, upsert_keys)
        report_trips = target.staging.read_days(affected_dates)
    else:
        report_trips = to_staging_schema(
            get_latest_valid_trips(load_versions.union(baseline_versions)), case.lookup
        )
    replace_days(target.report, build_daily_report(report_trips), affected_dates)


def _overwrite_window(
    target: Warehouse, case: RepairCase, patched: DataFrame, staged: DataFrame
) -> None:
    """Overwrite the entire window in the staging and report tables using data from all loads."""
    if case.earlier_build is None:
        staged = checkpoint(
            build_staging(union_all([case.baseline, patched]), case.lookup, case.window)
        )
        verify_unpublished(target, "all loads", staged, build_daily_report(staged))
    replace_interval(target.staging, staged, case.window)
    replace_interval(target.report, build_daily_report(staged), case.window)


def _find_uncastable_columns(load: DataFrame, window: RunWindow) -> list[str]:
    eligible_rows = (
        load
        if find_missing_columns(load, ["vendor_id"])
        else load.filter(is_eligible(window))
    )
    return find_uncastable_columns(
        eligible_rows, {c: RAW.schema[c] for c in TRIP_KEY + VERSION_ORDER}
    )


def _union_common_columns(loads: Sequence[DataFrame]) -> DataFrame:
    """Union ``loads`` on their common columns, since null padding would hide missing columns."""
    combined = union_all(loads)
    return combined.drop(
        *{name for df in loads for name in find_missing_columns(df, combined.columns)}
    )


def _require_stable_payment_shares(
    case: RepairCase, patched: DataFrame, max_shift: float
) -> None:
    lookup = case.lookup.select(*LOOKUP.schema)
    shifts = detect_label_shift(
        case.baseline, patched, "payment_type", lookup, UNKNOWN_PAYMENT, max_shift
    )
    if violation := shifts.filter("needs_human").orderBy("payment_type_name").first():
        share_change = f"{violation.old_share:.1%} to {violation.new_share:.1%}"
        raise _UnverifiedRepairError(
            f"the share of {violation.payment_type_name} went from {share_change}"
        )


def _find_candidate_columns(case: RepairCase, column: str) -> list[str]:
    new_columns = find_missing_columns(case.baseline, case.load.columns)
    expected_type = get_column_types(case.baseline)[column]
    load_types = dict(case.load.dtypes)
    return [name for name in new_columns if load_types[name] == expected_type]


def _select_most_similar_columns(
    case: RepairCase, column: str, candidates: list[str], n: int | None
) -> list[str]:
    """Return the ``n`` candidates whose values overlap most with the previous values of ``column``."""
    if n is None or len(candidates) <= n:
        return candidates
    earlier_build = case.earlier_build
    reference = (
        earlier_build
        if earlier_build is not None and column in earlier_build.columns
        else case.baseline
    )
    matches = score_rename_candidates(
        reference.select(column), case.load.select(*map(named, candidates))
    )
    return [match.new_column for match in matches.filter(F.col("place") <= n).collect()]


def _record_verdicts(
    target: Warehouse,
    load_name: str,
    column: str,
    candidates: list[str],
    trials: Mapping[str, TrialResult],
) -> None:
    """Log one row per candidate, with null ``passed`` and counts for those not evaluated."""
    results_by_source = {
        source: {**vars(trial), "passed": trial.passed}
        for source, trial in trials.items()
    }
    common_fields = {"load_name": load_name, "old_column": column}
    verdicts = [
        {**common_fields, "new_column": source, **results_by_source.get(source, {})}
        for source in candidates
    ]
    target.record("verdicts", create_dataframe(target.spark, verdicts, VERDICT_SCHEMA))
