"""Tests for automatic schema drift repair and escalation to manual review."""

import pytest
from pyspark.sql import functions as F

from driftmend import RunWindow
from driftmend.operators.schema import MissingColumnsError
from driftmend.plans.builds import rebuild, rebuild_from_stored
from driftmend.plans.reporting import build_daily_report, build_report_from_raw
from driftmend.queries.dataset import read_tables
from driftmend.repair.candidates import (
    deploy_first_approved,
    rank_proposals,
    review_first_n,
)
from driftmend.repair.loads import RepairPolicy, repair_load, repair_stored_loads
from driftmend.repair.mapping import with_deployed_mappings
from driftmend.repair.trials import RepairCase
from driftmend.repair.verification import verify_rebuild
from tests.comparing import executed_plans
from tests.samples import YEAR, make_raw_df, table, trip, values

EXISTING_TRIPS = [
    trip("2022-01-10"),
    trip("2022-01-11", payment_type=2, total_amount=12.0),
]
NEW_TRIP = trip("2022-02-01", total_amount=30.0)
JANUARY = RunWindow.of("2022-01-01", "2022-02-01")
PROPOSAL_SCHEMA = (
    "candidate_id bigint, code_column string, join_column string, default_code bigint"
)
HALF_FIX, WRONG, DEFAULTED, GOOD = [
    ("payment_method", "payment_type", None),
    ("channel", "channel", None),
    ("payment_method", "payment_method", 0),
    ("PAYMENT_METHOD", "payment_method", None),
]


@pytest.fixture
def drifted(spark):
    def make_load(*trips, old="payment_type", new="payment_method"):
        df = make_raw_df(
            spark, *(trips or [*EXISTING_TRIPS, NEW_TRIP])
        ).withColumnRenamed(old, new)
        return df.withColumn("channel", F.lit(1).cast("bigint"))

    return make_load


@pytest.fixture
def case_of(spark, lookup):
    return lambda load_df: RepairCase(
        load_df, make_raw_df(spark, *EXISTING_TRIPS), lookup, YEAR
    )


def make_proposals(spark, *rows):
    return table(
        spark, PROPOSAL_SCHEMA, *[(n, *row) for n, row in enumerate(rows, start=1)]
    )


def test_column_rename_is_repaired_published_and_audited(warehouse, drifted, case_of):
    outcome = repair_load(warehouse, "load", case_of(drifted()))
    assert (outcome.final_status, outcome.new_column) == ("healed", "payment_method")
    assert (outcome.staged_rows, outcome.gross_revenue) == (3, 30.0)
    assert values(warehouse.report.read(), "payment_type_name") == [
        "card",
        "card",
        "cash",
    ]
    assert with_deployed_mappings(warehouse).aliases == {
        "payment_method": "payment_type"
    }
    assert values(
        warehouse.log("verdicts").read(), "new_column", "passed", "changed_trips"
    ) == [
        ("channel", False, 1),
        ("payment_method", True, 0),
    ]
    assert values(warehouse.log("audit").read(), "decision") == ["APPROVE"]
    missing_df = warehouse.log("diagnoses").read().filter("drift_kind = 'missing'")
    assert values(missing_df, "column_name") == ["payment_type"]


@pytest.mark.parametrize("lost", ["total_amount", "pickup_datetime", "pu_location_id"])
def test_repair_detects_renames_of_other_columns(warehouse, drifted, case_of, lost):
    outcome = repair_load(warehouse, "load", case_of(drifted(old=lost, new="Moved")))
    assert (outcome.old_column, outcome.new_column, outcome.gross_revenue) == (
        lost,
        "Moved",
        30.0,
    )


def test_repair_succeeds_when_correct_column_is_last_of_seven(
    warehouse, drifted, case_of
):
    decoys = [F.lit(n).cast("bigint").alias(f"decoy_{n}") for n in range(5)]
    df = (
        drifted()
        .select("*", *decoys, F.col("payment_method").alias("z"))
        .drop("payment_method")
    )
    assert repair_load(warehouse, "load", case_of(df)).new_column == "z"
    assert values(warehouse.log("verdicts").read(), "passed") == [False] * 4 + [
        True,
        None,
        None,
    ]


def test_repair_is_noop_for_valid_load(warehouse, drifted, case_of):
    assert (
        repair_load(warehouse, "load", case_of(drifted(old="extra"))).final_status
        == "noop"
    )
    assert warehouse.stored_tables() == []


@pytest.mark.parametrize(
    ("damage", "policy", "reason"),
    [
        (
            lambda make_load: make_load().drop("payment_method", "channel"),
            {},
            "0 candidates",
        ),
        (lambda make_load: make_load().drop("payment_method"), {}, "0 passed"),
        (
            lambda make_load: make_load().withColumn("twin", F.col("payment_method")),
            {},
            "2 passed",
        ),
        (lambda make_load: make_load(NEW_TRIP), {}, "0 passed"),
        (
            lambda make_load: make_load(*EXISTING_TRIPS, trip(dropoff_datetime=None)),
            {},
            "0 passed",
        ),
        (lambda make_load: make_load().drop("vendor_id"), {}, "several columns"),
        (
            lambda make_load: make_load(),
            {"max_name_shift": 0.18},
            "card went from 50.0% to 66.7%",
        ),
    ],
    ids=["gone", "wrong", "twins", "no overlap", "failed check", "two lost", "shift"],
)
def test_inconclusive_repair_requires_manual_review_and_publishes_nothing(
    warehouse, drifted, case_of, damage, policy, reason
):
    outcome = repair_load(
        warehouse, "load", case_of(damage(drifted)), RepairPolicy(**policy)
    )
    assert outcome.final_status == "needs_human" and reason in outcome.reason
    assert (
        warehouse.stored_tables() == []
        and not with_deployed_mappings(warehouse).aliases
    )
    assert values(warehouse.log("audit").read(), "decision") == ["REJECT"]


@pytest.fixture
def built(spark, warehouse, lookup):
    warehouse.raw.append(make_raw_df(spark, *EXISTING_TRIPS, NEW_TRIP))
    warehouse.lookup.replace(lookup)
    rebuild_from_stored(warehouse, YEAR)
    return warehouse


def test_repair_changes_only_trips_present_in_load(spark, warehouse, drifted, lookup):
    voided = trip("2022-03-01", pu_location_id=1, do_location_id=23)
    same_id = trip("2022-03-01", pu_location_id=12, do_location_id=3, total_amount=4.0)
    newer = trip("2022-03-02", load=3, total_amount=5.0)
    raw_df = make_raw_df(
        spark,
        *EXISTING_TRIPS,
        voided,
        same_id,
        newer,
        trip("2022-05-01", total_amount=6.0),
    )
    rebuild(warehouse, raw_df, lookup, YEAR)
    refund = trip(
        "2022-03-01", load=2, pu_location_id=1, do_location_id=23, total_amount=-1.0
    )
    load_df = drifted(EXISTING_TRIPS[1], NEW_TRIP, refund, trip("2022-03-02", load=2))
    for _ in range(2):
        outcome = repair_load(
            warehouse, "load", RepairCase(load_df, raw_df, lookup, YEAR)
        )
        assert (outcome.final_status, outcome.staged_rows) == ("healed", 3)
        assert values(warehouse.staging.read(), "total_amount") == [4, 5, 6, 10, 12, 30]
        assert values(warehouse.report.read()) == values(
            build_daily_report(warehouse.staging.read())
        )


def test_mixed_schema_history_is_rebuilt_despite_invalid_old_loads(
    spark, built, drifted, lookup
):
    invalid = trip("2022-03-01", dropoff_datetime=None)
    july = trip("2022-07-01", payment_type=2)
    built.raw.append(make_raw_df(spark, invalid))
    built.raw.append(drifted(*EXISTING_TRIPS, july))
    assert repair_stored_loads(built, YEAR).final_status == "healed"
    canonical_df = make_raw_df(spark, *EXISTING_TRIPS, NEW_TRIP, invalid, july)
    assert values(built.report.read()) == values(
        build_report_from_raw(canonical_df, lookup, YEAR)
    )


def test_breaking_type_change_requires_manual_review(spark, built):
    built.raw.append(
        make_raw_df(spark, NEW_TRIP).withColumn("payment_type", F.lit("2"))
    )
    assert repair_stored_loads(built, YEAR).final_status == "noop"
    built.raw.append(
        make_raw_df(spark, NEW_TRIP).withColumn("payment_type", F.lit("CRD"))
    )
    outcome = repair_stored_loads(built, YEAR)
    assert (outcome.final_status, outcome.old_column) == ("needs_human", "payment_type")


def test_table_wide_column_rename_is_repaired_against_previous_build(built):
    expected_report = values(built.report.read())
    built.raw.rename_column("payment_type", "payment_method")
    with pytest.raises(MissingColumnsError):
        rebuild_from_stored(built, YEAR)

    outcome = repair_stored_loads(built, JANUARY)
    assert (outcome.new_column, outcome.staged_rows) == ("payment_method", 2)
    assert values(built.report.read()) == expected_report
    assert rebuild_from_stored(with_deployed_mappings(built), YEAR).passed
    assert values(built.report.read()) == expected_report


def test_column_rename_with_changed_codes_requires_manual_review(built):
    (version,) = built.raw.versions()
    version.rewrite(
        lambda df: df.withColumn("method", 3 - df.payment_type).drop("payment_type")
    )
    assert repair_stored_loads(built, YEAR).final_status == "needs_human"
    assert values(built.log("verdicts").read(), "known_trips", "changed_trips") == [
        (3, 3)
    ]


def test_repair_detects_different_drift_across_stored_loads(built, drifted):
    built.raw.append(drifted(NEW_TRIP))
    built.raw.append(drifted(NEW_TRIP, old="fare_amount", new="fare"))
    assert "several columns" in repair_stored_loads(built, YEAR).reason
    assert repair_stored_loads(built, JANUARY).final_status == "noop"


def test_verification_logs_missing_column(warehouse, drifted, lookup):
    assert not verify_rebuild(warehouse, "unpatched", drifted(), lookup, YEAR).healed
    assert (
        "Missing column payment_type"
        in warehouse.log("verifications").read().first().error
    )


def test_rank_proposals_reports_rejection_reasons(spark, drifted, case_of):
    ranked_df = rank_proposals(
        case_of(drifted()), make_proposals(spark, HALF_FIX, WRONG, DEFAULTED, GOOD)
    )
    assert values(ranked_df) == [
        (1, "reject", "unresolved", None, 4),
        (2, "reject", "changes_known_trips", 1, 3),
        (3, "reject", "needless_default", 0, 2),
        (4, "approve", "none", 0, 1),
    ]
    empty_load_ranked_df = rank_proposals(
        case_of(drifted().limit(0)), make_proposals(spark, GOOD)
    )
    assert values(empty_load_ranked_df) == [(1, "reject", "failed_check", 0, 1)]


def test_default_code_affects_deduplication_tie_break(spark, drifted, case_of):
    load_df = drifted(*EXISTING_TRIPS, trip("2022-01-10", payment_type=None))
    proposals_df = make_proposals(
        spark, *[(*DEFAULTED[:2], default) for default in (0, 9)]
    )
    ranked_df = rank_proposals(case_of(load_df), proposals_df)
    assert values(ranked_df, "candidate_id", "changed_trips") == [(1, 0), (2, 1)]


def test_scan_count_is_independent_of_proposal_count(spark, odd_dir):
    tables = read_tables(spark, odd_dir, "drifted_trips", "raw_trips", "payment_lookup")
    case = RepairCase(*tables, YEAR)
    name_expr = "array('payment_method', 'dispatch_channel', 'vendor_id', 'absent')[int({} % 4)]"
    columns = (
        "id",
        name_expr.format("id"),
        name_expr.format("id DIV 4"),
        "nullif(id DIV 16, 0)",
    )

    def count_scans(n_proposals):
        proposals_df = make_proposals(spark).union(
            spark.range(n_proposals).selectExpr(*columns)
        )
        with executed_plans(spark) as plans:
            ranks = values(rank_proposals(case, proposals_df), "place")
        assert ranks == list(range(1, n_proposals + 1))
        return "".join(plans).count("_trips.parquet")

    assert count_scans(10_001) == count_scans(8) == 3


@pytest.mark.parametrize(
    ("offered", "limit", "steps"),
    [
        ([HALF_FIX, GOOD, GOOD], 3, ["fix", "deploy"]),
        ([HALF_FIX, WRONG, GOOD], 2, ["fix", "needs_human"]),
        ([HALF_FIX], 3, ["needs_human"]),
    ],
)
def test_attempts_stop_on_approval_or_escalate_when_exhausted(
    spark, warehouse, drifted, case_of, offered, limit, steps
):
    reviews = review_first_n(case_of(drifted()), make_proposals(spark, *offered), limit)
    attempts_df = deploy_first_approved(warehouse, reviews, limit)
    assert values(attempts_df, "attempt_n", "next_step") == list(
        enumerate(steps, start=1)
    )
    assert bool(with_deployed_mappings(warehouse).aliases) == (steps[-1] == "deploy")
    assert warehouse.log("audit").read().first().evidence[0] == f"attempt {len(steps)}"
