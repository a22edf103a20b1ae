"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from driftmend import RunWindow
from driftmend.operators.checks import run_checks
from driftmend.operators.joins import join_by_size
from driftmend.plans.model import RAW
from driftmend.queries import drift, profiles, quality, repair_logs, reporting, versions
from driftmend.queries.dataset import read_table
from driftmend.runtime import configured
from tests.comparing import executed_plans, get_physical_plan
from tests.samples import make_raw_df, trip


def test_highest_grossing_day_shuffles_trips_once_and_prunes_scan(spark, odd_dir):
    plan = get_physical_plan(reporting.highest_grossing_day(spark, odd_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(pickup_datetime", plan)) == 1
    assert "partial_max(struct(" in plan and "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(pickup_datetime", plan)
    assert "tip_amount" not in plan and "md5" not in plan


def test_read_with_window_prunes_partitions(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, trip("2022-01-10"), trip("2022-02-10")))
    files = warehouse.raw.read(RunWindow.of("2022-02-05", "2022-02-20")).inputFiles()
    assert files and all("=2022-02-01/" in file for file in files)


@pytest.mark.parametrize("query", [reporting.adhoc_sql, reporting.daily_revenue_view])
def test_views_prune_partitions(spark, odd_dir, query):
    assert re.search(
        r"PartitionFilters: \[[^]]*partition_month",
        get_physical_plan(query(spark, odd_dir)),
    )


def test_checks_push_down_violation_filters(spark, odd_dir):
    plan = get_physical_plan(run_checks(read_table(spark, odd_dir, "raw_trips"), RAW))
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: \[Or\(.*IsNull\(dropoff_datetime", plan)


def test_join_by_size_broadcasts_only_within_size_limit(spark):
    df = spark.range(1000)
    summary_df = spark.range(100).groupBy("id").count()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(join_by_size(df, summary_df, ["id"]))
        large_join_df = join_by_size(df, summary_df, ["id"], max_broadcast_bytes=99)
        assert "Broadcast" not in get_physical_plan(large_join_df)
        wide_row_df = spark.range(1).selectExpr("id", "repeat('x', 100) AS text")
        wide_join_df = join_by_size(df, wide_row_df, ["id"], max_broadcast_bytes=99)
        assert "Broadcast" not in get_physical_plan(wide_join_df)


@pytest.mark.parametrize(
    "query",
    [
        versions.dedup_tie_audit,
        versions.trip_revisions,
        quality.check_fare_outliers,
        profiles.approx_load_overlap,
        drift.match_renames,
        drift.category_drift,
        drift.distribution_distance,
        drift.clock_shift_estimate,
        drift.predict_payment_codes,
        repair_logs.patch_line_diff,
        repair_logs.replay_repair_outcomes,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_avoid_cross_joins_and_python_udfs(spark, odd_dir, query):
    with executed_plans(spark) as plans:
        plans.append(get_physical_plan(query(spark, odd_dir)))
    assert "FileScan" in "".join(plans)
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", "".join(plans))
