"""End-to-end pipeline tests against a warehouse, using both the Python API and the CLI."""

from datetime import date

import pytest

from driftmend import RunWindow
from driftmend.cli import main
from driftmend.operators.checks import collect_check_results
from driftmend.operators.schema import MissingColumnsError
from driftmend.plans import builds
from driftmend.plans.ingestion import check_raw
from driftmend.plans.model import RAW
from driftmend.plans.publishing import publish_validated_months
from driftmend.plans.reporting import build_daily_report
from driftmend.plans.runs import run_pipeline, run_if_empty, run_monthly
from driftmend.plans.views import publish_daily_revenue
from driftmend.plans.warehouse import Warehouse
from driftmend.repair.mapping import deploy_mapping
from tests.samples import YEAR, list_data_files, make_raw_df, trip, values
from tests.source_folder import publish, make_source

FIRST_QUARTER = RunWindow.of("2022-01-01", "2022-04-01")


@pytest.fixture(params=["month", "day"])
def built(request, spark, lookup, tmp_path):
    """Build a warehouse with one trip each on 5 and 20 January, 5 February and 5 March."""
    warehouse = Warehouse(spark, str(tmp_path / "built"), request.param)
    days = ["2022-01-05", "2022-01-20", "2022-02-05", "2022-03-05"]
    warehouse.raw.append(make_raw_df(spark, *map(trip, days)))
    warehouse.lookup.replace(lookup)
    builds.rebuild_from_stored(warehouse, YEAR)
    return warehouse


def revenue_by_day(warehouse):
    report_rows = values(warehouse.report.read(), "pickup_date", "total_amount")
    return {f"{day:%m-%d}": revenue for day, revenue in report_rows}


def test_rerun_appends_raw_rows_and_failed_checks_do_not_block_output(
    warehouse, tmp_path
):
    publish(tmp_path, "yellow", "2022-01", trip(), trip(dropoff_datetime=None))
    for n_runs in (1, 2):
        summary = run_pipeline(warehouse, make_source(tmp_path), FIRST_QUARTER)
        assert (summary.staged_rows, summary.gross_revenue, summary.checks_passed) == (
            2,
            20,
            False,
        )
        assert warehouse.raw.read().count() == 2 * n_runs
        assert warehouse.log("checks").read().count() == 15 * n_runs
    failed_df = warehouse.log("checks").read().filter("NOT passed")
    assert set(values(failed_df, "table_name")) == {"ingestion.trips", "staging.trips"}


def test_monthly_runs_include_earlier_loads_and_handle_empty_month(warehouse, tmp_path):
    publish(
        tmp_path, "yellow", "2022-01", trip(), trip("2022-03-01"), trip("2022-03-02")
    )
    publish(tmp_path, "yellow", "2022-03", trip("2022-03-01", total_amount=4.0))
    runs_df = run_monthly(warehouse, make_source(tmp_path), FIRST_QUARTER)
    assert [row[2:5] for row in values(runs_df)] == [
        (3, 1, date(2022, 1, 10)),
        (0, None, None),
        (1, 2, date(2022, 3, 2)),
    ]
    assert revenue_by_day(warehouse) == {"03-01": 4.0, "03-02": 10.0}


def test_run_if_empty_writes_nothing_on_second_run(spark, warehouse, tmp_path):
    publish(tmp_path, "yellow", "2022-01", trip())
    warehouse.raw.append(make_raw_df(spark))
    assert run_if_empty(warehouse, make_source(tmp_path), FIRST_QUARTER)
    files_before = list_data_files(warehouse.root)
    assert not run_if_empty(warehouse, make_source(tmp_path), FIRST_QUARTER)
    assert list_data_files(warehouse.root) == files_before


def test_check_raw_does_not_rescan_earlier_loads(spark, warehouse):
    warehouse.raw.append(
        make_raw_df(spark, trip(None), trip(dropoff_datetime=None), trip())
    )
    check_raw(warehouse)
    earlier_files = list_data_files(warehouse.raw.path)
    warehouse.raw.append(make_raw_df(spark, trip(load=2, dropoff_datetime=None)))
    warehouse.raw.append(make_raw_df(spark, trip(load=3)).drop("taxi_type"))
    full_scan_results = collect_check_results([(RAW, warehouse.raw.read())])
    for file in earlier_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"x" * file.stat().st_size)
    assert check_raw(warehouse) == full_scan_results
    assert [result.violations for result in full_scan_results] == [1, 3, 1]


def test_view_reflects_schema_evolution_and_deployed_mappings(spark, built):
    publish_daily_revenue(built, YEAR, "examples.revenue")
    load_df = make_raw_df(spark, trip("2022-04-01", total_amount=7.0))
    built.raw.append(load_df.selectExpr("*", "1 AS extra_column"))
    second_load_df = make_raw_df(spark, trip("2022-04-02", total_amount=8.0))
    built.raw.append(second_load_df.withColumnRenamed("total_amount", "total"))
    deploy_mapping(built, "total_amount", "total")
    assert values(spark.table("examples.revenue"), "gross_revenue") == [
        7,
        8,
        10,
        10,
        10,
        10,
    ]


def test_rebuild_drops_rows_outside_window(built):
    builds.rebuild_from_stored(built, RunWindow.of("2022-02-01", "2022-03-01"))
    assert (
        revenue_by_day(built) == {"02-05": 10.0} and built.staging.read().count() == 1
    )


def test_rebuild_casts_string_payment_codes_to_integers(spark, built):
    load_df = make_raw_df(spark, trip("2022-04-01", load=2, payment_type=2))
    built.raw.append(
        load_df.withColumn("payment_type", load_df.payment_type.cast("string"))
    )
    builds.rebuild_from_stored(built, YEAR)
    assert values(built.staging.read(), "payment_type") == [1, 1, 1, 1, 2]


def test_refresh_fully_rebuilds_only_days_overlapping_window(spark, built):
    corrected_days = ("2022-01-05", "2022-01-20", "2022-03-05")
    corrections = [trip(day, load=2, total_amount=1.0) for day in corrected_days]
    late_trips = [
        trip("2022-01-05 18:00"),
        trip("2022-02-05", load=2, fare_amount=-1.0),
    ]
    built.raw.append(make_raw_df(spark, *corrections, *late_trips))
    builds.refresh_window(built, RunWindow.of("2022-01-05 12:00", "2022-03-01"))
    assert revenue_by_day(built) == {"01-05": 11.0, "01-20": 1.0, "03-05": 10.0}
    assert values(built.staging.read(), "total_amount") == [1.0, 1.0, 10.0, 10.0]


def test_late_load_rebuilds_affected_days_and_removes_empty_groups(spark, built):
    march_files = {
        file for file in list_data_files(built.report.path) if "=2022-03" in str(file)
    }
    late_df = make_raw_df(
        spark,
        trip("2022-01-05", load=2, total_amount=None),
        trip("2022-02-06", load=2),
        trip("2022-03-05", load=2, vendor_id=None),
    )
    assert builds.process_late_load(built, late_df, YEAR) == {
        date(2022, 1, 5),
        date(2022, 2, 6),
    }
    assert list(revenue_by_day(built)) == ["01-20", "02-05", "02-06", "03-05"]
    assert values(build_daily_report(built.staging.read())) == values(
        built.report.read()
    )
    assert march_files and march_files <= list_data_files(built.report.path)


def test_backfill_resumes_from_interrupted_month(built, monkeypatch):
    expected = revenue_by_day(built)
    builds.rebuild_from_stored(built, RunWindow.of("2020-01-01", "2020-01-02"))
    original_refresh = builds.refresh_window

    def interrupt_after_february(warehouse, month):
        original_refresh(warehouse, month)
        if month.start.month == 2:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(builds, "refresh_window", interrupt_after_february)
        builds.backfill(built, FIRST_QUARTER, "q1")
    assert builds.backfill(built, FIRST_QUARTER, "q1") == FIRST_QUARTER.by_month()[1:]
    assert builds.backfill(built, FIRST_QUARTER, "q1") == []
    assert revenue_by_day(built) == expected and built.report.read().count() == 4


def test_rejected_months_keep_previously_published_data(spark, built, lookup):
    raw_df = make_raw_df(
        spark, trip(total_amount=7.0), trip("2022-02-09", dropoff_datetime=None)
    )
    decisions_df = publish_validated_months(built, raw_df, lookup, FIRST_QUARTER)
    assert [row[1:5] for row in values(decisions_df)] == [
        (1, 0, "APPROVE", 1),
        (1, 1, "REJECT", 1),
        (0, 0, "REJECT", 1),
    ]
    assert values(built.staging.read(), "total_amount") == [7.0, 10.0, 10.0]
    audit_columns = ("audit_id", "decision")
    assert values(built.log("audit").read(), *audit_columns) == values(
        decisions_df, *audit_columns
    )


def test_cli_handles_column_rename_end_to_end(warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    source_args = [
        "--trips",
        str(tmp_path),
        "--lookup",
        make_source(tmp_path).lookup_csv,
    ]
    snapshot_path = str(tmp_path / "snapshot")

    def make_window_args(first, last):
        return [
            *warehouse_args,
            "--start",
            f"2022-0{first}-01",
            "--end",
            f"2022-0{last + 1}-01",
        ]

    assert main(["check", *warehouse_args]) == 1
    publish(tmp_path, "yellow", "2022-01", trip())
    assert main(["seed", *make_window_args(1, 1), *source_args]) == 0
    assert main(["snapshot", *warehouse_args, snapshot_path]) == 0
    assert main(["diff", *warehouse_args, snapshot_path]) == 0

    new_trip = trip("2022-02-02", payment_type=2, total_amount=30.0)
    publish(
        tmp_path, "yellow", "2022-02", trip(), new_trip, payment_type="payment_method"
    )
    with pytest.raises(MissingColumnsError, match="payment_type"):
        main(["run", *make_window_args(2, 2), *source_args])
    assert revenue_by_day(warehouse) == {"01-10": 10.0}

    assert main(["repair", *make_window_args(1, 2)]) == 0
    assert values(warehouse.staging.read(), "payment_type_name") == ["card", "cash"]
    assert main(["diff", *warehouse_args, snapshot_path]) == 1
    assert main(["run", "--monthly", *make_window_args(2, 3), *source_args]) == 0
    assert main(["repair", *make_window_args(1, 2)]) == 0
    assert main(["refresh", *make_window_args(1, 1)]) == 0
    assert main(["backfill", *make_window_args(1, 2), "--name", "again"]) == 0
    assert main(["publish", *make_window_args(1, 2)]) == 0
    assert main(["publish", *make_window_args(1, 3)]) == 1
    assert main(["check", *warehouse_args]) == 0
    rename_args = ["--current", "payment_method", "--original", "payment_type"]
    assert main(["reset", *make_window_args(1, 2), *rename_args]) == 0
    assert main(["rebuild", *make_window_args(1, 2)]) == 0
    assert main(["answer", *warehouse_args]) == 0
    query = (
        "SELECT upper(payment_type_name) FROM staging.trips WHERE total_amount > :least"
    )
    assert main(["sql", *warehouse_args, query, "--param", "least", "20"]) == 0

    stdout = capsys.readouterr().out
    for expected in (
        "healed: payment_method",
        "noop:",
        "2022-02-02 grossed 30.00",
        "CASH",
    ):
        assert expected in stdout


@pytest.mark.parametrize("command", ["refresh", "publish"])
def test_cli_adds_loaded_month_to_history(built, tmp_path, command):
    publish(tmp_path, "green", "2022-04", trip("2022-04-05"))
    source_args = [
        "--trips",
        str(tmp_path),
        "--lookup",
        make_source(tmp_path).lookup_csv,
    ]
    april_args = [
        "--warehouse",
        built.root,
        "--start",
        "2022-04-01",
        "--end",
        "2022-05-01",
    ]
    assert main(["load", *april_args, "--grain", built.grain, *source_args]) == 0
    assert "04-05" not in revenue_by_day(built)
    assert main([command, *april_args, "--grain", built.grain]) == 0
    assert list(revenue_by_day(built)) == ["01-05", "01-20", "02-05", "03-05", "04-05"]


def test_cli_writes_predefined_query_output(spark, odd_dir, tmp_path):
    assert (
        main(["query", "row_counts", odd_dir, "--output", str(tmp_path / "out")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
