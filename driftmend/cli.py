"""Command-line interface. Exit status 1 means a check failed or manual review is required."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from driftmend.operators.checks import count_rows
from driftmend.plans.builds import (
    backfill,
    rebuild_from_stored,
    refresh_window,
    refresh_report_from_staging,
    undo_rename,
)
from driftmend.plans.ingestion import ingest_and_check, load_lookup
from driftmend.plans.model import STAGING_INPUTS, TAXI_TYPES
from driftmend.plans.publishing import publish_validated_months
from driftmend.plans.reporting import get_top_revenue_day
from driftmend.plans.runs import SourcePaths, run_pipeline, run_if_empty, run_monthly
from driftmend.plans.snapshots import capture_snapshot, compare_with_snapshot
from driftmend.plans.warehouse import REJECT, CheckRun, Warehouse
from driftmend.queries.catalog import discover_queries
from driftmend.repair.loads import NEEDS_HUMAN, repair_stored_loads
from driftmend.repair.mapping import with_deployed_mappings
from driftmend.run_window import RunWindow
from driftmend.runtime import build_session
from driftmend.sources.sql import run_query

Command = Callable[[SparkSession, Namespace], bool]

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    return 0 if arguments.command(spark, arguments) else 1


def _run(spark: SparkSession, arguments: Namespace) -> bool:
    """Load the window's files, rebuild staging and the report, and check all tables."""
    run_args = (
        _build_warehouse(spark, arguments),
        _build_source(arguments),
        _build_run_window(arguments),
    )
    if arguments.monthly:
        summaries = run_monthly(*run_args)
        summaries.show(MAX_DISPLAY_ROWS)
        return summaries.filter("NOT checks_passed").isEmpty()
    summary = run_pipeline(*run_args)
    print(summary)
    return summary.checks_passed


def _seed(spark: SparkSession, arguments: Namespace) -> bool:
    """Run the initial load only if the raw table is missing or empty."""
    loaded = run_if_empty(
        _build_warehouse(spark, arguments),
        _build_source(arguments),
        _build_run_window(arguments),
    )
    print("Loaded" if loaded else "The raw table already has rows")
    return True


def _load(spark: SparkSession, arguments: Namespace) -> bool:
    """Load the lookup and the window's files, and check the raw table, without building."""
    warehouse = _build_warehouse(spark, arguments)
    source = _build_source(arguments)
    load_lookup(warehouse, source.lookup_csv)
    checks = ingest_and_check(
        warehouse, source.trips_folder, _build_run_window(arguments), source.taxi_types
    )
    return _report_checks(checks)


def _rebuild(spark: SparkSession, arguments: Namespace) -> bool:
    """Overwrite staging and the report using the window's trips, without loading new files."""
    return _report_checks(
        rebuild_from_stored(
            _build_warehouse(spark, arguments), _build_run_window(arguments)
        )
    )


def _refresh(spark: SparkSession, arguments: Namespace) -> bool:
    """Rebuild the days in the window, leaving all other days unchanged."""
    refresh_window(_build_warehouse(spark, arguments), _build_run_window(arguments))
    return True


def _backfill(spark: SparkSession, arguments: Namespace) -> bool:
    """Backfill the window month by month; rerun with the same name to resume."""
    built = backfill(
        _build_warehouse(spark, arguments), _build_run_window(arguments), arguments.name
    )
    print(f"Built {len(built)} months")
    return True


def _publish(spark: SparkSession, arguments: Namespace) -> bool:
    """Overwrite only the months in the window that pass their checks."""
    warehouse = _build_warehouse(spark, arguments)
    window = _build_run_window(arguments).whole_months()
    raw_df = warehouse.raw.read(window, required=STAGING_INPUTS)
    decisions = publish_validated_months(
        warehouse, raw_df, warehouse.lookup.read(), window
    )
    if warehouse.staging.exists():
        refresh_report_from_staging(warehouse, window)
    decisions.orderBy("run_month").show(MAX_DISPLAY_ROWS)
    return decisions.filter(decisions.decision == REJECT).isEmpty()


def _reset(spark: SparkSession, arguments: Namespace) -> bool:
    """Restore the original name of a column in the raw table, and rebuild."""
    column_names = arguments.current, arguments.original
    renamed = undo_rename(
        _build_warehouse(spark, arguments), *column_names, _build_run_window(arguments)
    )
    print("Renamed and rebuilt" if renamed else "Nothing to rename; rebuilt")
    return True


def _repair(spark: SparkSession, arguments: Namespace) -> bool:
    """Find the new name of a column missing from recent loads, verify it, and rebuild."""
    warehouse = _build_warehouse(spark, arguments)
    outcome = repair_stored_loads(
        warehouse, _build_run_window(arguments), arguments.max_name_shift
    )
    print(f"{outcome.final_status}: {outcome.reason}")
    return outcome.final_status != NEEDS_HUMAN


def _check(spark: SparkSession, arguments: Namespace) -> bool:
    """Count the stored tables' rows and run their declared checks."""
    warehouse = _build_warehouse(spark, arguments)
    tables = [(spec, table.read()) for spec, table in warehouse.stored_tables()]
    if not tables:
        print(f"{warehouse.root} holds no tables")
        return False
    count_rows({spec.name: df for spec, df in tables}).show(truncate=False)
    return _report_checks(warehouse.record_checks(tables))


def _answer(spark: SparkSession, arguments: Namespace) -> bool:
    """Print the day with the highest gross revenue in the stored report."""
    top_day = get_top_revenue_day(
        _build_warehouse(spark, arguments).report.read()
    ).first()
    print(
        f"{top_day.pickup_date} grossed {top_day.gross_revenue:.2f}"
        if top_day
        else "The report is empty"
    )
    return top_day is not None and top_day.gross_revenue > 0


def _snapshot(spark: SparkSession, arguments: Namespace) -> bool:
    """Save the stored report as a sorted CSV snapshot."""
    n_rows = capture_snapshot(
        _build_warehouse(spark, arguments).report.read(), arguments.folder
    )
    print(f"Captured {n_rows} rows")
    return True


def _diff(spark: SparkSession, arguments: Namespace) -> bool:
    """Compare the stored report with a snapshot."""
    report = _build_warehouse(spark, arguments).report.read()
    differences = compare_with_snapshot(report, arguments.folder)
    _write_or_show(differences, arguments)
    return differences.isEmpty()


def _sql(spark: SparkSession, arguments: Namespace) -> bool:
    """Run a read-only query over the stored tables, such as staging.trips."""
    _build_warehouse(spark, arguments).publish_names()
    _write_or_show(
        run_query(spark, arguments.statement, dict(arguments.param)), arguments
    )
    return True


def _query(spark: SparkSession, arguments: Namespace) -> bool:
    """Run a predefined query over a folder of Parquet tables."""
    query = discover_queries()[arguments.name]
    _write_or_show(query(spark, arguments.data_dir), arguments)
    return True


def _build_warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    return with_deployed_mappings(
        Warehouse(spark, arguments.warehouse, arguments.grain)
    )


def _build_run_window(arguments: Namespace) -> RunWindow:
    return RunWindow.of(arguments.start, arguments.end)


def _build_source(arguments: Namespace) -> SourcePaths:
    return SourcePaths(arguments.trips, arguments.lookup, arguments.taxi_types)


def _report_checks(checks: CheckRun) -> bool:
    checks.results.show(MAX_DISPLAY_ROWS, truncate=False)
    return checks.passed


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    warehouse_opts, window_opts, source_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse_opts.add_argument(
        "--grain", choices=["month", "day"], default="month", help="partition size"
    )
    window_opts.add_argument("--start", required=True, help="first pickup date or time")
    window_opts.add_argument(
        "--end", required=True, help="end of the window, not included"
    )
    source_opts.add_argument(
        "--trips", required=True, help="folder of monthly Parquet files"
    )
    source_opts.add_argument(
        "--lookup", required=True, help="CSV file of payment codes and names"
    )
    source_opts.add_argument("--taxi-types", nargs="+", default=TAXI_TYPES)
    output_opts.add_argument(
        "--output", help="new Parquet folder for all rows; else some are shown"
    )

    parser = ArgumentParser(prog="driftmend", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, warehouse_opts, window_opts, source_opts).add_argument(
        "--monthly",
        action="store_true",
        help="one run per month instead of one for the window",
    )
    add_command("seed", _seed, warehouse_opts, window_opts, source_opts)
    add_command("load", _load, warehouse_opts, window_opts, source_opts)
    add_command("rebuild", _rebuild, warehouse_opts, window_opts)
    add_command("refresh", _refresh, warehouse_opts, window_opts)
    add_command("backfill", _backfill, warehouse_opts, window_opts).add_argument(
        "--name", required=True
    )
    add_command("publish", _publish, warehouse_opts, window_opts)
    reset_parser = add_command("reset", _reset, warehouse_opts, window_opts)
    reset_parser.add_argument("--current", required=True, help="the column's name now")
    reset_parser.add_argument(
        "--original", required=True, help="the name to give it back"
    )
    add_command("repair", _repair, warehouse_opts, window_opts).add_argument(
        "--max-name-shift",
        type=float,
        help="hand over if a payment's share moves by this fraction",
    )
    add_command("check", _check, warehouse_opts)
    add_command("answer", _answer, warehouse_opts)
    add_command("snapshot", _snapshot, warehouse_opts).add_argument(
        "folder", help="replaced by the snapshot"
    )
    add_command("diff", _diff, warehouse_opts, output_opts).add_argument(
        "folder", help="an earlier snapshot"
    )
    sql_parser = add_command("sql", _sql, warehouse_opts, output_opts)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    query_parser = add_command("query", _query, output_opts)
    queries = discover_queries()
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query_parser.add_argument("data_dir", help="folder of the input tables")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {queries[name].__doc__}" for name in queries
    )
    return parser
