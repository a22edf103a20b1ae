"""Ingestion jobs for the raw table and the payment lookup."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import named
from driftmend.functions.times import timestamp_literal
from driftmend.operators.checks import (
    CheckResult,
    TableSpec,
    enforce_checks,
    violates_any,
)
from driftmend.operators.schema import merge_aliases, find_missing_columns, widen_types
from driftmend.plans.model import LOAD_SCHEMA, LOOKUP, RAW, STAGING_INPUTS, TAXI_TYPES
from driftmend.plans.warehouse import CheckRun, Warehouse
from driftmend.run_window import RunWindow, utc_now
from driftmend.runtime import checkpoint, create_dataframe, run_concurrently
from driftmend.sinks.table import Table
from driftmend.sources.monthly_files import load_files, list_expected_files
from driftmend.sources.text_files import read_csv

RAW_CHECK_LOG = "raw_checks"
RAW_CHECK_LOG_SCHEMA = "write string, violations map<string, bigint>"


def with_load_timestamp(df: DataFrame, extracted_at: datetime) -> DataFrame:
    """Add a constant ``extracted_at`` column, which staging uses to keep the latest version."""
    return df.withColumn("extracted_at", timestamp_literal(extracted_at))


def normalize_load_schema(df: DataFrame) -> DataFrame:
    """Normalize compatible schema differences between files without masking schema drift.

    Widens numeric types, fills missing optional columns with nulls, and puts unknown columns last.
    Columns required by staging are never filled, so a missing one fails the next build.
    """
    optional_columns = [name for name in LOAD_SCHEMA if name not in STAGING_INPUTS]
    null_columns = [
        F.lit(None).cast(LOAD_SCHEMA[n]).alias(n)
        for n in find_missing_columns(df, optional_columns)
    ]
    df = widen_types(df, LOAD_SCHEMA).select("*", *null_columns)
    column_order = dict.fromkeys([*LOAD_SCHEMA, *df.columns])
    return df.select([named(name) for name in column_order if name in df.columns])


def ingest_files(
    warehouse: Warehouse,
    source_dir: str,
    window: RunWindow,
    taxi_types: Sequence[str] = TAXI_TYPES,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Append the monthly files that overlap ``window`` to the raw table, uncleaned, as one load.

    Skips missing and unreadable files, but raises if none can be read. Returns a per-file load
    report, which is also appended to the "files" log.
    """
    extracted_at = extracted_at or utc_now()
    load_report = load_files(
        warehouse.spark,
        source_dir,
        list_expected_files(taxi_types, window.months()),
        lambda df: warehouse.raw.append(
            normalize_load_schema(with_load_timestamp(df, extracted_at))
        ),
        essential=STAGING_INPUTS,
    )
    warehouse.record("files", with_load_timestamp(load_report, extracted_at))
    return load_report


def ingest_and_check(
    warehouse: Warehouse,
    source_dir: str,
    window: RunWindow,
    taxi_types: Sequence[str] = TAXI_TYPES,
    extracted_at: datetime | None = None,
) -> CheckRun:
    """Call :func:`ingest_files`, then run and log the raw checks. Builds no downstream tables."""
    ingest_files(warehouse, source_dir, window, taxi_types, extracted_at)
    return warehouse.record_checks(known=check_raw(warehouse))


def check_raw(warehouse: Warehouse) -> list[CheckResult]:
    """Return check results for the whole raw table, scanning only files not yet checked.

    Stored files are immutable, so violation counts are logged once per write and then summed.
    """
    aliases = sorted(warehouse.aliases.items())
    writes = {
        f"{write_id}, {len(files)} files, aliases {aliases}": (version, files)
        for version in warehouse.raw.versions()
        for write_id, files in version.files_by_write().items()
    }
    log = warehouse.log(RAW_CHECK_LOG)
    counts = (
        dict(log.read().select("write", "violations").collect()) if log.exists() else {}
    )
    checks = {f"{check.name}({check.column})": check for check in RAW.checks}

    def count_violations(write_key: str) -> dict[str, int]:
        version, files = writes[write_key]
        df = merge_aliases(version.read_files(files), warehouse.aliases)
        df = df.withColumns(
            dict.fromkeys(find_missing_columns(df, RAW.schema), F.lit(None))
        )
        agg_exprs = [
            F.count_if(~check.holds()).alias(label) for label, check in checks.items()
        ]
        return df.filter(violates_any(RAW.checks)).agg(*agg_exprs).first().asDict()

    if unchecked := [key for key in writes if checks.keys() - counts.get(key, {})]:
        counts.update(
            zip(
                unchecked,
                run_concurrently(warehouse.spark, count_violations, unchecked),
            )
        )
        entries = [{"write": key, "violations": counts[key]} for key in unchecked]
        warehouse.record(
            RAW_CHECK_LOG,
            create_dataframe(warehouse.spark, entries, RAW_CHECK_LOG_SCHEMA),
        )
    return [
        CheckResult(
            RAW.name,
            check.column,
            check.name,
            sum(counts[key][label] for key in writes),
        )
        for label, check in checks.items()
    ]


def load_seed(table: Table, csv_path: str, spec: TableSpec) -> None:
    """Overwrite ``table`` from a CSV. Writes nothing if the file is malformed or fails a check."""
    df = checkpoint(read_csv(table.spark, csv_path, spec.schema))
    enforce_checks(df, spec)
    table.replace(df)


def load_lookup(warehouse: Warehouse, csv_path: str) -> None:
    """Overwrite the payment lookup, enforcing a unique key to prevent join fan-out."""
    load_seed(warehouse.lookup, csv_path, LOOKUP)
