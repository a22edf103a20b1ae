"""Storage layout for the warehouse tables and their logs."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.functions.times import timestamp_literal
from driftmend.operators.checks import (
    CHECK_RESULT_SCHEMA,
    CheckResult,
    TableSpec,
    collect_check_results,
)
from driftmend.plans.model import LOOKUP, RAW, REPORT, STAGING
from driftmend.run_window import utc_now
from driftmend.runtime import create_dataframe, new_scratch_path
from driftmend.sinks.evolving import EvolvingTable
from driftmend.sinks.table import Grain, Table
from driftmend.sinks.views import publish_storage, publish_view

APPROVE, REJECT = "APPROVE", "REJECT"
AUDIT_ID_LENGTH = 6


def with_recorded_at(entries: DataFrame) -> DataFrame:
    """Add the current UTC time to log entries as ``recorded_at``."""
    return entries.withColumn("recorded_at", timestamp_literal(utc_now()))


@dataclass(frozen=True)
class CheckRun:
    """Check ``results``, one row per check, and an overall ``passed`` flag."""

    results: DataFrame
    passed: bool


@dataclass(frozen=True)
class Decision:
    """A decision to approve or reject publishing, with supporting evidence."""

    subject: str
    decision: str
    evidence: Sequence[str]


@dataclass(frozen=True)
class Warehouse:
    """A file-based warehouse that stores the table ``schema.name`` at ``root/schema/name``.

    Trip tables are partitioned by pickup ``grain``; choose "day" once a month is too large to
    rewrite for one correction. ``aliases`` maps renamed source columns to their canonical names.
    """

    spark: SparkSession
    root: str
    grain: Grain = "month"
    aliases: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, aliases: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), aliases=aliases or {})

    @property
    def raw(self) -> EvolvingTable:
        """The raw table, containing all ingested rows."""
        path = self.path_of(RAW.name)
        return EvolvingTable(
            self.spark, path, "pickup_datetime", self.grain, self.aliases
        )

    @property
    def lookup(self) -> Table:
        """The lookup table mapping payment codes to names."""
        return self.table(LOOKUP.name)

    @property
    def staging(self) -> Table:
        """The staging table of cleaned trips."""
        return self.trip_table(STAGING.name)

    @property
    def report(self) -> Table:
        """The daily report table."""
        return Table(self.spark, self.path_of(REPORT.name), "pickup_date")

    def path_of(self, name: str) -> str:
        """Return the directory of the table ``schema.name``."""
        return "/".join([self.root.rstrip("/"), *name.split(".")])

    def table(self, name: str) -> Table:
        """Return an unpartitioned table."""
        return Table(self.spark, self.path_of(name))

    def trip_table(self, name: str) -> Table:
        """Return a table partitioned by pickup time."""
        return Table(self.spark, self.path_of(name), "pickup_datetime", self.grain)

    def stored_tables(self) -> list[tuple[TableSpec, Table | EvolvingTable]]:
        """Return a ``(spec, table)`` pair for each declared table that exists."""
        tables = (self.raw, self.lookup, self.staging, self.report)
        spec_table_pairs = zip((RAW, LOOKUP, STAGING, REPORT), tables)
        return [(spec, table) for spec, table in spec_table_pairs if table.exists()]

    def publish_names(self) -> None:
        """Create or replace a catalog view for each stored table, under its qualified name."""
        for spec, table in self.stored_tables():
            is_evolving = isinstance(table, EvolvingTable)
            relation = (
                table.publish()
                if is_evolving
                else publish_storage(table.path, [table], {})
            )
            publish_view(self.spark, spec.name, f"SELECT * FROM {relation}")

    def log(self, name: str) -> Table:
        """Return an append-only log table, such as "checks", "files" or "audit"."""
        return self.table(f"logs.{name}")

    def record(self, name: str, entries: DataFrame) -> None:
        """Append a small batch of ``entries`` to a log as one file, adding ``recorded_at``."""
        self.log(name).append(with_recorded_at(entries).coalesce(1))

    def record_checks(
        self,
        tables: Iterable[tuple[TableSpec, DataFrame]] = (),
        known: Iterable[CheckResult] = (),
    ) -> CheckRun:
        """Run the declared checks on ``tables`` and log them with precomputed ``known`` results.

        Failed checks are non-blocking.
        """
        results = [*collect_check_results(tables), *known]
        records = [
            {**result._asdict(), "passed": not result.violations} for result in results
        ]
        results_df = create_dataframe(
            self.spark, records, f"{CHECK_RESULT_SCHEMA}, passed boolean"
        )
        all_passed = not any(result.violations for result in results)
        self.record("checks", results_df.withColumn("all_passed", F.lit(all_passed)))
        return CheckRun(results_df, all_passed)

    def record_decisions(self, decisions: Sequence[Decision]) -> list[str]:
        """Append ``decisions`` to the audit log and return their IDs, unique within the batch."""
        numbers = random.SystemRandom().sample(
            range(16**AUDIT_ID_LENGTH), len(decisions)
        )
        ids = [f"{number:0{AUDIT_ID_LENGTH}x}" for number in numbers]
        entries = [
            {"audit_id": id_, **vars(decision)} for id_, decision in zip(ids, decisions)
        ]
        schema = (
            "audit_id string, subject string, decision string, evidence array<string>"
        )
        self.record("audit", create_dataframe(self.spark, entries, schema))
        return ids
