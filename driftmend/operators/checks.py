"""Data quality checks and the table specs that declare them.

Only ``not_null`` and primary key checks reject nulls; all other checks treat them as undecided.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import any_of
from driftmend.operators.schema import Schema, union_all

CHECK_RESULT_SCHEMA = (
    "table_name string, column_name string, check_name string, violations bigint"
)


class CheckResult(NamedTuple):
    """The violation count for one check on a table."""

    table_name: str
    column_name: str | None
    check_name: str
    violations: int


class CheckFailedError(ValueError):
    """Raised when rows fail a check that must pass before they are written."""


@dataclass(frozen=True)
class RowCheck:
    """A row-level predicate. ``holds`` builds it lazily, so declaring it needs no SparkSession."""

    name: str
    column: str | None
    holds: Callable[[], Column]


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness constraint on a column."""

    column: str


Check = RowCheck | UniqueCheck


@dataclass(frozen=True)
class TableSpec:
    """A table's expected schema and constraints. The stored table may have additional columns."""

    name: str
    schema: Schema
    checks: Sequence[Check] = ()
    primary_key: Sequence[str] = ()


def not_null(column: str) -> RowCheck:
    """Require non-null values. Empty strings pass."""
    return RowCheck("not_null", column, lambda: F.isnotnull(column))


def positive(column: str) -> RowCheck:
    """Require values greater than zero."""
    return RowCheck("positive", column, lambda: F.col(column) > 0)


def non_negative(column: str) -> RowCheck:
    """Require values greater than or equal to zero."""
    return RowCheck("non_negative", column, lambda: F.col(column) >= 0)


def accepted_values(column: str, values: Collection[object]) -> RowCheck:
    """Require an exact match with one of ``values``."""
    return RowCheck("accepted_values", column, lambda: F.col(column).isin(*values))


def custom(name: str, condition: str) -> RowCheck:
    """Define a business rule as a SQL condition over any of the row's columns."""
    return RowCheck(name, None, lambda: F.expr(condition))


def unique(column: str) -> UniqueCheck:
    """Require non-null values to be unique."""
    return UniqueCheck(column)


def summarize_checks(
    df: DataFrame, checks: Sequence[RowCheck], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all ``checks`` in a single scan, grouped by ``group_cols``.

    Returns ``column_name``, ``check_name``, ``n_rows``, ``violations``, ``undecided`` (rows where
    the predicate is null) and ``passed``.
    """
    check_metrics = [
        F.struct(
            F.lit(check.column).cast("string").alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.count("*").alias("n_rows"),
            F.count_if(~check.holds()).alias("violations"),
            F.count_if(check.holds().isNull()).alias("undecided"),
        )
        for check in checks
    ]
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*check_metrics).alias("tallies"))
        .select(*group_cols, F.inline("tallies"))
        .withColumn("passed", F.col("violations") == 0)
    )


def summarize_uniqueness(df: DataFrame, column: str) -> DataFrame:
    """Return the column's ``n_values``, ``n_distinct``, ``violations`` and ``passed`` as one row."""
    violations = F.count(column) - F.count_distinct(column)
    return df.agg(
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.count(column).alias("n_values"),
        F.count_distinct(column).alias("n_distinct"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
    )


def run_checks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per declared check, with its ``violations`` and whether it ``passed``.

    Row checks share a single scan filtered to violating rows, so predicate pushdown can use Parquet
    statistics to skip row groups with no violations.
    """
    if not spec.checks:
        raise ValueError(f"{spec.name} declares no checks")
    summaries = [
        summarize_uniqueness(df, check.column)
        for check in spec.checks
        if isinstance(check, UniqueCheck)
    ]
    if row_checks := [check for check in spec.checks if isinstance(check, RowCheck)]:
        summaries.append(
            summarize_checks(df.filter(violates_any(row_checks)), row_checks)
        )
    return union_all(summaries).select(
        F.lit(spec.name).alias("table_name"),
        "column_name",
        "check_name",
        "violations",
        "passed",
    )


def collect_check_results(
    tables: Iterable[tuple[TableSpec, DataFrame]],
) -> list[CheckResult]:
    """Run the declared checks for several tables in one job.

    Avoids counting violations with an ``Observation`` during the write: in Spark 4.1, a session
    that has used one can no longer apply a newly fitted Spark ML classifier.
    """
    results = [run_checks(df, spec).drop("passed") for spec, df in tables]
    return (
        [CheckResult(*row) for row in union_all(results).collect()] if results else []
    )


def enforce_checks(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`CheckFailedError` if ``df`` fails any declared check."""
    if not spec.checks:
        return
    failures = [
        f"{row.check_name}({row.column_name}) has {row.violations} violations"
        for row in run_checks(df, spec).collect()
        if not row.passed
    ]
    if failures:
        raise CheckFailedError(f"{spec.name}: {'; '.join(failures)}")


def violates_any(checks: Sequence[RowCheck]) -> Column:
    """Return a predicate that is true if a row violates any check, and false or null otherwise."""
    return any_of(~check.holds() for check in checks)


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return key values that are duplicated or contain a null. An empty result means a valid key."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "is_repeated": F.col("n_rows") > 1,
                "has_null": any_of(map(F.isnull, keys)),
            }
        )
        .filter(F.col("is_repeated") | F.col("has_null"))
    )


def find_unaccepted_values(
    df: DataFrame,
    accepted_by_column: Mapping[str, Collection[object] | DataFrame],
    load_time_col: str,
) -> DataFrame:
    """Return each ``bad_value`` per column, with its ``violations`` count and ``first_load`` time.

    Accepted values are given as a collection or as the first column of a DataFrame.
    """

    def find_column_violations(
        column: str, accepted: Collection[object] | DataFrame
    ) -> DataFrame:
        value_counts = (
            df.filter(F.isnotnull(column))
            .groupBy(F.col(column).alias("bad_value"))
            .agg(
                F.count("*").alias("violations"),
                F.min(load_time_col).alias("first_load"),
            )
        )
        if isinstance(accepted, DataFrame):
            value_counts = value_counts.join(
                accepted.select(accepted[0].alias("bad_value")), "bad_value", "anti"
            )
        else:
            value_counts = value_counts.filter(
                ~accepted_values("bad_value", accepted).holds()
            )
        return value_counts.select(
            F.lit(column).alias("column_name"),
            F.col("bad_value").cast("string"),
            "violations",
            "first_load",
        )

    return union_all(
        find_column_violations(column, accepted)
        for column, accepted in accepted_by_column.items()
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
