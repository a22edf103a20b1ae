"""Date and ``timestamp_ntz`` expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(column), "month")


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Return whether a timestamp or date falls on one of ``days``.

    Includes a redundant range predicate to enable data skipping during scans.
    """
    if not days:
        return F.lit(False)
    earliest = timestamp_literal(datetime.combine(min(days), time.min))
    latest = timestamp_literal(datetime.combine(max(days), time.max))
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    in_range = F.col(column).cast("timestamp_ntz").between(earliest, latest)
    return in_range & F.expr(f"CAST({column} AS DATE) IN ({date_literals})")


def minutes_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    seconds = (F.col(end) - F.col(start)).cast("decimal(20, 6)").cast("double")
    return seconds / 60
