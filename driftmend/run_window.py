"""The half-open time range that a run processes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftmend.functions.times import timestamp_literal

DateTimeLike = str | date | datetime


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load times are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_datetime(value: DateTimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a datetime. Dates map to midnight."""
    if isinstance(value, str):
        return datetime.fromisoformat(value)
    return value if isinstance(value, datetime) else datetime.combine(value, time())


def next_month(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


@dataclass(frozen=True)
class RunWindow:
    """A timezone-naive range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError("Window bounds must not have a time zone")
        if self.start >= self.end:
            raise ValueError(f"A window must start before it ends, unlike {self}")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def of(cls, start: DateTimeLike, end: DateTimeLike) -> RunWindow:
        """Create a window from two dates, datetimes or ISO strings."""
        return cls(as_datetime(start), as_datetime(end))

    @classmethod
    def month(cls, day: date) -> RunWindow:
        """Create a window for the calendar month containing ``day``."""
        return cls.of(day.replace(day=1), next_month(day))

    def contains(self, column: str) -> Column:
        """Return a filter for ``column`` in the window that supports Parquet predicate pushdown."""
        value = F.col(column).cast("timestamp_ntz")
        return (value >= timestamp_literal(self.start)) & (
            value < timestamp_literal(self.end)
        )

    def days(self) -> list[date]:
        """Return every calendar day that overlaps the window."""
        first_day = self.start.date()
        last_day = (self.end - timedelta.resolution).date()
        return [
            first_day + timedelta(days=n)
            for n in range((last_day - first_day).days + 1)
        ]

    def whole_days(self) -> RunWindow:
        """Return the window expanded to day boundaries at both ends."""
        days = self.days()
        return RunWindow.of(days[0], days[-1] + timedelta(days=1))

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the window."""
        return sorted({day.replace(day=1) for day in self.days()})

    def whole_months(self) -> RunWindow:
        """Return the window expanded to month boundaries at both ends."""
        months = self.months()
        return RunWindow.of(months[0], next_month(months[-1]))

    def by_month(self) -> list[RunWindow]:
        """Split the window at month boundaries; the first and last may be partial months."""
        months = map(RunWindow.month, self.months())
        return [
            RunWindow(max(m.start, self.start), min(m.end, self.end)) for m in months
        ]
