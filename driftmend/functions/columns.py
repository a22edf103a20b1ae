"""Helpers for quoting column names and combining boolean conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name. Use for names that come from a source schema."""
    return F.col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)
