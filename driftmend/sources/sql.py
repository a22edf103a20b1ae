"""Read-only ad-hoc SQL queries."""

import re
from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from driftmend.operators.profile import describe_schema
from driftmend.operators.schema import fold_case
from driftmend.sinks.views import LAYOUT_COLUMNS

_WHITESPACE_AND_COMMENTS = r"(?:\s|--[^\n]*|/\*.*?\*/)*+"
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
# Matches an optional DESCRIBE or EXPLAIN keyword, the statement body and any trailing semicolons.
_STATEMENT = re.compile(
    rf"{_WHITESPACE_AND_COMMENTS}(?:(?P<describe>DESC(?:RIBE)?(?:\s+TABLE)?)\b|(?P<explain>EXPLAIN)\b)?"
    rf"(?P<rest>(?:{_QUOTED}|--[^\n]*|/\*.*?\*/|[^;])*+)(?:;{_WHITESPACE_AND_COMMENTS})*",
    re.IGNORECASE | re.DOTALL,
)


class NotAQueryError(ValueError):
    """A statement is not a single, well-formed query."""


def run_query(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a single query, ``EXPLAIN query`` or ``DESCRIBE table``.

    ``:name`` markers are bound to the values in ``parameters``. ``DESCRIBE`` returns the
    ``column_name``, ``ordinal`` and ``data_type`` of each column in the table's current schema.

    The statement is wrapped in parentheses, where only a query is valid, so Spark's parser rejects
    writes, DDL and config changes. This prevents accidents but is not a sandbox for untrusted SQL.
    """
    if not (parts := _STATEMENT.fullmatch(statement)):
        raise NotAQueryError("Only a single read-only query can be run")
    arguments = dict(parameters or {})
    try:
        if parts["describe"]:
            df = spark.sql(f"(TABLE {parts['rest']}\n)", args=arguments).drop(
                *LAYOUT_COLUMNS
            )
            return describe_schema(df.toDF(*map(fold_case, df.columns)))
        return spark.sql(
            f"{parts['explain'] or ''} ({parts['rest']}\n)", args=arguments
        )
    except ParseException as error:
        raise NotAQueryError(
            f"Only a single read-only query can be run: {error}"
        ) from None
