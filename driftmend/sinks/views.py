"""Catalog views that expose tables and queries under a qualified name without copying data.

Every named view reads a table through that table's single *storage view*. When a table gains a
schema version, only the storage view is redefined, and all dependent views pick up the change.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from driftmend.functions.columns import quoted
from driftmend.operators.schema import (
    Schema,
    to_ddl,
    fold_case,
    merge_aliases,
    union_all,
)
from driftmend.runtime import create_dataframe
from driftmend.sinks.table import Grain, Table

LAYOUT_COLUMNS = tuple(f"partition_{grain}" for grain in get_args(Grain))
"""Partition columns that views add to a table's own. Filtering on them prunes partitions."""


def publish_view(spark: SparkSession, name: str, query: str, comment: str = "") -> None:
    """Create or replace the view ``name``, given as ``schema.view``.

    The view is stored as SQL text and resolved on every query, so it includes later appends. A
    view created from a DataFrame would keep the file listing from when it was created.
    """
    schema, view = map(quoted, name.split("."))
    escaped_comment = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {schema}.{view} COMMENT '{escaped_comment}' "
        f"WITH SCHEMA EVOLUTION AS {query}"
    )


def storage_view(path: str) -> str:
    """Return the storage view name for the table at ``path``."""
    return f"storage.table_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def publish_storage(
    path: str, tables: Sequence[Table], aliases: Mapping[str, str]
) -> str:
    """Define the storage view for ``path`` as the union of ``tables`` and return its name.

    ``aliases`` are persisted in the view comment, so a writer that omits them does not drop them.
    """
    spark, name = tables[0].spark, storage_view(path)
    if spark.catalog.tableExists(name):
        aliases = {**json.loads(spark.catalog.getTable(name).description), **aliases}
    schemas = [table.schema() for table in tables]
    empty_dfs = [
        merge_aliases(create_dataframe(spark, [], to_ddl(schema)), aliases)
        for schema in schemas
    ]
    columns = union_all(empty_dfs).dtypes

    def build_column_sql(column: str, data_type: str, schema: Schema) -> str:
        candidates = [column, *[alias for alias in aliases if aliases[alias] == column]]
        sources = [
            quoted(candidate)
            for candidate in candidates
            if fold_case(candidate) in schema
        ]
        return f"CAST(coalesce({', '.join([*sources, 'NULL'])}) AS {data_type}) AS {quoted(column)}"

    def build_select_sql(table: Table, schema: Schema) -> str:
        select_exprs = [build_column_sql(*column, schema) for column in columns]
        if table.time_column:
            select_exprs.append(
                f"CAST({table.partition_column} AS DATE) AS {table.partition_column}"
            )
        return f"SELECT {', '.join(select_exprs)} FROM parquet.{quoted(table.path)}"

    query = " UNION ALL ".join(map(build_select_sql, tables, schemas))
    publish_view(spark, name, query, json.dumps(dict(aliases)))
    return name
