"""Helpers to compare Spark and DuckDB results on the same Parquet tables and to inspect plans."""

import io
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from driftmend.runtime import configured

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(name: str) -> str:
    """Return the path of a dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect(data_dir) as connection:
        columns = [row[:2] for row in connection.execute(f"DESCRIBE {sql}").fetchall()]
        expected = connection.execute(sql).fetchall()
    assert actual_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plan of every action in the block, including work upstream of a checkpoint."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: object) -> object:
            plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in (
            "checkpoint",
            "collect",
            "count",
            "isEmpty",
            "toArrow",
            "toLocalIterator",
        ):
            patch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
        yield plans


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    null_mask = [value is None for value in row]
    return (
        non_floats,
        null_mask,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
