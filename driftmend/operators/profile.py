"""Exact column profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import named
from driftmend.operators.schema import group_columns_by_type, is_numeric, union_all
from driftmend.runtime import create_dataframe

# Type categories with min/max statistics, mapped to the output type of those statistics.
BOUND_TYPES = {"number": "double", "time": "timestamp_ntz", "text": "string"}


def melt(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, keeping ``id_cols``."""
    return df.unpivot(
        list(map(named, id_cols)), list(map(named, columns)), "column_name", "value"
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the schema as rows of ``column_name``, ``ordinal`` (1-based) and ``data_type``."""
    records = [
        {"column_name": name, "ordinal": ordinal, "data_type": data_type}
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "column_name string, ordinal int, data_type string"
    return create_dataframe(df.sparkSession, records, schema)


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``n_null`` per group and ``column_name``. Supports streaming input."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(named(name).isNull()).alias("n_null"),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*counts).alias("counts"))
        .select(*by, F.inline("counts"))
    )


def profile_groups(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, ``n_distinct``, min and max per group and ``column_name``.

    Each column fills the ``min_`` and ``max_`` pair for its type category: number, time or text.
    Each column is read once and pre-aggregated to value counts before the shuffle.
    """

    def profile_columns(data_type: str, names: Sequence[str]) -> DataFrame:
        value_counts = melt(df, by, names).groupBy(*by, "column_name", "value").count()
        return value_counts.groupBy(*by, "column_name").agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias(
                "n_null"
            ),
            F.count("value").alias("n_distinct"),
            *_build_min_max_aggs(data_type),
        )

    return union_all(
        profile_columns(*group) for group in group_columns_by_type(df, columns).items()
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Join :func:`describe_schema` to the column profiles. Empty tables still list all columns."""
    profiles = describe_schema(df).join(
        profile_groups(df, df.columns), "column_name", "left"
    )
    return profiles.fillna(0, ["n_rows", "n_null", "n_distinct"])


def _get_type_category(data_type: str) -> str | None:
    if is_numeric(data_type):
        return "number"
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return "time"
    return "text" if data_type == "string" else None


def _build_min_max_aggs(data_type: str) -> list[Column]:
    aggs = []
    for category, bound_type in BOUND_TYPES.items():
        for stat, agg_fn in (("min", F.min), ("max", F.max)):
            bound = (
                agg_fn("value")
                if category == _get_type_category(data_type)
                else F.lit(None)
            )
            aggs.append(bound.cast(bound_type).alias(f"{stat}_{category}"))
    return aggs
