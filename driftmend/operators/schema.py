"""Column renaming, casting and schema alignment. Name matching is ASCII case-insensitive."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import named, quoted
from driftmend.functions.numbers import PLAIN_NUMBER_PATTERN

Schema = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+")


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]) -> None:
        super().__init__(
            f"Missing column {', '.join(missing)}; the table has {', '.join(available)}"
        )
        self.missing = tuple(missing)


def fold_case(name: str) -> str:
    """Lowercase the ASCII letters of a column name for case-insensitive comparison."""
    return name.translate(_ASCII_LOWER)


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``PULocationID`` to ``pu_location_id``."""
    return _WORD_BOUNDARY.sub("_", name).lower()


def is_numeric(data_type: str) -> bool:
    """Return whether ``data_type`` is a numeric Spark SQL type."""
    return data_type in INTEGER_TYPES + FLOAT_TYPES or data_type.startswith("decimal")


def to_ddl(schema: Schema) -> str:
    """Format ``schema`` as a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return the data types of ``df``, keyed by case-folded column name."""
    return {fold_case(name): data_type for name, data_type in df.dtypes}


def group_columns_by_type(
    df: DataFrame, columns: Iterable[str]
) -> dict[str, list[str]]:
    """Group ``columns`` by data type, so that each group can be unpivoted without a cast."""
    types = get_column_types(df)
    groups = defaultdict(list)
    for name in columns:
        groups[types[fold_case(name)]].append(name)
    return dict(groups)


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the ``required`` columns that are missing from ``df``."""
    available = get_column_types(df)
    return [name for name in required if fold_case(name) not in available]


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required`` columns that are missing."""
    if missing := find_missing_columns(df, required):
        raise MissingColumnsError(missing, df.columns)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring missing ones. Raise ``ValueError`` on a name collision."""
    targets = {fold_case(old): new for old, new in renames.items()}
    names = [targets.get(fold_case(name), name) for name in df.columns]
    if duplicates := [
        name for name, n in Counter(map(fold_case, names)).items() if n > 1
    ]:
        raise ValueError(
            f"Renaming would give several columns the name {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def merge_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename aliases to their canonical names. If both exist, coalesce them, canonical first."""
    for alias, name in aliases.items():
        if find_missing_columns(df, [alias, name]):
            df = rename_columns(df, {alias: name})
        else:
            df = df.withColumn(name, F.coalesce(named(name), named(alias))).drop(alias)
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    Missing columns are filled with null. Numeric types are widened, and a column that is a string
    in any input is cast to string in all of them, so that no value is lost.
    """
    dfs = list(dfs)
    schemas = [get_column_types(df) for df in dfs]
    string_cols = {
        name for schema in schemas for name in schema if schema[name] == "string"
    }

    def align_types(df: DataFrame, schema: Schema) -> DataFrame:
        cols_to_cast = [
            name for name in schema if name in string_cols and schema[name] != "string"
        ]
        casts = {name: named(name).cast("string") for name in cols_to_cast}
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, dfs, schemas),
    )


def widen_types(df: DataFrame, schema: Schema) -> DataFrame:
    """Upcast narrower numeric and void columns to match ``schema``; leave the rest unchanged."""
    widenings = {"bigint": INTEGER_TYPES, "double": INTEGER_TYPES + FLOAT_TYPES}
    casts = {
        name: named(name).cast(schema[name])
        for name, source_type in get_column_types(df).items()
        if schema.get(name, source_type) != source_type
        and (source_type == "void" or source_type in widenings.get(schema[name], ()))
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    mapping: Mapping[str, str] | None = None,
    required: Collection[str] = (),
) -> DataFrame:
    """Select, rename and cast the columns of ``df`` to match ``schema`` exactly.

    ``mapping`` maps target columns to source columns where the names differ. Failed casts and
    missing columns become null, and columns not in ``schema`` are dropped. Raises an error if a
    ``required`` column has no source or a mapped source column is missing.
    """
    mapping = mapping or {}
    if undeclared := [name for name in mapping if name not in schema]:
        raise ValueError(f"The mapping fills undeclared column {', '.join(undeclared)}")
    sources = {name: mapping.get(name, name) for name in schema}
    require_columns(
        df, [sources[name] for name in schema if name in {*required, *mapping}]
    )
    types = get_column_types(df)
    return df.select(
        [
            _try_cast_column(source, types.get(fold_case(source)), schema[name]).alias(
                name
            )
            for name, source in sources.items()
        ]
    )


def _try_cast_column(source: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    value = named(source)
    if source_type == "string" and is_numeric(target_type):
        # Strip an all-zero fractional part so that "2.0" casts to an integer but "2.5" does not.
        value = F.when(
            value.rlike(PLAIN_NUMBER_PATTERN), F.regexp_replace(value, r"\.0+ *\z", "")
        )
    return value.try_cast(target_type)
