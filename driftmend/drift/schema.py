"""Detect schema drift in column names and types by comparing two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftmend.functions.numbers import (
    PLAIN_NUMBER_PATTERN,
    round_fraction,
    safe_divide,
)
from driftmend.operators.profile import count_nulls, describe_schema, melt
from driftmend.operators.schema import (
    Schema,
    group_columns_by_type,
    fold_case,
    is_numeric,
    find_missing_columns,
    get_column_types,
    union_all,
)
from driftmend.runtime import create_dataframe

RENAME_SCORE_SCHEMA = "old_column string, new_column string, score double"
CAST_AUDIT_SCHEMA = (
    "column_name string, n_null bigint, n_convertible bigint, n_failed bigint, "
    "commonest_failure string, lossless boolean"
)


def compare_schemas(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Classify each column of either table as "missing", "added", "retyped" or "unchanged".

    Returns ``column_name``, ``drift_kind``, ``old_type`` and ``new_type`` without scanning data.
    """
    old_types = get_column_types(baseline)
    new_types = get_column_types(current)
    types_df = create_dataframe(
        baseline.sparkSession,
        [
            {
                "column_name": c,
                "old_type": old_types.get(c),
                "new_type": new_types.get(c),
            }
            for c in old_types | new_types
        ],
        "column_name string, old_type string, new_type string",
    )
    drift_kind = (
        F.when(F.isnull("new_type"), "missing")
        .when(F.isnull("old_type"), "added")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
        .otherwise("unchanged")
    )
    return types_df.select(
        "column_name", drift_kind.alias("drift_kind"), "old_type", "new_type"
    )


def schema_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return the result of :func:`compare_schemas` with null counts for both tables.

    An otherwise unchanged column that has nulls only in ``current`` is "newly_nullable".
    """

    def get_null_counts(df: DataFrame, alias: str) -> DataFrame:
        counts = count_nulls(df, list(get_column_types(df)))
        return counts.select("column_name", F.col("n_null").alias(alias))

    drift_kind = F.col("drift_kind")
    is_newly_nullable = (
        (drift_kind == "unchanged")
        & (F.col("old_nulls") == 0)
        & (F.col("new_nulls") > 0)
    )
    return (
        compare_schemas(baseline, current)
        .join(get_null_counts(baseline, "old_nulls"), "column_name", "left")
        .join(get_null_counts(current, "new_nulls"), "column_name", "left")
        .withColumn(
            "drift_kind",
            F.when(is_newly_nullable, "newly_nullable").otherwise(drift_kind),
        )
    )


def score_rename_candidates(
    baseline: DataFrame,
    current: DataFrame,
    min_score: float = 0.8,
    min_margin: float = 0.1,
) -> DataFrame:
    """Score each missing column against each added column of the same type.

    ``score`` is the overlap of the two value distributions, from 0 to 1, counting null as a value.
    Low-cardinality code columns look alike, so the best match is ``accepted`` only if it reaches
    ``min_score`` and exceeds the second best by at least ``min_margin``.
    """
    missing = group_columns_by_type(
        baseline, find_missing_columns(current, baseline.columns)
    )
    added = group_columns_by_type(
        current, find_missing_columns(baseline, current.columns)
    )
    scores = [create_dataframe(baseline.sparkSession, [], RENAME_SCORE_SCHEMA)]
    if shared_types := [data_type for data_type in missing if data_type in added]:
        row_counts = baseline.count(), current.count()
        scores = [
            _compute_distribution_overlaps(
                baseline, current, missing[t], added[t], *row_counts
            )
            for t in shared_types
        ]

    window = Window.partitionBy("old_column").orderBy(F.desc("score"), "new_column")
    score = F.col("score")
    rank = F.row_number().over(window)
    meets_margin = F.coalesce(
        round_fraction(score - F.lead(score).over(window)) >= min_margin, F.lit(True)
    )
    is_accepted = (rank == 1) & (round_fraction(score) >= min_score) & meets_margin
    return union_all(scores).withColumns({"place": rank, "accepted": is_accepted})


def audit_casts(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Count null, castable and uncastable values in columns that changed from numeric to string."""
    old_types = get_column_types(baseline)
    retyped_columns = [
        name
        for name, data_type in current.dtypes
        if data_type == "string" and is_numeric(old_types.get(fold_case(name), ""))
    ]
    if not retyped_columns:
        return create_dataframe(current.sparkSession, [], CAST_AUDIT_SCHEMA)

    value, count = F.col("value"), F.col("count")
    is_castable = value.rlike(PLAIN_NUMBER_PATTERN)
    value_counts = (
        melt(current, [], retyped_columns).groupBy("column_name", "value").count()
    )
    cast_stats = value_counts.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), count)).alias("n_null"),
        F.sum(F.when(is_castable, count)).alias("n_convertible"),
        F.sum(F.when(~is_castable, count)).alias("n_failed"),
        F.min(F.when(~is_castable, F.struct(-count, value)))["value"].alias(
            "commonest_failure"
        ),
    )
    columns_df = (
        describe_schema(current)
        .filter(F.col("column_name").isin(retyped_columns))
        .select("column_name")
    )
    return (
        columns_df.join(cast_stats, "column_name", "left")
        .fillna(0)
        .withColumn("lossless", F.col("n_failed") == 0)
    )


def find_uncastable_columns(df: DataFrame, schema: Schema) -> list[str]:
    """Return the columns of ``df`` with values that cannot be cast to their type in ``schema``."""
    failure_exprs = [
        F.bool_or(
            F.isnotnull(name) & F.col(name).try_cast(schema[name]).isNull()
        ).alias(name)
        for name, data_type in get_column_types(df).items()
        if schema.get(name, data_type) != data_type
    ]
    failure_flags = df.agg(*failure_exprs).first().asDict() if failure_exprs else {}
    return [name for name, has_failure in failure_flags.items() if has_failure]


def propose_column_mapping(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Map each baseline column to its source in ``current``, as input for ``conform_to_schema``.

    ``action`` is "keep", "cast", "rename" or "absent". An added column that matches several missing
    columns is left unmapped. ``lost_values`` counts the strings that would become null when cast
    back to a numeric type.
    """
    renames = (
        score_rename_candidates(baseline, current)
        .filter("accepted")
        .groupBy("new_column")
        .agg(F.min("old_column").alias("column_name"), F.count("*").alias("claims"))
        .filter(F.col("claims") == 1)
    )
    cast_audit = audit_casts(baseline, current).withColumnRenamed(
        "column_name", "namesake"
    )
    current_columns = {
        fold_case(name): (name, data_type) for name, data_type in current.dtypes
    }
    records = []
    for name, data_type in baseline.dtypes:
        matched_name, new_type = current_columns.get(fold_case(name), (None, None))
        records.append(
            {
                "column_name": name,
                "namesake": matched_name,
                "same": new_type == data_type,
            }
        )

    action = (
        F.when(F.col("same"), "keep")
        .when(F.isnotnull("namesake"), "cast")
        .when(F.isnotnull("new_column"), "rename")
        .otherwise("absent")
    )
    schema = "column_name string, namesake string, same boolean"
    return (
        create_dataframe(baseline.sparkSession, records, schema)
        .join(renames, "column_name", "left")
        .join(cast_audit, "namesake", "left")
        .select(
            "column_name",
            F.coalesce("namesake", "new_column").alias("source_column"),
            action.alias("action"),
            F.coalesce("n_failed", F.lit(0)).alias("lost_values"),
        )
    )


def _compute_distribution_overlaps(
    baseline: DataFrame,
    current: DataFrame,
    missing_columns: Sequence[str],
    added_columns: Sequence[str],
    n_old: int,
    n_new: int,
) -> DataFrame:
    """Count values in all columns at once, then compute each column pair's histogram intersection.

    Frequencies use a common denominator and are summed as integers, so equal scores tie exactly.
    """
    count_aliases = {
        name: f"n_{index}"
        for index, name in enumerate([*missing_columns, *added_columns])
    }
    value_counts = (
        melt(baseline, [], missing_columns)
        .union(melt(current, [], added_columns))
        .groupBy("value")
        .agg(
            *[
                F.count_if(F.col("column_name") == name).alias(count_aliases[name])
                for name in count_aliases
            ]
        )
    )

    def scale_count(name: str, factor: int) -> Column:
        return F.col(count_aliases[name]).cast("decimal(18, 0)") * factor

    def score_pair(old_column: str, new_column: str) -> Column:
        overlap = F.sum(
            F.least(scale_count(old_column, n_new), scale_count(new_column, n_old))
        ).cast("double")
        return F.struct(
            F.lit(old_column).alias("old_column"),
            F.lit(new_column).alias("new_column"),
            safe_divide(overlap, F.lit(float(n_old * n_new))).alias("score"),
        )

    pairs = F.array(
        *[score_pair(old, new) for old in missing_columns for new in added_columns]
    )
    return value_counts.agg(pairs.alias("pairs")).select(F.inline("pairs"))
