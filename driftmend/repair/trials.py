"""Evaluate candidate repairs by comparing their output with known trips.

Mapping the wrong payment column passes every declared check and leaves revenue unchanged. It is
detectable because a load overlaps with known trips, whose values a correct repair must reproduce.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import all_of, named
from driftmend.functions.times import is_on_days
from driftmend.operators.schema import require_columns
from driftmend.plans.builds import collect_pickup_dates
from driftmend.plans.model import (
    AMOUNT_COLUMNS,
    RAW,
    STAGING,
    STAGING_INPUTS,
    TRIP_KEY,
    VERSION_ORDER,
)
from driftmend.plans.staging import to_staging_schema, is_eligible
from driftmend.run_window import RunWindow
from driftmend.runtime import checkpoint

_BASELINE_INDEX = -1


@dataclass(frozen=True)
class TrialResult:
    """Metrics from staging the load with one candidate source column."""

    staged_rows: int = 0
    null_dropoffs: int = 0
    paid_trips: int = 0
    known_trips: int = 0
    changed_trips: int = 0

    @property
    def passed(self) -> bool:
        """Whether the output has revenue, no null dropoffs, and known trips, all unchanged."""
        is_valid = self.null_dropoffs == 0 and self.paid_trips > 0
        return is_valid and self.known_trips > 0 and self.changed_trips == 0


@dataclass(frozen=True)
class RepairCase:
    """A ``load`` with possible schema drift and a known-good raw ``baseline``.

    If the load's rows were staged before the drift, a repair must reproduce that
    ``earlier_build``, and only the baseline's schema matters.
    """

    load: DataFrame
    baseline: DataFrame
    lookup: DataFrame
    window: RunWindow
    earlier_build: DataFrame | None = None

    def known_rows(self, load_df: DataFrame) -> DataFrame:
        """Return eligible baseline rows on the pickup dates of ``load_df``; no others can match."""
        eligible = is_eligible(self.window)
        on_load_dates = is_on_days(
            "pickup_datetime",
            collect_pickup_dates(load_df.filter(eligible), self.window),
        )
        return self.baseline.filter(eligible & on_load_dates)


@dataclass(frozen=True)
class TrialRun:
    """Trial ``results`` by source column, and the checkpointed trips they were computed from."""

    results: Mapping[str, TrialResult]
    winners: DataFrame

    def clean_trips(self, source_column: str) -> DataFrame:
        """Return the cleaned trips for ``source_column`` without restaging the load."""
        trips_df = _explode_by_candidate(self.winners)
        return trips_df.filter(
            F.col("candidate") == list(self.results).index(source_column)
        )


def run_trials(
    case: RepairCase, target_column: str, source_columns: Sequence[str]
) -> TrialRun:
    """Stage the load with each source column as ``target_column`` and compare with known trips.

    Intended for a few ``source_columns``. The raw rows are shuffled once regardless of how many
    there are. Nothing is published.
    """
    require_columns(
        case.load, [name for name in STAGING_INPUTS if name != target_column]
    )
    latest_df = checkpoint(_get_latest_versions(case, target_column, source_columns))
    trips_df = _explode_by_candidate(latest_df)
    if case.earlier_build is None:
        is_known = F.isnotnull("known")
        comparison_df = trips_df.withColumns(
            {
                "n_new": F.lit(1),
                "n_known": is_known.cast("int"),
                "n_changed": (
                    is_known & ~F.equal_null("known.repaired", "repaired")
                ).cast("int"),
            }
        )
    else:
        comparison_df = _compare_with_earlier_build(trips_df, case, len(source_columns))
    metrics_df = comparison_df.groupBy("candidate").agg(
        F.sum("n_new"),
        F.sum(F.when(F.isnull("dropoff_datetime"), F.col("n_new")).otherwise(0)),
        F.sum(F.when(F.col("total_amount") > 0, F.col("n_new")).otherwise(0)),
        F.sum("n_known"),
        F.sum("n_changed"),
    )
    results = {
        source_columns[index]: TrialResult(*counts)
        for index, *counts in metrics_df.collect()
    }
    return TrialRun(
        {source: results.get(source, TrialResult()) for source in source_columns},
        latest_df,
    )


def null_if_invalid(version: Column) -> Column:
    """Return a trip's latest ``version``, or null unless all of its amounts are non-negative."""
    return F.when(all_of(version[name] >= 0 for name in AMOUNT_COLUMNS), version)


def _explode_by_source(
    raw_df: DataFrame, target_column: str, source_columns: Mapping[int, str]
) -> DataFrame:
    """Emit each raw row once per source, mapped to ``target_column`` and indexed by ``reading``."""
    source_structs = [
        F.struct(
            F.lit(i).alias("reading"),
            named(source).cast(RAW.schema[target_column]).alias(target_column),
        )
        for i, source in source_columns.items()
    ]
    other_columns = [
        F.col(c).cast(RAW.schema[c]).alias(c)
        for c in STAGING_INPUTS
        if c != target_column
    ]
    return raw_df.select(*other_columns, F.inline(F.array(*source_structs)))


def _get_latest_versions(
    case: RepairCase, target_column: str, source_columns: Sequence[str]
) -> DataFrame:
    """Return the latest version of each trip in the load, for the baseline and for each source.

    The missing column may be part of the trip key, so rows are exploded once per source. Partial
    aggregation recombines rows that share a key before the shuffle.
    """
    load_df = _explode_by_source(
        case.load, target_column, dict(enumerate(source_columns))
    ).filter(is_eligible(case.window))
    baseline_df = _explode_by_source(
        case.known_rows(load_df), target_column, {_BASELINE_INDEX: target_column}
    )
    version = F.struct(*VERSION_ORDER, F.col(target_column).alias("repaired"))

    def get_latest_version(index: int) -> Column:
        return null_if_invalid(F.max(F.when(F.col("reading") == index, version)))

    candidate_versions = F.array(
        *map(get_latest_version, range(len(source_columns)))
    ).alias("tried")
    trips_df = (
        load_df.union(baseline_df)
        .groupBy(*TRIP_KEY)
        .agg(get_latest_version(_BASELINE_INDEX).alias("known"), candidate_versions)
    )
    return trips_df.filter(F.exists("tried", F.isnotnull))


def _explode_by_candidate(latest_df: DataFrame) -> DataFrame:
    trips_df = latest_df.select(
        "*", F.posexplode("tried").alias("candidate", "version")
    )
    return trips_df.filter(F.isnotnull("version")).select(
        "candidate", "known", *TRIP_KEY, "version.*"
    )


def _compare_with_earlier_build(
    trips_df: DataFrame, case: RepairCase, n_candidates: int
) -> DataFrame:
    """Count every row of the earlier build as known, and as changed unless reproduced exactly."""
    staged_df = to_staging_schema(trips_df, case.lookup, "candidate")
    earlier_df = case.earlier_build.withColumn("candidate", F.lit(_BASELINE_INDEX))
    row_counts = [
        F.count_if(F.col("candidate") == i)
        for i in range(_BASELINE_INDEX, n_candidates)
    ]
    return (
        staged_df.unionByName(earlier_df)
        .groupBy(*STAGING.schema)
        .agg(row_counts[0].alias("n_known"), F.array(*row_counts[1:]).alias("copies"))
        .select("*", F.posexplode("copies").alias("candidate", "n_new"))
        .withColumn(
            "n_changed", F.greatest(F.col("n_known") - F.col("n_new"), F.lit(0))
        )
    )
