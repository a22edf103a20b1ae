"""Detect value-level drift with no schema change: null rates, units, code mappings and clock shifts.

Tables are compared per group, because a change in one source is masked in the overall aggregate.
A null in ``by`` forms its own group, and only groups present in both tables are reported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true
from driftmend.functions.numbers import round_fraction, safe_divide
from driftmend.operators.diff import count_rows_by_side, union_old_and_new
from driftmend.operators.joins import enrich_with_lookup, join_null_safe
from driftmend.operators.profile import count_nulls, melt
from driftmend.operators.quantiles import compute_exact_medians, compute_running_totals
from driftmend.operators.schema import group_columns_by_type, union_all

HOURS_PER_DAY = 24
CANDIDATE_HOUR_SHIFTS = range(-11, 13)


def detect_label_shift(
    baseline: DataFrame,
    current: DataFrame,
    code_column: str,
    lookup: DataFrame,
    default_label: str,
    max_change: float = 0.18,
) -> DataFrame:
    """Compare row counts, row shares and unmatched code counts per label between the two tables.

    ``lookup`` has two columns, a code and its label. A label is flagged ``needs_human`` if its
    share changed by at least ``max_change`` relative to the baseline share.
    """
    lookup_key, label_column = lookup.columns
    code_counts = count_rows_by_side(
        union_old_and_new(baseline, current, [code_column]), [code_column]
    )
    is_unmatched = F.isnotnull(code_column) & F.isnull(lookup_key)
    label_stats = (
        enrich_with_lookup(
            code_counts, lookup, code_column, lookup_key, {label_column: default_label}
        )
        .groupBy(label_column)
        .agg(
            F.sum("n_old").alias("old_rows"),
            F.sum("n_new").alias("new_rows"),
            safe_divide(F.sum("n_old"), F.lit(baseline.count())).alias("old_share"),
            safe_divide(F.sum("n_new"), F.lit(current.count())).alias("new_share"),
            F.sum(F.when(is_unmatched, F.col("n_old")).otherwise(0)).alias(
                "old_unmatched"
            ),
            F.sum(F.when(is_unmatched, F.col("n_new")).otherwise(0)).alias(
                "new_unmatched"
            ),
        )
    )
    relative_change = F.try_divide(
        F.abs(F.col("new_share") - F.col("old_share")), F.col("old_share")
    )
    return label_stats.withColumn(
        "needs_human", ~is_true(round_fraction(relative_change) < max_change)
    )


def compute_positive_medians(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact ``old_median`` and ``new_median`` of positive values; null if a side has none."""
    keys = [*by, "column_name"]
    values = melt(
        union_old_and_new(baseline, current, [*by, *columns]), [*by, "is_new"], columns
    )
    medians = compute_exact_medians(
        values.filter(F.col("value") > 0), [*keys, "is_new"], "value"
    )
    return _pivot_old_new(medians, keys, F.col("median"), "median")


def detect_null_and_scale_drift(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    max_null_rate_increase: float = 0.1,
    max_scale: float = 2.0,
) -> DataFrame:
    """Compare null rates and exact medians of positive values per group and ``column_name``.

    ``nulls_drifted`` is true if the null rate rose by more than ``max_null_rate_increase``.
    ``scale_drifted`` is true if one median is more than ``max_scale`` times the other.
    """
    combined = union_old_and_new(baseline, current, [*by, *columns])
    keys = [*by, "column_name"]
    null_counts = count_nulls(combined, columns, [*by, "is_new"])
    null_rates = _pivot_old_new(
        null_counts, keys, F.col("n_null") / F.col("n_rows"), "null_rate"
    )
    null_rates = null_rates.dropna(subset=["old_null_rate", "new_null_rate"])
    old_median = F.col("old_median")
    new_median = F.col("new_median")
    null_rate_increase = round_fraction(F.col("new_null_rate") - F.col("old_null_rate"))
    medians = compute_positive_medians(baseline, current, by, columns)
    return join_null_safe(null_rates, medians, keys, "left").withColumns(
        {
            "nulls_drifted": null_rate_increase > max_null_rate_increase,
            "scale_drifted": is_true(
                (new_median > max_scale * old_median)
                | (old_median > max_scale * new_median)
            ),
        }
    )


def compute_categorical_drift(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Measure the change in value distribution per group and ``column_name``.

    ``share_distance`` is the total variation distance, from 0 to 1, treating null as a category.
    ``new_values`` and ``lost_values`` count the distinct values found on only one side.
    """
    combined = union_old_and_new(baseline, current, [*by, *columns])
    keys = [*by, "column_name"]
    counts = union_all(
        count_rows_by_side(
            melt(combined, [*by, "is_new"], names), [*keys, "value"]
        ).drop("value")
        for names in group_columns_by_type(combined, columns).values()
    )
    totals = (
        count_rows_by_side(combined, by)
        .toDF(*by, "old_total", "new_total")
        .filter((F.col("old_total") > 0) & (F.col("new_total") > 0))
    )
    share_diff = F.abs(
        F.col("n_old") / F.col("old_total") - F.col("n_new") / F.col("new_total")
    )
    return (
        join_null_safe(counts, totals, by)
        .groupBy(*keys)
        .agg(
            F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("share_distance"),
            F.count_if(F.col("n_old") == 0).alias("new_values"),
            F.count_if(F.col("n_new") == 0).alias("lost_values"),
        )
    )


def compute_ks_distances(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic per group and ``column_name``.

    ``ks_distance`` is the maximum absolute difference between the empirical CDFs of the
    ``n_old`` baseline and ``n_new`` current non-null values.
    """
    keys = [*by, "column_name"]
    values = melt(
        union_old_and_new(baseline, current, [*by, *columns]), [*by, "is_new"], columns
    )
    counts = count_rows_by_side(values.filter(F.isnotnull("value")), [*keys, "value"])
    n_old = F.col("n_old_total")
    n_new = F.col("n_new_total")
    cdf_diff = F.abs(F.col("n_old_upto") / n_old - F.col("n_new_upto") / n_new)
    return (
        compute_running_totals(counts, keys, ["n_old", "n_new"])
        .filter((n_old > 0) & (n_new > 0))
        .groupBy(*keys, n_old.alias("n_old"), n_new.alias("n_new"))
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )


def detect_clock_shifts(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], time_column: str
) -> DataFrame:
    """Estimate the shift in each group's hour-of-day distribution; positive if ``current`` is later.

    ``shift_hours`` maximizes the circular cross-correlation of the hourly counts. Ties go to the
    smallest absolute shift, then the positive one. ``overlap_before`` and ``overlap_after`` are
    the overlap of the two distributions, from 0 to 1, before and after applying the shift.
    """
    hours = (
        union_old_and_new(baseline, current, [*by, time_column])
        .filter(F.isnotnull(time_column))
        .withColumn("hour", F.hour(time_column))
    )
    histograms = (
        count_rows_by_side(hours, [*by, "hour"])
        .groupBy(*by)
        .agg(
            F.sum("n_old").alias("n_old"),
            F.sum("n_new").alias("n_new"),
            F.sort_array(F.collect_list(F.struct("hour", "n_old"))).alias("old_hours"),
            F.map_from_entries(F.collect_list(F.struct("hour", "n_new"))).alias(
                "new_by_hour"
            ),
        )
        .filter((F.col("n_old") > 0) & (F.col("n_new") > 0))
    )

    shift = F.col("shift_hours")
    old_count = F.col("old.n_old")
    new_count = F.coalesce(
        F.col("new_by_hour")[F.pmod(F.col("old.hour") + shift, HOURS_PER_DAY)], F.lit(0)
    )
    shift_scores = (
        histograms.withColumn(
            "shift_hours", F.explode(F.lit(list(CANDIDATE_HOUR_SHIFTS)))
        )
        .withColumn("old", F.explode("old_hours"))
        .groupBy(*by, "n_old", "n_new", "shift_hours")
        .agg(
            # The product of two hourly counts can overflow a bigint.
            F.sum(old_count.cast("decimal(18, 0)") * new_count).alias("correlation"),
            F.sum(
                F.least(old_count / F.col("n_old"), new_count / F.col("n_new"))
            ).alias("overlap"),
        )
    )
    sort_key = F.struct("correlation", -F.abs(shift), shift)
    return shift_scores.groupBy(*by, "n_old", "n_new").agg(
        F.max_by(shift, sort_key).alias("shift_hours"),
        F.max(F.when(shift == 0, F.col("overlap"))).alias("overlap_before"),
        F.max_by("overlap", sort_key).alias("overlap_after"),
    )


def detect_code_remaps(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    code_column: str,
    min_share: float = 0.8,
    z_threshold: float = 2.0,
) -> DataFrame:
    """Infer the previous code for each ``new_code`` from records that have a code in both tables.

    ``old_code`` is the most frequent baseline code among its ``n_records`` (the smallest on ties),
    and ``share`` is the fraction of those records that had it. If several new codes map to the same
    old code, only the one with the most supporting records is a remap candidate.

    A group's candidates are marked ``remapped`` all together or not at all. The resulting mapping
    must be one-to-one and agree with at least ``min_share`` of the candidates' records. Agreement
    must also exceed 50% by more than ``z_threshold`` standard deviations, since a few records may
    be ordinary corrections. A code that maps to another but is not remapped is ``undecided``.
    """
    columns = list(dict.fromkeys([*keys, *by, *order_by, code_column]))
    version = F.struct(*dict.fromkeys([*order_by, code_column]))
    transition_counts = (
        union_old_and_new(baseline, current, columns)
        .filter(F.isnotnull(code_column))
        .groupBy(*dict.fromkeys([*keys, *by]))
        .agg(
            F.max(F.when(~F.col("is_new"), version))[code_column].alias("old_code"),
            F.max(F.when(F.col("is_new"), version))[code_column].alias("new_code"),
        )
        .dropna(subset=["old_code", "new_code"])
        .groupBy(*by, "new_code", "old_code")
        .count()
    )
    # A current code with no matched records maps to itself, so no other code can be merged into it.
    current_codes = (
        current.filter(F.isnotnull(code_column)).select(*by, code_column).distinct()
    )
    mappings = (
        transition_counts.union(
            current_codes.select(*by, code_column, code_column, F.lit(0))
        )
        .groupBy(*by, "new_code")
        .agg(
            F.min_by("old_code", F.struct(-F.col("count"), "old_code")).alias(
                "old_code"
            ),
            F.sum("count").alias("n_records"),
            F.max("count").alias("n_agreeing"),
        )
    )

    group_window = Window.partitionBy(*by)
    old_code_window = Window.partitionBy(*by, "old_code")
    is_changed = F.col("old_code") != F.col("new_code")
    is_candidate = F.col("moves")
    is_best_match = (
        F.row_number().over(
            old_code_window.orderBy(F.desc("n_agreeing"), is_changed, "new_code")
        )
        == 1
    )
    resolved_code = F.when(is_candidate, F.col("old_code")).otherwise(F.col("new_code"))
    is_one_to_one = F.size(F.collect_set(resolved_code).over(group_window)) == F.count(
        "*"
    ).over(group_window)
    n, n_agreeing = (
        F.sum(F.when(is_candidate, F.col(c))).over(group_window)
        for c in ("n_records", "n_agreeing")
    )
    has_support = (round_fraction(n_agreeing / n) >= min_share) & (
        2 * n_agreeing - n > z_threshold * F.sqrt(n)
    )
    return (
        mappings.withColumn("moves", is_changed & is_best_match)
        .withColumn("remapped", is_candidate & is_one_to_one & has_support)
        .filter(F.col("n_records") > 0)
        .select(
            *by,
            "new_code",
            "old_code",
            "n_records",
            (F.col("n_agreeing") / F.col("n_records")).alias("share"),
            "remapped",
            (is_changed & ~F.col("remapped")).alias("undecided"),
        )
    )


def _pivot_old_new(
    df: DataFrame, keys: Sequence[str], value: Column, metric_name: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.max(F.when(~F.col("is_new"), value)).alias(f"old_{metric_name}"),
        F.max(F.when(F.col("is_new"), value)).alias(f"new_{metric_name}"),
    )
