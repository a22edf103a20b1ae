"""Correct value drift per group. All rows are kept, and audit columns record each correction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.drift.values import detect_clock_shifts, compute_positive_medians
from driftmend.functions.numbers import round_fraction
from driftmend.operators.diff import count_rows_by_side, union_old_and_new
from driftmend.operators.joins import join_by_size, checkpoint_with_size


def restore_units(
    baseline: DataFrame,
    current: DataFrame,
    group_cols: Sequence[str],
    reference_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Convert each group of ``current`` back to the baseline's unit, such as cents to dollars.

    A group's ``unit_factor`` is the power of ten nearest to the ratio of the medians of positive
    ``reference_col`` values, or 1 if either side has none. ``columns`` are divided by it.
    """
    medians = compute_positive_medians(baseline, current, group_cols, [reference_col])
    exponent = F.round(F.log10(F.col("new_median") / F.col("old_median")))
    factors = medians.select(*group_cols, F.pow(10.0, exponent).alias("unit_factor"))
    return (
        join_by_size(current, checkpoint_with_size(factors), group_cols, "left")
        .fillna(1.0, ["unit_factor"])
        .withColumns({name: F.col(name) / F.col("unit_factor") for name in columns})
    )


def restore_clocks(
    baseline: DataFrame,
    current: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    keys: Sequence[str],
    min_gain: float = 0.1,
    z_threshold: float = 2.0,
) -> DataFrame:
    """Correct per-group clock shifts in the timestamp ``columns``, detected from the first column.

    Adds ``shift_hours``, the offset subtracted from each row, and a ``clock`` status:

    - "restored": the correction improves the overlap of the time-of-day distributions by at least
      ``min_gain``, and by at least ``z_threshold`` times the sampling noise;
    - "known_record": the group's clock shifted, but the row's uncorrected ``keys`` exist in the
      baseline, so it is a redelivered record on the old clock and is left unchanged;
    - "steady": the overlap exceeds the noise threshold, and no shift is significantly better;
    - "undecided": the evidence is inconclusive, or the group is missing from the baseline.
    """
    gain = round_fraction(F.col("overlap_after") - F.col("overlap_before"))
    noise_threshold = z_threshold * F.sqrt(1 / F.col("n_old") + 1 / F.col("n_new"))
    group_status = (
        F.when((gain >= min_gain) & (gain >= noise_threshold), "restored")
        .when(
            (gain < min_gain)
            & (gain < noise_threshold)
            & (F.col("overlap_before") > noise_threshold),
            "steady",
        )
        .alias("clock")
    )
    shifts = detect_clock_shifts(baseline, current, group_cols, columns[0]).select(
        *group_cols, "shift_hours", group_status
    )
    classified_df = join_by_size(
        current, checkpoint_with_size(shifts), group_cols, "left"
    ).fillna("undecided", ["clock"])

    is_shifted = F.col("clock") == "restored"
    key_counts = count_rows_by_side(
        union_old_and_new(baseline, classified_df.filter(is_shifted), keys), keys
    )
    matched_keys = key_counts.filter("n_old > 0 AND n_new > 0").select(
        *keys, F.lit(True).alias("known")
    )
    row_status = F.when(is_shifted & F.col("known"), "known_record").otherwise(
        F.col("clock")
    )
    offset = F.make_dt_interval(hours=F.col("shift_hours"))
    return (
        join_by_size(classified_df, checkpoint_with_size(matched_keys), keys, "left")
        .withColumn("clock", row_status)
        .withColumn(
            "shift_hours", F.when(is_shifted, F.col("shift_hours")).otherwise(0)
        )
        .withColumns({name: F.col(name) - offset for name in columns})
        .drop("known")
    )


def restore_codes(
    current: DataFrame, remaps: DataFrame, group_cols: Sequence[str], code_col: str
) -> DataFrame:
    """Revert remaps confirmed by :func:`detect_code_remaps`; flag ambiguous codes as ``undecided``.

    ``sent_code`` preserves the source value. Distinct source codes never merge within a group.
    """
    corrections = remaps.filter("remapped OR undecided").select(
        *group_cols,
        F.col("new_code").alias("sent_code"),
        F.when(F.col("remapped"), F.col("old_code")).alias("old_code"),
        "undecided",
    )
    source_df = current.withColumn("sent_code", F.col(code_col))
    return (
        join_by_size(
            source_df,
            checkpoint_with_size(corrections),
            [*group_cols, "sent_code"],
            "left",
        )
        .withColumn(code_col, F.coalesce("old_code", code_col))
        .fillna(False, ["undecided"])
        .drop("old_code")
    )
