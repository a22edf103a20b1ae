"""Predict a code from a row's other fields to detect semantic drift in a code column.

Swapping codes of similar frequency leaves the distributions unchanged, but the codes no longer
match the prediction. The model is a decision table over boolean signals. Training is a single
aggregation, and the table has 2^signals entries regardless of data size, so scoring needs no join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true
from driftmend.runtime import collect_bounded

MAX_SIGNALS = 10
# Predictors of payment type, strongest first. Only card tips are recorded, app bookings have no
# passenger count, and no-charge, disputed and voided trips are identifiable by their amounts.
PAYMENT_SIGNALS = (
    "tip_amount > 0",
    "passenger_count IS NULL",
    "total_amount < 0",
    "store_and_fwd_flag IS NULL",
    "tip_amount IS NULL",
    "fare_amount <= 0",
    "trip_distance <= 0",
)


@dataclass(frozen=True)
class DecisionTable:
    """The predicted integer code for each combination of ``signals``, indexed by bitmask."""

    signals: Sequence[str]
    codes: Sequence[int | None]

    def predict(self) -> Column:
        """Return each row's predicted code; null only if the training data had no codes."""
        return F.lit(list(self.codes)).cast("array<bigint>")[
            _encode_signals(self.signals)
        ]


def fit_decision_table(
    df: DataFrame, label_col: str, signals: Sequence[str]
) -> DecisionTable:
    """Learn the most frequent non-null ``label_col`` value for each combination of SQL predicates.

    A combination of the first d signals needs a minimum support of d^2 rows. Rarer combinations
    fall back to a shorter prefix, so list the strongest signals first.
    """
    depth = len(signals)
    if depth > MAX_SIGNALS:
        raise ValueError(f"A decision table takes at most {MAX_SIGNALS} signals")
    counts = (
        df.filter(F.isnotnull(label_col))
        .groupBy(_encode_signals(signals).alias("cell"), label_col)
        .count()
    )
    prefix_modes = (
        counts.withColumn("used", F.explode(F.lit(list(range(depth + 1)))))
        .groupBy(
            "used",
            F.expr(f"shiftright(cell, {depth} - used)").alias("prefix"),
            label_col,
        )
        .agg(F.sum("count").alias("n"))
        .groupBy("used", "prefix")
        .agg(
            F.min_by(label_col, F.struct(-F.col("n"), label_col)).alias("code"),
            F.sum("n").alias("n"),
        )
        .filter(F.col("n") >= F.col("used") * F.col("used"))
    )
    entries = collect_bounded(prefix_modes, 2 ** (depth + 1), "signal combinations")
    code_by_prefix = {(entry.used, entry.prefix): entry.code for entry in entries}

    def lookup_code(bitmask: int) -> int | None:
        prefixes = (
            (length, bitmask >> (depth - length)) for length in range(depth, -1, -1)
        )
        return next(
            (code_by_prefix[prefix] for prefix in prefixes if prefix in code_by_prefix),
            None,
        )

    return DecisionTable(signals, [lookup_code(bitmask) for bitmask in range(2**depth)])


def _encode_signals(signals: Sequence[str]) -> Column:
    bitmask = F.lit(0)
    for signal in signals:
        bitmask = bitmask * 2 + is_true(F.expr(signal)).cast("int")
    return bitmask
