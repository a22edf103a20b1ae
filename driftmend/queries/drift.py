"""Queries that detect and correct drift in incoming loads and diff rebuilt tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.drift.classifier import rank_drifting_columns
from driftmend.drift.code_model import PAYMENT_SIGNALS, fit_decision_table
from driftmend.drift.corrections import restore_clocks, restore_codes, restore_units
from driftmend.drift.fare_model import evaluate_fare_model, fit_fare_model
from driftmend.drift.schema import (
    audit_casts,
    propose_column_mapping,
    score_rename_candidates,
    schema_drift,
)
from driftmend.drift.values import (
    detect_clock_shifts,
    detect_code_remaps,
    compute_categorical_drift,
    compute_ks_distances,
    detect_label_shift,
    detect_null_and_scale_drift,
)
from driftmend.plans.audits import diff_staged_trips
from driftmend.plans.model import (
    AMOUNT_COLUMNS,
    LOOKUP,
    MONEY_COLUMNS,
    TRIP_KEY,
    UNKNOWN_PAYMENT,
    VERSION_ORDER,
)
from driftmend.plans.reporting import build_report_from_raw
from driftmend.plans.snapshots import capture_snapshot, compare_with_snapshot
from driftmend.plans.staging import clean_trips
from driftmend.queries.dataset import (
    KEY_COLUMNS,
    COLUMN_RENAMES,
    YEAR_2022,
    read_all_loads,
    read_table,
    read_tables,
)
from driftmend.runtime import new_scratch_path

MEASURE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
CATEGORICAL_COLUMNS = (
    "payment_type",
    "ratecode_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
)


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, added, retyped and newly nullable columns in the drifted load."""
    return schema_drift(*read_tables(spark, data_dir, "raw_trips", "drifted_trips"))


def match_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score columns added in the drifted load as possible renames of missing columns."""
    return score_rename_candidates(
        *read_tables(spark, data_dir, "raw_trips", "drifted_trips")
    )


def retype_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether numeric columns that drifted to strings can be cast back losslessly."""
    return audit_casts(*read_tables(spark, data_dir, "raw_trips", "drifted_trips"))


def derive_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column mapping from the drifted load to the raw schema, using only the data."""
    return propose_column_mapping(
        *read_tables(spark, data_dir, "raw_trips", "drifted_trips")
    )


def golden_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the report rebuilt with the incoming loads against a baseline CSV snapshot."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    path = new_scratch_path(spark, "snapshot")
    capture_snapshot(build_report_from_raw(raw, lookup, YEAR_2022), path)
    rebuilt_report = build_report_from_raw(
        read_all_loads(spark, data_dir), lookup, YEAR_2022
    )
    return compare_with_snapshot(rebuilt_report, path)


def staged_rows_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose occurrence count changes when the incoming loads are included."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    rebuilt_trips = clean_trips(read_all_loads(spark, data_dir), YEAR_2022)
    return diff_staged_trips(clean_trips(raw, YEAR_2022), rebuilt_trips, lookup)


def lookup_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unmatched payment codes and shifts in payment type share that need manual review."""
    lookup = read_table(spark, data_dir, "payment_lookup").select(*LOOKUP.schema)
    return detect_label_shift(
        *_read_baseline_and_incoming(spark, data_dir),
        "payment_type",
        lookup,
        UNKNOWN_PAYMENT
    )


def semantic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect null rate increases and scale changes in each vendor's measure columns."""
    return detect_null_and_scale_drift(
        *_read_baseline_and_incoming(spark, data_dir), ["vendor_id"], MEASURE_COLUMNS
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect remapped, new and missing categorical values per vendor."""
    return compute_categorical_drift(
        *_read_baseline_and_incoming(spark, data_dir),
        ["vendor_id"],
        CATEGORICAL_COLUMNS
    )


def distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kolmogorov-Smirnov distances for trip distance, fare and total per pickup zone."""
    return compute_ks_distances(
        *_read_baseline_and_incoming(spark, data_dir),
        ["pu_location_id"],
        AMOUNT_COLUMNS
    )


def clock_shift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's clock shift in hours from its daily pickup pattern."""
    return detect_clock_shifts(
        *_read_baseline_and_incoming(spark, data_dir), ["vendor_id"], "pickup_datetime"
    )


def clock_shift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct timestamps in the incoming loads for vendors that changed time zone."""
    timestamp_columns = ["pickup_datetime", "dropoff_datetime"]
    return restore_clocks(
        *_read_baseline_and_incoming(spark, data_dir),
        ["vendor_id"],
        timestamp_columns,
        TRIP_KEY
    )


def payment_code_remaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vendor's remapped payment codes by comparing resent trips with the baseline."""
    raw, incoming = _read_baseline_and_incoming(spark, data_dir)
    return detect_code_remaps(
        raw, incoming, ["vendor_id"], TRIP_KEY, VERSION_ORDER, "payment_type"
    )


def payment_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore remapped payment codes in the incoming loads to their original values."""
    remaps = payment_code_remaps(spark, data_dir)
    incoming = read_table(spark, data_dir, "incoming_trips")
    return restore_codes(incoming, remaps, ["vendor_id"], "payment_type")


def unit_change_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale monetary columns in the incoming loads for vendors that changed units."""
    raw, incoming = _read_baseline_and_incoming(spark, data_dir)
    return restore_units(raw, incoming, ["vendor_id"], "total_amount", MONEY_COLUMNS)


def fare_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each vendor's incoming fares against a baseline distance and duration model."""
    raw, incoming = _read_baseline_and_incoming(spark, data_dir)
    return evaluate_fare_model(fit_fare_model(raw), incoming, ["vendor_id"])


def predict_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each drifted row's payment code from its other fields and flag whether it matches."""
    raw, drifted = read_tables(spark, data_dir, "raw_trips", "drifted_trips")
    code_column = COLUMN_RENAMES["payment_type"]
    tip_column = COLUMN_RENAMES["tip_amount"]
    prediction = fit_decision_table(raw, "payment_type", PAYMENT_SIGNALS).predict()
    return (
        drifted.withColumn("tip_amount", F.col(tip_column))
        .select(
            *KEY_COLUMNS,
            tip_column,
            "total_amount",
            code_column,
            prediction.alias("predicted_code")
        )
        .withColumn("agrees", F.col("predicted_code") == F.col(code_column))
    )


def drift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw columns by feature importance in a classifier of incoming versus baseline rows."""
    raw, incoming = _read_baseline_and_incoming(spark, data_dir)
    return rank_drifting_columns(
        raw, incoming, raw.drop("extracted_at").columns, TRIP_KEY
    )


def _read_baseline_and_incoming(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_trips", "incoming_trips")
