"""Exact and approximate profiles of loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.operators.profile import profile_groups, profile_table
from driftmend.operators.schema import is_numeric
from driftmend.operators.sketches import (
    approx_distinct_counts,
    approx_key_overlaps,
    approx_percentiles,
)
from driftmend.plans.model import AMOUNT_COLUMNS, TRIP_KEY
from driftmend.queries.dataset import read_all_loads, read_table

PERCENTILES = (1, 25, 50, 75, 99)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the drifted load: name, type, null count, distinct count and range."""
    return profile_table(read_table(spark, data_dir, "drifted_trips"))


def profile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column by load and taxi type to show when it changed."""
    loads = read_all_loads(spark, data_dir)
    numeric_columns = [
        name for name, data_type in loads.dtypes if is_numeric(data_type)
    ]
    group_by = ["extracted_at", "taxi_type"]
    bounds = [
        F.col("min_number").alias("min_value"),
        F.col("max_number").alias("max_value"),
    ]
    profiles = profile_groups(loads, numeric_columns, group_by)
    return profiles.select(
        *group_by, "column_name", "n_rows", "n_null", "n_distinct", *bounds
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column per taxi type."""
    raw = read_table(spark, data_dir, "raw_trips")
    return approx_distinct_counts(raw, raw.drop("taxi_type").columns, ["taxi_type"])


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of distance, fare and total amount per pickup zone."""
    raw = read_table(spark, data_dir, "raw_trips")
    return approx_percentiles(raw, AMOUNT_COLUMNS, PERCENTILES, ["pu_location_id"])


def approx_load_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of trips shared by each pair of loads to detect reruns."""
    overlaps = approx_key_overlaps(
        read_all_loads(spark, data_dir), TRIP_KEY, "extracted_at"
    )
    return overlaps.withColumnsRenamed(
        {"keys_a": "trips_a", "keys_b": "trips_b", "shared_keys": "shared_trips"}
    )
