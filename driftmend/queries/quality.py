"""Data-quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.functions.times import day_of
from driftmend.operators.checks import (
    find_primary_key_violations,
    summarize_checks,
    summarize_uniqueness,
    find_unaccepted_values,
)
from driftmend.operators.quantiles import find_outliers_above_median
from driftmend.operators.schema import union_all
from driftmend.plans.builds import build_tables
from driftmend.plans.model import (
    ACCEPTED_VALUES,
    BUSINESS_RULES,
    LOOKUP,
    RAW,
    SIGN_CHECKS,
    STAGING,
)
from driftmend.plans.reporting import check_monthly_revenue
from driftmend.plans.staging import clean_trips, build_staging
from driftmend.plans.warehouse import Warehouse
from driftmend.queries.dataset import (
    JANUARY_TO_AUGUST,
    KEY_COLUMNS,
    YEAR_2022,
    read_table,
    read_tables,
)

OUTLIER_FACTOR = 10


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 15 declared checks on the inputs and the stored tables built from them."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    warehouse = Warehouse.in_scratch(spark)
    built_tables = build_tables(warehouse, raw, lookup, YEAR_2022)
    return warehouse.record_checks(
        [(RAW, raw), (LOOKUP, lookup), *built_tables]
    ).results


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the raw table's required columns per load."""
    summary = summarize_checks(
        read_table(spark, data_dir, "raw_trips"), RAW.checks, ["extracted_at"]
    )
    return summary.drop("check_name", "undecided")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate payment codes, reply IDs and staged trip IDs."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    check_targets = [
        ("payment_lookup", lookup, "payment_type_id"),
        ("agent_replies", read_table(spark, data_dir, "agent_replies"), "reply_id"),
        (STAGING.name, build_staging(raw, lookup, YEAR_2022), "trip_id"),
    ]
    return union_all(
        summarize_uniqueness(df, column).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df, column in check_targets
    ).drop("check_name")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key values in the raw table that are duplicated or contain a null."""
    return find_primary_key_violations(
        read_table(spark, data_dir, "raw_trips"), RAW.primary_key
    )


def check_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-positive passenger counts and distances, and negative charges, per taxi type."""
    summary = summarize_checks(
        read_table(spark, data_dir, "raw_trips"), SIGN_CHECKS, ["taxi_type"]
    )
    n_values = (F.col("n_rows") - F.col("undecided")).alias("n_values")
    return summary.select(
        "taxi_type", "column_name", "check_name", n_values, "violations", "passed"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid taxi types, flags and payment codes, and the first load containing each."""
    raw, lookup = read_tables(spark, data_dir, "raw_trips", "payment_lookup")
    accepted_values = {
        **ACCEPTED_VALUES,
        "payment_type": lookup.select("payment_type_id"),
    }
    return find_unaccepted_values(raw, accepted_values, "extracted_at")


def check_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per load with a non-positive duration or charges that do not sum to the total."""
    raw = read_table(spark, data_dir, "raw_trips")
    summary = summarize_checks(raw, BUSINESS_RULES, ["extracted_at"])
    return summary.withColumnRenamed("check_name", "rule_name").drop("column_name")


def check_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares above 10x their pickup zone's median; even one can change the top revenue day."""
    paid_trips = read_table(spark, data_dir, "raw_trips").filter(
        F.col("fare_amount") > 0
    )
    outliers = find_outliers_above_median(
        paid_trips, ["pu_location_id"], "fare_amount", OUTLIER_FACTOR
    )
    median = F.col("median").alias("zone_median")
    return outliers.select(
        *KEY_COLUMNS, "extracted_at", "trip_distance", "fare_amount", median
    )


def check_business_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top revenue day per month from January to August; months without revenue fail."""
    trips = clean_trips(read_table(spark, data_dir, "raw_trips"), JANUARY_TO_AUGUST)
    trips_with_date = trips.withColumn("pickup_date", day_of("pickup_datetime"))
    return check_monthly_revenue(trips_with_date, JANUARY_TO_AUGUST)
