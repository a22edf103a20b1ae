"""The daily report and the business metrics derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true
from driftmend.functions.numbers import round_to_cents, round_to_long
from driftmend.functions.times import day_of, month_of
from driftmend.operators.ranking import top_k
from driftmend.plans.staging import build_staging
from driftmend.run_window import RunWindow
from driftmend.runtime import create_dataframe


def build_daily_report(staged: DataFrame) -> DataFrame:
    """Aggregate staged trips by pickup date, taxi type and payment type name."""
    pickup_date = day_of("pickup_datetime").alias("pickup_date")
    return staged.groupBy(pickup_date, "taxi_type", "payment_type_name").agg(
        F.count("*").alias("trip_count"),
        F.sum(round_to_long(F.col("passenger_count"))).alias("total_passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("fare_amount").alias("total_fare_amount"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("fare_amount").alias("avg_fare_amount"),
    )


def build_report_from_raw(
    raw: DataFrame, lookup: DataFrame, window: RunWindow
) -> DataFrame:
    """Build the report for ``window`` in one query plan. Spark prunes the unused ``trip_id``."""
    return build_daily_report(build_staging(raw, lookup, window))


def aggregate_daily_revenue(report: DataFrame) -> DataFrame:
    """Compute ``gross_revenue`` per ``pickup_date`` across all taxi and payment types."""
    return report.groupBy("pickup_date").agg(
        F.sum("total_amount").alias("gross_revenue")
    )


def get_top_revenue_day(report: DataFrame) -> DataFrame:
    """Return the highest-revenue day (the earliest on ties), or no rows for an empty report."""
    by_revenue = round_to_cents(F.col("gross_revenue")).desc()
    return aggregate_daily_revenue(report).orderBy(by_revenue, "pickup_date").limit(1)


def build_month_spine(spark: SparkSession, window: RunWindow) -> DataFrame:
    """Return the first day of each month in ``window`` as ``run_month``."""
    return create_dataframe(
        spark, [{"run_month": month} for month in window.months()], "run_month date"
    )


def check_monthly_revenue(report: DataFrame, window: RunWindow) -> DataFrame:
    """Return each month's top revenue day; ``passed`` means it exists and has positive revenue.

    An empty month passes every column-level check, so this check is what catches a wrong window.
    """
    day_revenue = F.struct("pickup_date", "gross_revenue")
    sort_key = F.struct(-round_to_cents(F.col("gross_revenue")), "pickup_date")
    top_days = (
        aggregate_daily_revenue(report)
        .groupBy(month_of("pickup_date").alias("run_month"))
        .agg(F.min_by(day_revenue, sort_key).alias("best"))
    )
    return (
        build_month_spine(report.sparkSession, window)
        .join(top_days, "run_month", "left")
        .select(
            "run_month",
            "best.*",
            is_true(F.col("best.gross_revenue") > 0).alias("passed"),
        )
    )


def get_top_payment_types(report: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` payment types by trip count, with their rank in ``place``."""
    totals = report.groupBy("payment_type_name").agg(
        F.sum("trip_count").alias("trip_count")
    )
    return top_k(totals, [F.desc("trip_count"), F.asc("payment_type_name")], k)
