"""A linear fare model for detecting price changes not explained by trip distance or duration."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.functions.times import minutes_between

# Longer trips are meter faults, and higher fares would dominate a least-squares fit.
MAX_MILES = 100
MAX_MINUTES = 180
MAX_TRAINING_FARE = 500
# Distance and duration are treated as collinear if 1 - r^2 between them is below this.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FareModel:
    """fare = intercept + per_mile * miles + per_minute * minutes; all ``None`` if not fitted."""

    intercept: float | None = None
    per_mile: float | None = None
    per_minute: float | None = None


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare and a plausible distance and duration; add ``minutes``."""
    miles = F.col("trip_distance")
    minutes = F.col("minutes")
    return (
        trips.filter((F.col("fare_amount") > 0) & (miles > 0) & (miles <= MAX_MILES))
        .withColumn("minutes", minutes_between("pickup_datetime", "dropoff_datetime"))
        .filter((minutes > 0) & (minutes <= MAX_MINUTES))
    )


def fit_fare_model(trips: DataFrame) -> FareModel:
    """Fit ordinary least squares in one pass; return an unfitted model if no unique fit exists."""
    train_df = filter_valid_trips(trips).filter(
        F.col("fare_amount") <= MAX_TRAINING_FARE
    )
    stats = train_df.agg(
        F.avg("trip_distance").alias("miles"),
        F.avg("minutes").alias("minutes"),
        F.avg("fare_amount").alias("fare"),
        F.var_pop("trip_distance").alias("miles_miles"),
        F.var_pop("minutes").alias("minutes_minutes"),
        F.covar_pop("trip_distance", "minutes").alias("miles_minutes"),
        F.covar_pop("trip_distance", "fare_amount").alias("miles_fare"),
        F.covar_pop("minutes", "fare_amount").alias("minutes_fare"),
        (F.min("trip_distance") < F.max("trip_distance")).alias("miles_vary"),
        (F.min("minutes") < F.max("minutes")).alias("minutes_vary"),
    ).first()
    if not (stats.miles_vary and stats.minutes_vary):
        return FareModel()
    determinant = stats.miles_miles * stats.minutes_minutes - stats.miles_minutes**2
    if (
        determinant
        <= COLLINEARITY_TOLERANCE * stats.miles_miles * stats.minutes_minutes
    ):
        return FareModel()
    per_mile = (
        stats.miles_fare * stats.minutes_minutes
        - stats.minutes_fare * stats.miles_minutes
    ) / determinant
    per_minute = (
        stats.minutes_fare * stats.miles_miles - stats.miles_fare * stats.miles_minutes
    ) / determinant
    return FareModel(
        stats.fare - per_mile * stats.miles - per_minute * stats.minutes,
        per_mile,
        per_minute,
    )


def evaluate_fare_model(
    model: FareModel, trips: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return actual and predicted mean fare, ``rmse`` and coefficients per group of valid trips."""
    coefficients = {
        name: F.lit(value).cast("double") for name, value in vars(model).items()
    }
    predicted = (
        coefficients["intercept"]
        + coefficients["per_mile"] * F.col("trip_distance")
        + coefficients["per_minute"] * F.col("minutes")
    )
    return (
        filter_valid_trips(trips)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("fare_amount").alias("mean_fare"),
            F.avg(predicted).alias("mean_predicted"),
            F.sqrt(F.avg((F.col("fare_amount") - predicted) ** 2)).alias("rmse"),
        )
        .withColumns(coefficients)
    )
