"""Helpers for building and inspecting small synthetic DataFrames."""

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftmend import RunWindow
from driftmend.operators.schema import to_ddl
from driftmend.plans.model import RAW
from driftmend.runtime import create_dataframe

YEAR = RunWindow.of("2022-01-01", "2023-01-01")
PAYMENT_NAMES = {1: "card", 2: "cash", 5: "unknown"}


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def trip(
    pickup: str | None = "2022-01-10 08:00", load: int = 1, **values: object
) -> dict:
    """Build a valid raw trip for load number ``load``, with ``values`` overriding the defaults."""
    return {
        "vendor_id": 1,
        "taxi_type": "yellow",
        "pickup_datetime": parse_timestamp(pickup),
        "dropoff_datetime": pickup and parse_timestamp(pickup) + timedelta(minutes=10),
        "pu_location_id": 7,
        "do_location_id": 9,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "payment_type": 1,
        "fare_amount": 8.0,
        "total_amount": 10.0,
        "extracted_at": datetime(2023, 1, load),
        **values,
    }


def make_raw_df(spark: SparkSession, *trips: dict) -> DataFrame:
    """Create a DataFrame with the raw schema from :func:`trip` records."""
    return create_dataframe(spark, trips, to_ddl(RAW.schema))


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    columns = StructType.fromDDL(schema).names
    return create_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default all) as sorted tuples, nulls last; scalars if one is named."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(path: str) -> set[Path]:
    """Recursively list the Parquet files in a local directory."""
    return {file for file in Path(path).rglob("*.parquet") if file.is_file()}
