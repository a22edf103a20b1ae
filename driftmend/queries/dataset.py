"""Input table readers and shared settings for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from driftmend.plans.model import TRIP_ID_FIELDS
from driftmend.plans.warehouse import Warehouse
from driftmend.run_window import RunWindow

YEAR_2022 = RunWindow.of("2022-01-01", "2023-01-01")
JANUARY_TO_AUGUST = RunWindow.of("2022-01-01", "2022-09-01")
# Maps canonical column names to the names the source has used since its schema change.
COLUMN_RENAMES = {"payment_type": "payment_method", "tip_amount": "gratuity_amount"}
# Trip key columns in output order.
KEY_COLUMNS = (*TRIP_ID_FIELDS, "passenger_count")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from the file or directory ``name.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw table and the incoming loads."""
    raw, incoming = read_tables(spark, data_dir, "raw_trips", "incoming_trips")
    return raw.unionByName(incoming)


def create_seeded_warehouse(
    raw: DataFrame, lookup: DataFrame | None = None
) -> Warehouse:
    """Create a scratch warehouse seeded with ``raw`` and, if given, ``lookup``."""
    warehouse = Warehouse.in_scratch(raw.sparkSession)
    warehouse.raw.append(raw)
    if lookup is not None:
        warehouse.lookup.replace(lookup)
    return warehouse
