"""Specs for the four warehouse tables, and the key and ordering used to deduplicate trips."""

from driftmend.operators.checks import (
    TableSpec,
    custom,
    non_negative,
    not_null,
    positive,
    unique,
)

TAXI_TYPES = ("yellow", "green")
UNKNOWN_PAYMENT = "unknown"

# Deduplication key shared by all versions of a trip. The most selective column comes first.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "passenger_count",
    "taxi_type",
)
# Value columns of a trip version, in the order used to break ties within a load.
VERSION_VALUES = ("total_amount", "fare_amount", "trip_distance", "payment_type")
VERSION_ORDER = ("extracted_at", *VERSION_VALUES)
STAGING_INPUTS = ("vendor_id", *TRIP_KEY, *VERSION_ORDER)
# A trip is valid if none of these columns is null or negative.
AMOUNT_COLUMNS = ("trip_distance", "fare_amount", "total_amount")
TRIP_ID_FIELDS = (
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)
MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

RAW = TableSpec(
    "ingestion.trips",
    {
        "vendor_id": "bigint",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "passenger_count": "double",
        "trip_distance": "double",
        "ratecode_id": "double",
        "store_and_fwd_flag": "string",
        "pu_location_id": "bigint",
        "do_location_id": "bigint",
        "payment_type": "bigint",
        **dict.fromkeys(MONEY_COLUMNS, "double"),
        "taxi_type": "string",
        "extracted_at": "timestamp_ntz",
    },
    checks=(
        not_null("pickup_datetime"),
        not_null("dropoff_datetime"),
        not_null("taxi_type"),
    ),
    primary_key=(
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
    ),
)
# Schema of a source load: the raw columns plus two found only in green taxi files.
LOAD_SCHEMA = {**RAW.schema, "ehail_fee": "double", "trip_type": "int"}

LOOKUP = TableSpec(
    "ingestion.payment_lookup",
    {"payment_type_id": "bigint", "payment_type_name": "string"},
    checks=(
        not_null("payment_type_id"),
        unique("payment_type_id"),
        not_null("payment_type_name"),
    ),
    primary_key=("payment_type_id",),
)

STAGING = TableSpec(
    "staging.trips",
    {
        "trip_id": "string",
        "taxi_type": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "passenger_count": "double",
        "trip_distance": "double",
        "payment_type": "bigint",
        "payment_type_name": "string",
        "fare_amount": "double",
        "total_amount": "double",
    },
    checks=(
        not_null("trip_id"),
        not_null("taxi_type"),
        not_null("pickup_datetime"),
        not_null("dropoff_datetime"),
        not_null("payment_type_name"),
    ),
)

REPORT = TableSpec(
    "reports.trips_report",
    {
        "pickup_date": "date",
        "taxi_type": "string",
        "payment_type_name": "string",
        "trip_count": "bigint",
        "total_passengers": "bigint",
        "total_distance": "double",
        "total_fare_amount": "double",
        "total_amount": "double",
        "avg_trip_distance": "double",
        "avg_fare_amount": "double",
    },
    checks=(
        not_null("pickup_date"),
        not_null("taxi_type"),
        not_null("payment_type_name"),
        not_null("trip_count"),
    ),
    primary_key=("pickup_date", "taxi_type", "payment_type_name"),
)

# Additional checks on raw rows. Real loads violate them daily, so they are non-blocking.
SIGN_CHECKS = (
    positive("passenger_count"),
    positive("trip_distance"),
    *map(non_negative, MONEY_COLUMNS),
)
_CHARGES_SUM_SQL = " + ".join(
    f"coalesce({name}, 0)" for name in MONEY_COLUMNS if name != "total_amount"
)
BUSINESS_RULES = (
    custom("ends_after_start", "dropoff_datetime > pickup_datetime"),
    custom("total_adds_up", f"abs(total_amount - ({_CHARGES_SUM_SQL})) < 0.005"),
)
ACCEPTED_VALUES = {"taxi_type": TAXI_TYPES, "store_and_fwd_flag": ("Y", "N")}
