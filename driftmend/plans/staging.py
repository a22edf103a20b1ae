"""Deduplicate and clean raw trips with a single shuffle.

Step order matters. Rows without a vendor are dropped before deduplication, so they cannot
supersede a valid version. Invalid amounts are dropped afterwards, so a later refund removes the
trip instead of falling back to an older version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import all_of
from driftmend.functions.keys import surrogate_key
from driftmend.operators.dedup import keep_latest
from driftmend.operators.joins import enrich_with_lookup
from driftmend.operators.schema import require_columns
from driftmend.plans.model import (
    AMOUNT_COLUMNS,
    LOOKUP,
    RAW,
    STAGING,
    STAGING_INPUTS,
    TRIP_ID_FIELDS,
    TRIP_KEY,
    UNKNOWN_PAYMENT,
    VERSION_ORDER,
)
from driftmend.run_window import RunWindow


def is_eligible(window: RunWindow) -> Column:
    """Return the staging filter for raw rows: a non-null vendor and a pickup in ``window``."""
    return window.contains("pickup_datetime") & F.isnotnull("vendor_id")


def has_valid_amounts() -> Column:
    """Return a predicate for non-negative distance, fare and total, with SQL null semantics."""
    return all_of(F.col(name) >= 0 for name in AMOUNT_COLUMNS)


def select_eligible_versions(
    raw: DataFrame, window: RunWindow, *extra_columns: str
) -> DataFrame:
    """Select the key and version columns of eligible rows, plus ``extra_columns``.

    The key and version columns are cast to their declared types.
    """
    require_columns(raw, STAGING_INPUTS)
    columns = [
        F.col(name).cast(RAW.schema[name]).alias(name)
        for name in TRIP_KEY + VERSION_ORDER
    ]
    return raw.filter(is_eligible(window)).select(*columns, *extra_columns)


def get_latest_valid_trips(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each trip, then drop trips with invalid amounts."""
    return keep_latest(versions, TRIP_KEY, VERSION_ORDER).filter(has_valid_amounts())


def clean_trips(raw: DataFrame, window: RunWindow) -> DataFrame:
    """Return valid, deduplicated trips with their full key but no trip ID or payment type name."""
    return get_latest_valid_trips(select_eligible_versions(raw, window))


def with_payment_names(
    df: DataFrame, lookup: DataFrame, join_key: str = "payment_type"
) -> DataFrame:
    """Add ``payment_type_name`` and ``payment_type_id``. The ID is null for unmatched codes."""
    defaults = {"payment_type_name": UNKNOWN_PAYMENT}
    return enrich_with_lookup(
        df, lookup.select(*LOOKUP.schema), join_key, "payment_type_id", defaults
    )


def to_staging_schema(
    trips: DataFrame, lookup: DataFrame, *extra_columns: str
) -> DataFrame:
    """Conform cleaned trips to the staging schema, also keeping ``extra_columns``.

    ``trip_id`` omits the passenger count and concatenates its fields without a separator, so
    different trips can collide. It is only a label and must not be used as a key.
    """
    return with_trip_id(with_payment_names(trips, lookup)).select(
        *STAGING.schema, *extra_columns
    )


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Add ``trip_id``."""
    return trips.withColumn("trip_id", surrogate_key(TRIP_ID_FIELDS))


def build_staging(raw: DataFrame, lookup: DataFrame, window: RunWindow) -> DataFrame:
    """Build staging for ``window``. Raises an error naming any required column ``raw`` lacks."""
    return to_staging_schema(clean_trips(raw, window), lookup)
