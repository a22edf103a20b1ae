"""Audits of the data that staging drops, deduplicates or obscures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true
from driftmend.functions.keys import concat_fields, surrogate_key
from driftmend.functions.times import month_of
from driftmend.operators.dedup import (
    find_conflicting_ties,
    summarize_key_loads,
    flag_latest,
    find_duplicate_candidates,
)
from driftmend.operators.diff import diff_rows
from driftmend.operators.schema import require_columns
from driftmend.plans.model import (
    STAGING,
    STAGING_INPUTS,
    TRIP_ID_FIELDS,
    TRIP_KEY,
    UNKNOWN_PAYMENT,
    VERSION_ORDER,
    VERSION_VALUES,
)
from driftmend.plans.staging import (
    select_eligible_versions,
    has_valid_amounts,
    is_eligible,
    with_payment_names,
)
from driftmend.run_window import RunWindow
from driftmend.runtime import checkpoint
from driftmend.sinks.table import Table

STAGED = "staged"


def find_dropped_rows(raw: DataFrame, window: RunWindow) -> DataFrame:
    """Return the full raw rows that staging drops, with the first matching reason in ``fate``.

    The reasons are "no_pickup", "outside_window", "no_vendor", "superseded" and "bad_amount".
    """
    require_columns(raw, STAGING_INPUTS)
    no_pickup = F.isnull("pickup_datetime")
    outside_window = ~window.contains("pickup_datetime")
    ineligible = raw.filter(
        no_pickup | outside_window | F.isnull("vendor_id")
    ).withColumn(
        "fate",
        F.when(no_pickup, "no_pickup")
        .when(outside_window, "outside_window")
        .otherwise("no_vendor"),
    )
    superseded_or_invalid = (
        flag_latest(
            raw.filter(is_eligible(window)), TRIP_KEY, VERSION_ORDER, "is_latest"
        )
        .filter(~F.col("is_latest") | ~is_true(has_valid_amounts()))
        .withColumn(
            "fate", F.when(F.col("is_latest"), "bad_amount").otherwise("superseded")
        )
        .drop("is_latest")
    )
    return ineligible.unionByName(superseded_or_invalid)


def quarantine_dropped_rows(
    table: Table, raw: DataFrame, window: RunWindow
) -> DataFrame:
    """Overwrite ``table`` with the dropped rows; return row counts by load, taxi type and ``fate``.

    Rows that are not quarantined are counted as "staged".
    """
    table.replace(find_dropped_rows(raw, window))
    group_cols = ["extracted_at", "taxi_type"]
    dropped_counts = (
        table.read().groupBy(*group_cols, "fate").agg(F.count("*").alias("n_rows"))
    )
    staged_counts = (
        raw.groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"))
        .union(dropped_counts.select(*group_cols, -F.col("n_rows")))
        .groupBy(*group_cols)
        .agg(F.lit(STAGED).alias("fate"), F.sum("n_rows").alias("n_rows"))
    )
    return dropped_counts.unionByName(staged_counts.filter(F.col("n_rows") > 0))


def undecided_trips(raw: DataFrame, window: RunWindow) -> DataFrame:
    """Return trips whose latest load has conflicting versions, resolved only by the tie-breaker."""
    versions = select_eligible_versions(raw, window)
    ties = find_conflicting_ties(
        versions, TRIP_KEY, "extracted_at", VERSION_VALUES, has_valid_amounts()
    )
    return ties.withColumnsRenamed({"least": "min_total", "greatest": "max_total"})


def find_trip_id_collisions(trips: DataFrame) -> DataFrame:
    """Find IDs shared by multiple clean trips, with distinct counts of the fields that can differ.

    Two distinct counts would triple the shuffle, so trips with a unique ID are filtered out first.
    """
    id_text = concat_fields(TRIP_ID_FIELDS)
    hashed = checkpoint(trips.select(*TRIP_KEY, F.xxhash64(id_text).alias("id_hash")))
    location_pair = F.struct("pu_location_id", "do_location_id")
    return (
        find_duplicate_candidates(hashed, ["id_hash"])
        .groupBy(surrogate_key(TRIP_ID_FIELDS).alias("trip_id"))
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct(location_pair).alias("n_location_pairs"),
            F.count_distinct(F.struct("passenger_count")).alias("n_passenger_counts"),
        )
        .filter(F.col("n_trips") > 1)
    )


def diff_staged_trips(
    old_trips: DataFrame, new_trips: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return the staged rows whose counts differ between two sets of clean trips.

    Trip IDs and payment names are derived from other columns, so they are added only to the rows
    that differ. The ID uses the two locations as a concatenated string, so the diff must as well.
    """
    locations = ["pu_location_id", "do_location_id"]

    def normalize(trips: DataFrame) -> DataFrame:
        return trips.withColumn("route", concat_fields(locations)).drop(
            *locations, "extracted_at"
        )

    trip_id = surrogate_key(
        [*[name for name in TRIP_ID_FIELDS if name not in locations], "route"]
    )
    differences = with_payment_names(
        diff_rows(normalize(old_trips), normalize(new_trips)), lookup
    )
    return differences.withColumn("trip_id", trip_id).select(
        *STAGING.schema, "n_old", "n_new"
    )


def summarize_loads_by_month(raw: DataFrame) -> DataFrame:
    """Count rows, distinct trips and first-seen trips per load and pickup month."""
    return (
        summarize_key_loads(raw, TRIP_KEY, "extracted_at")
        .groupBy("extracted_at", month_of("pickup_datetime").alias("pickup_month"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_trips"),
            F.count_if("is_first").alias("n_new_trips"),
        )
    )


def summarize_unknown_payments(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Summarize clean trips reported with an "unknown" payment, by taxi type, code and ``origin``.

    ``origin`` is "null_code", "unlisted", or "listed" if the lookup maps the code to "unknown".
    """
    totals_by_code = trips.groupBy("taxi_type", "payment_type").agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("total_amount")
    )
    origin = (
        F.when(F.isnull("payment_type"), "null_code")
        .when(F.isnull("payment_type_id"), "unlisted")
        .otherwise("listed")
    )
    return (
        with_payment_names(totals_by_code, lookup)
        .filter(F.col("payment_type_name") == UNKNOWN_PAYMENT)
        .select(
            "taxi_type",
            "payment_type",
            origin.alias("origin"),
            "trip_count",
            "total_amount",
        )
    )
