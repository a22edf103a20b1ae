"""DuckDB SQL for the results of :mod:`driftmend.queries.incremental`."""

from driftmend.queries.dataset_sql import (
    ALL_LOADS,
    JANUARY_TO_AUGUST,
    TRIP_KEY,
    LATEST_VERSION_ORDER,
    PATCHED_LOAD,
    STAGED_COLUMNS,
    report,
    staged_sql,
)

RAW_AFTER_RERUN = f"""
SELECT * FROM {ALL_LOADS}
UNION ALL SELECT * REPLACE (TIMESTAMP '2022-08-15 06:00:00' AS extracted_at) FROM incoming_trips
"""

HISTORY_ACROSS_SCHEMAS = f"""
SELECT {TRIP_KEY}, payment_type, tip_amount, total_amount, airport_fee, NULL::DOUBLE AS booking_fee,
       extracted_at
FROM raw_trips
UNION ALL
SELECT {TRIP_KEY}, payment_method, gratuity_amount, total_amount, NULL, booking_fee, extracted_at
FROM drifted_trips
"""

STAGING_WITH_REPLACED_INTERVAL = f"""
SELECT {STAGED_COLUMNS} FROM {staged_sql()}
WHERE pickup_datetime < '2022-05-15' OR pickup_datetime >= '2022-08-01'
UNION ALL SELECT {STAGED_COLUMNS} FROM {staged_sql(ALL_LOADS, "2022-05-15", "2022-08-01")}
"""

MERGED_TRIPS = f"""
SELECT {TRIP_KEY}, payment_type, trip_distance, fare_amount, total_amount, extracted_at
FROM (SELECT *, false AS in_batch FROM raw_trips UNION ALL SELECT *, true FROM incoming_trips)
QUALIFY row_number() OVER (PARTITION BY {TRIP_KEY} ORDER BY in_batch DESC, {LATEST_VERSION_ORDER}) = 1
"""

_TRIP_JOIN_CONDITION = " AND ".join(
    f"kept.{c} IS NOT DISTINCT FROM batch.{c}" for c in TRIP_KEY.split(", ")
)

RAW_AFTER_DELETE_INSERT = f"""
SELECT kept.* FROM raw_trips AS kept ANTI JOIN incoming_trips AS batch ON {_TRIP_JOIN_CONDITION}
UNION ALL SELECT * FROM incoming_trips
"""

REPORT_OVER_SEVEN_YEARS = (
    f"SELECT * FROM {report(staged_sql('raw_trips', '2019-01-01', '2025-11-30'))}"
)

REPORT_TO_JULY = (
    f"SELECT * FROM {report(staged_sql(ALL_LOADS, '2022-01-01', '2022-08-01'))}"
)

REPORT_WITH_REFRESHED_DAYS = f"""
SELECT *, pickup_date IN (
    SELECT pickup_datetime::DATE FROM incoming_trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
) AS refreshed
FROM {report(staged_sql(ALL_LOADS))}
"""

# Audit IDs are excluded because they are random.
PUBLISHING_DECISIONS = f"""
SELECT run_month,
       count(trip_id) AS staged_rows,
       count(trip_id) - count(dropoff_datetime) AS violations,
       if(violations = 0 AND max(total_amount) > 0, 'APPROVE', 'REJECT') AS decision,
       if(decision = 'APPROVE', staged_rows, 0) AS published_rows
FROM {JANUARY_TO_AUGUST} LEFT JOIN {staged_sql()} ON run_month = date_trunc('month', pickup_datetime)
GROUP BY run_month
"""

REPORT_OF_PATCHED_LOAD = f"SELECT * FROM {report(staged_sql(PATCHED_LOAD))}"
