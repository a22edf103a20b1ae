"""DuckDB SQL for the results of :mod:`driftmend.queries.versions`."""

from driftmend.queries.dataset_sql import (
    ALL_LOADS,
    TIE_BREAK_ORDER,
    YEAR_2022_FILTER,
    TRIP_KEY,
    LATEST_VERSION_ORDER,
    PRIMARY_KEY,
    VALID_AMOUNTS_FILTER,
    staged_sql,
)

LATEST_ROWS = f"""
SELECT *, count(*) OVER (PARTITION BY {TRIP_KEY}) AS n_copies
FROM raw_trips
QUALIFY row_number() OVER (
    PARTITION BY {TRIP_KEY}
    ORDER BY {LATEST_VERSION_ORDER}, vendor_id DESC, ratecode_id DESC, store_and_fwd_flag DESC, extra DESC,
             mta_tax DESC, tip_amount DESC, tolls_amount DESC, improvement_surcharge DESC,
             congestion_surcharge DESC, airport_fee DESC
) = 1
"""

LATEST_BY_PRIMARY_KEY = f"""
SELECT {PRIMARY_KEY}, taxi_type, passenger_count, trip_distance, payment_type, total_amount,
       extracted_at
FROM raw_trips
QUALIFY row_number() OVER (
    PARTITION BY {PRIMARY_KEY} ORDER BY {LATEST_VERSION_ORDER}, passenger_count DESC, taxi_type DESC
) = 1
"""

CONFLICTING_TIES = f"""
SELECT {TRIP_KEY}, extracted_at, count(*) AS n_rows,
       count(DISTINCT (total_amount, fare_amount, trip_distance, payment_type)) AS n_versions,
       min(total_amount) AS min_total, max(total_amount) AS max_total,
       count(*) FILTER ({VALID_AMOUNTS_FILTER}) BETWEEN 1 AND count(*) - 1 AS survival_at_stake
FROM (
    FROM raw_trips WHERE vendor_id IS NOT NULL AND {YEAR_2022_FILTER}
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY {TRIP_KEY})
)
GROUP BY {TRIP_KEY}, extracted_at
HAVING n_versions > 1
"""

REVISIONS = f"""
SELECT {TRIP_KEY}, extracted_at, lag(extracted_at) OVER history AS previous_at,
       lag(total_amount) OVER history AS old_total_amount, total_amount AS new_total_amount,
       lag(fare_amount) OVER history AS old_fare_amount, fare_amount AS new_fare_amount,
       lag(trip_distance) OVER history AS old_trip_distance, trip_distance AS new_trip_distance,
       lag(payment_type) OVER history AS old_payment_type, payment_type AS new_payment_type
FROM (
    FROM {ALL_LOADS}
    QUALIFY row_number() OVER (PARTITION BY {TRIP_KEY}, extracted_at ORDER BY {TIE_BREAK_ORDER}) = 1
)
WINDOW history AS (PARTITION BY {TRIP_KEY} ORDER BY extracted_at)
QUALIFY previous_at IS NOT NULL
    AND (old_total_amount, old_fare_amount, old_trip_distance, old_payment_type)
        IS DISTINCT FROM (total_amount, fare_amount, trip_distance, payment_type)
"""

TRIP_ID_COLLISIONS = f"""
SELECT trip_id, count(*) AS n_trips,
       count(DISTINCT [pu_location_id, do_location_id]) AS n_location_pairs,
       count(DISTINCT [passenger_count]) AS n_passenger_counts
FROM {staged_sql()}
GROUP BY trip_id
HAVING n_trips > 1
"""

ROWS_BY_STAGING_OUTCOME = f"""
SELECT extracted_at, taxi_type, fate, count(*) AS n_rows
FROM (
    SELECT *, CASE
        WHEN pickup_datetime IS NULL THEN 'no_pickup'
        WHEN NOT ({YEAR_2022_FILTER}) THEN 'outside_window'
        WHEN vendor_id IS NULL THEN 'no_vendor'
        WHEN row_number() OVER (PARTITION BY {TRIP_KEY}, vendor_id IS NULL ORDER BY {LATEST_VERSION_ORDER}) > 1
            THEN 'superseded'
        WHEN {VALID_AMOUNTS_FILTER} THEN 'staged'
        ELSE 'bad_amount'
    END AS fate
    FROM raw_trips
)
GROUP BY ALL
"""

MONTHS_TOUCHED_BY_LOADS = f"""
SELECT extracted_at, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS n_rows,
       count(DISTINCT ({TRIP_KEY})) AS n_trips,
       count(DISTINCT ({TRIP_KEY})) FILTER (extracted_at = first_load) AS n_new_trips
FROM (SELECT *, min(extracted_at) OVER (PARTITION BY {TRIP_KEY}) AS first_load FROM {ALL_LOADS})
GROUP BY 1, 2
"""

UNKNOWN_PAYMENTS = f"""
SELECT taxi_type, payment_type,
       CASE WHEN payment_type IS NULL THEN 'null_code'
            WHEN payment_type IN (SELECT payment_type_id FROM payment_lookup) THEN 'listed'
            ELSE 'unlisted' END AS origin,
       count(*) AS trip_count, sum(total_amount) AS total_amount
FROM {staged_sql()}
WHERE payment_type_name = 'unknown'
GROUP BY 1, 2, 3
"""
