"""DuckDB SQL for the results of :mod:`driftmend.queries.source_files`."""

PUBLISHED_ROWS = """(
    SELECT * RENAME (vendorid AS vendor_id, ratecodeid AS ratecode_id,
                     pulocationid AS pu_location_id, dolocationid AS do_location_id),
           strptime(source_file[-15:-9], '%Y-%m')::DATE AS file_month
    FROM (
        SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime,
                         tpep_dropoff_datetime AS dropoff_datetime), 'yellow' AS taxi_type
        FROM yellow_tripdata
        UNION ALL BY NAME
        SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime,
                         lpep_dropoff_datetime AS dropoff_datetime), 'green' AS taxi_type
        FROM green_tripdata
    )
)"""

PICKUPS_BY_FILE_MONTH = f"""
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (date_trunc('month', pickup_datetime) < file_month) AS n_before,
       count(*) FILTER (date_trunc('month', pickup_datetime) = file_month) AS n_inside,
       count(*) FILTER (date_trunc('month', pickup_datetime) > file_month) AS n_after,
       count(*) FILTER (pickup_datetime IS NULL) AS n_no_pickup,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM {PUBLISHED_ROWS}
GROUP BY source_file
"""

TRIPS_OF_MONTHLY_TASKS = f"""
SELECT taxi_type, strftime(file_month, '%Y-%m') AS file_month, pickup_datetime, dropoff_datetime,
       passenger_count, payment_type, total_amount
FROM {PUBLISHED_ROWS} AS published
WHERE published.file_month BETWEEN '2022-01-01' AND '2022-07-01'
"""
