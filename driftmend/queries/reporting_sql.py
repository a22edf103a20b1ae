"""DuckDB SQL for the results of :mod:`driftmend.queries.reporting`."""

from driftmend.queries.dataset_sql import (
    ALL_LOADS,
    YEAR_2022_FILTER,
    STAGED_COLUMNS,
    schema_sql,
    report,
    staged_sql,
    top_day_sql,
)

STAGED_TRIPS = f"SELECT {STAGED_COLUMNS} FROM {staged_sql()}"

DAILY_REPORT = f"SELECT * FROM {report(staged_sql())}"

HIGHEST_GROSSING_DAY = f"SELECT * FROM {top_day_sql(staged_sql())}"

TOP_PAYMENT_TYPES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, payment_type_name)::INT AS place,
       payment_type_name, count(*) AS trip_count
FROM {staged_sql()}
GROUP BY payment_type_name
QUALIFY place <= 10
"""

ROW_COUNTS = f"""
SELECT 'ingestion.trips' AS table_name, count(*) AS n_rows FROM raw_trips
UNION ALL SELECT 'ingestion.payment_lookup', count(*) FROM payment_lookup
UNION ALL SELECT 'staging.trips', count(*) FROM {staged_sql()}
UNION ALL SELECT 'reports.trips_report', count(*) FROM {report(staged_sql())}
"""

PAYMENTS_BY_ZONE = f"""
SELECT pu_location_id, coalesce(payment_type_name, 'unknown') AS payment_type_name,
       count(*) AS n_rows, max(total_amount) AS max_total, max(pickup_datetime) AS last_pickup
FROM raw_trips LEFT JOIN payment_lookup ON payment_type = payment_type_id
WHERE {YEAR_2022_FILTER}
GROUP BY 1, 2
"""

DAILY_REVENUE = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
       sum(total_amount) AS gross_revenue
FROM {staged_sql(ALL_LOADS)}
GROUP BY 1
"""

NUMBERED_REPORT = f"""
SELECT row_number() OVER (ORDER BY pickup_date, taxi_type, payment_type_name) AS line_no, *
FROM {report(staged_sql())}
"""

STORED_COLUMNS = f"""
WITH unchanged AS (
    SELECT 'ingestion.payment_lookup' AS table_name, * FROM {schema_sql("payment_lookup")}
    UNION ALL SELECT 'staging.trips', * FROM {schema_sql(STAGED_TRIPS)}
    UNION ALL SELECT 'reports.trips_report', * FROM {schema_sql(DAILY_REPORT)}
)
SELECT unnest(['baseline', 'drifted']) AS phase, * FROM unchanged
UNION ALL SELECT 'baseline', 'ingestion.trips', * FROM {schema_sql("raw_trips")}
UNION ALL SELECT 'drifted', 'ingestion.trips', * FROM {schema_sql("drifted_trips")}
"""
