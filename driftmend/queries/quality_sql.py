"""DuckDB SQL for the results of :mod:`driftmend.queries.quality`."""

from driftmend.queries.dataset_sql import (
    JANUARY_TO_AUGUST,
    TRIP_KEY,
    PRIMARY_KEY,
    union_per_column,
    report,
    staged_sql,
)

_CHARGE_COLUMNS = (
    "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge congestion_surcharge "
    "airport_fee"
)


def _not_null_check_sql(table_name: str, source: str, columns: str) -> str:
    return union_per_column(
        f"SELECT '{table_name}', '$c', 'not_null', count(*) - count($c) FROM {source}",
        columns,
    )


def _sign_check_sql(check_name: str, violation_condition: str, columns: str) -> str:
    return union_per_column(
        f"""SELECT taxi_type, '$c' AS column_name, '{check_name}' AS check_name,
                   count($c) AS n_values, count(*) FILTER ($c {violation_condition}) AS violations
            FROM raw_trips GROUP BY taxi_type""",
        columns,
    )


DECLARED_CHECKS = f"""
WITH trips AS {staged_sql()}, daily AS {report("trips")}
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'ingestion.payment_lookup' AS table_name, 'payment_type_id' AS column_name,
           'unique' AS check_name,
           count(payment_type_id) - count(DISTINCT payment_type_id) AS violations
    FROM payment_lookup
    UNION ALL {_not_null_check_sql("ingestion.payment_lookup", "payment_lookup", "payment_type_id")}
    UNION ALL {_not_null_check_sql("ingestion.payment_lookup", "payment_lookup", "payment_type_name")}
    UNION ALL {_not_null_check_sql("ingestion.trips", "raw_trips", "pickup_datetime dropoff_datetime taxi_type")}
    UNION ALL {_not_null_check_sql("staging.trips", "trips", "trip_id taxi_type payment_type_name")}
    UNION ALL {_not_null_check_sql("staging.trips", "trips", "pickup_datetime dropoff_datetime")}
    UNION ALL {_not_null_check_sql("reports.trips_report", "daily", "pickup_date taxi_type payment_type_name")}
    UNION ALL {_not_null_check_sql("reports.trips_report", "daily", "trip_count")}
)
"""

NULLS_BY_LOAD = "SELECT *, violations = 0 AS passed FROM " + union_per_column(
    """SELECT extracted_at, '$c' AS column_name, count(*) AS n_rows,
              count(*) - count($c) AS violations
       FROM raw_trips GROUP BY extracted_at""",
    "pickup_datetime dropoff_datetime taxi_type",
)

UNIQUENESS_VIOLATIONS = f"""
SELECT *, n_values - n_distinct AS violations, n_values = n_distinct AS passed
FROM (
    SELECT 'payment_lookup' AS table_name, 'payment_type_id' AS column_name,
           count(payment_type_id) AS n_values, count(DISTINCT payment_type_id) AS n_distinct
    FROM payment_lookup
    UNION ALL
    SELECT 'agent_replies', 'reply_id', count(reply_id), count(DISTINCT reply_id) FROM agent_replies
    UNION ALL
    SELECT 'staging.trips', 'trip_id', count(trip_id), count(DISTINCT trip_id) FROM {staged_sql()}
)
"""

PRIMARY_KEY_VIOLATIONS = f"""
SELECT {PRIMARY_KEY}, count(*) AS n_rows, n_rows > 1 AS is_repeated,
       {PRIMARY_KEY.replace(",", " IS NULL OR")} IS NULL AS has_null
FROM raw_trips
GROUP BY {PRIMARY_KEY}
HAVING is_repeated OR has_null
"""

SIGN_VIOLATIONS = f"""
SELECT *, violations = 0 AS passed
FROM (
    {_sign_check_sql("positive", "<= 0", "passenger_count trip_distance")}
    UNION ALL {_sign_check_sql("non_negative", "< 0", _CHARGE_COLUMNS + " total_amount")}
)
"""

UNACCEPTED_VALUES = """
SELECT column_name, bad_value, count(*) AS violations, min(extracted_at) AS first_load
FROM (
    SELECT 'taxi_type' AS column_name, taxi_type AS bad_value, extracted_at FROM raw_trips
    WHERE taxi_type NOT IN ('yellow', 'green')
    UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag, extracted_at FROM raw_trips
    WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    UNION ALL SELECT 'payment_type', payment_type::VARCHAR, extracted_at FROM raw_trips
    WHERE payment_type NOT IN (SELECT payment_type_id FROM payment_lookup)
)
WHERE bad_value IS NOT NULL
GROUP BY ALL
"""

RULE_VIOLATIONS = f"""
SELECT extracted_at, rule_name, count(*) AS n_rows, count(*) FILTER (NOT holds) AS violations,
       count(*) - count(holds) AS undecided, violations = 0 AS passed
FROM (
    SELECT extracted_at, 'ends_after_start' AS rule_name,
           dropoff_datetime > pickup_datetime AS holds
    FROM raw_trips
    UNION ALL
    SELECT extracted_at, 'total_adds_up',
           abs(total_amount - list_sum([0, {_CHARGE_COLUMNS.replace(" ", ", ")}])) < 0.005
    FROM raw_trips
)
GROUP BY extracted_at, rule_name
"""

FARE_OUTLIERS = f"""
SELECT {TRIP_KEY}, extracted_at, trip_distance, fare_amount,
       quantile_disc(fare_amount, 0.5) OVER (PARTITION BY pu_location_id) AS zone_median
FROM raw_trips
WHERE fare_amount > 0
QUALIFY fare_amount > 10 * zone_median
"""

MONTHLY_TOP_DAYS = f"""
SELECT run_month, pickup_datetime::DATE AS pickup_date, sum(total_amount) AS gross_revenue,
       coalesce(gross_revenue > 0, false) AS passed
FROM {JANUARY_TO_AUGUST} LEFT JOIN {staged_sql()} ON run_month = date_trunc('month', pickup_datetime)
GROUP BY 1, 2
QUALIFY row_number() OVER (
    PARTITION BY run_month ORDER BY round(gross_revenue, 2) DESC, pickup_date
) = 1
"""
