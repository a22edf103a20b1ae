"""DuckDB SQL fragments shared by the reference queries.

The rules are duplicated rather than imported, so a bug in either implementation causes a mismatch.
"""

TRIP_KEY = "taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, passenger_count"
PRIMARY_KEY = (
    "pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount"
)
TIE_BREAK_ORDER = (
    "total_amount DESC, fare_amount DESC, trip_distance DESC, payment_type DESC"
)
LATEST_VERSION_ORDER = f"extracted_at DESC, {TIE_BREAK_ORDER}"
VALID_AMOUNTS_FILTER = "fare_amount >= 0 AND total_amount >= 0 AND trip_distance >= 0"
YEAR_2022_FILTER = "pickup_datetime >= '2022-01-01' AND pickup_datetime < '2023-01-01'"
ALL_LOADS = "(FROM raw_trips UNION ALL FROM incoming_trips)"
PATCHED_LOAD = "(SELECT *, payment_method AS payment_type FROM drifted_trips)"
STAGED_COLUMNS = (
    "trip_id, taxi_type, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
    "payment_type, payment_type_name, fare_amount, total_amount"
)
JANUARY_TO_AUGUST = "(SELECT make_date(2022, month::INT, 1) AS run_month FROM range(1, 9) AS months(month))"


def staged_sql(
    source: str = "raw_trips", start: str = "2022-01-01", end: str = "2023-01-01"
) -> str:
    """Build a subquery that stages the trips in ``source``, keeping all source columns."""
    return f"""(
        SELECT trips.*,
               coalesce(lookup.payment_type_name, 'unknown') AS payment_type_name,
               hex(md5(concat(taxi_type, pickup_datetime, dropoff_datetime,
                              pu_location_id, do_location_id))) AS trip_id
        FROM (
            FROM {source}
            WHERE vendor_id IS NOT NULL
              AND pickup_datetime >= '{start}' AND pickup_datetime < '{end}'
            QUALIFY row_number() OVER (PARTITION BY {TRIP_KEY} ORDER BY {LATEST_VERSION_ORDER}) = 1
        ) AS trips
        LEFT JOIN payment_lookup AS lookup ON payment_type = payment_type_id
        WHERE {VALID_AMOUNTS_FILTER}
    )"""


def report(trips: str) -> str:
    """Build a subquery that aggregates staged ``trips`` into the daily report."""
    return f"""(
        SELECT pickup_datetime::DATE AS pickup_date, taxi_type, payment_type_name,
               count(*) AS trip_count,
               sum(round_even(passenger_count, 0))::BIGINT AS total_passengers,
               sum(trip_distance) AS total_distance,
               sum(fare_amount) AS total_fare_amount,
               sum(total_amount) AS total_amount,
               avg(trip_distance) AS avg_trip_distance,
               avg(fare_amount) AS avg_fare_amount
        FROM {trips}
        GROUP BY 1, 2, 3
    )"""


def top_day_sql(trips: str) -> str:
    """Build a subquery for the highest-revenue day in staged ``trips``."""
    return f"""(
        SELECT pickup_datetime::DATE AS pickup_date, sum(total_amount) AS gross_revenue
        FROM {trips}
        GROUP BY 1
        ORDER BY round(gross_revenue, 2) DESC, pickup_date
        LIMIT 1
    )"""


def union_per_column(template: str, columns: str) -> str:
    """Build a UNION ALL of ``template``, substituting each space-separated column for ``$c``."""
    return (
        "("
        + " UNION ALL ".join(template.replace("$c", name) for name in columns.split())
        + ")"
    )


def schema_sql(table: str) -> str:
    """Build a subquery for the name, ordinal and Spark type of each column in ``table``."""
    return f"""(
        SELECT column_name, row_number() OVER ()::INT AS ordinal,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                    ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE {table})
    )"""


def unpivot_sql(table: str) -> str:
    """Build a subquery that unpivots ``table`` into ``column_name`` and a string ``value``."""
    return f"""(
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    )"""
