"""DuckDB SQL for the exact results of :mod:`driftmend.queries.profiles`."""

from driftmend.queries.dataset_sql import (
    ALL_LOADS,
    unpivot_sql,
    schema_sql,
    union_per_column,
)

COLUMN_PROFILE = f"""
SELECT column_name, ordinal, data_type, count(cells.column_name) AS n_rows,
       n_rows - count(value) AS n_null,
       if(data_type = 'double', count(DISTINCT number), count(DISTINCT value)) AS n_distinct,
       min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time,
       min(words) AS min_text, max(words) AS max_text
FROM {schema_sql("drifted_trips")} LEFT JOIN {unpivot_sql("drifted_trips")} AS cells USING (column_name),
LATERAL (
    SELECT if(data_type IN ('bigint', 'double'), value, NULL)::DOUBLE AS number,
           if(data_type = 'timestamp_ntz', value, NULL)::TIMESTAMP AS moment,
           if(data_type = 'string', value, NULL) AS words
)
GROUP BY column_name, ordinal, data_type
"""

LOAD_PROFILES = "SELECT * FROM " + union_per_column(
    f"""SELECT extracted_at, taxi_type, '$c' AS column_name, count(*) AS n_rows,
               count(*) - count($c) AS n_null, count(DISTINCT $c) AS n_distinct,
               min($c)::DOUBLE AS min_value, max($c)::DOUBLE AS max_value
        FROM {ALL_LOADS} GROUP BY extracted_at, taxi_type""",
    "vendor_id passenger_count trip_distance ratecode_id pu_location_id do_location_id "
    "payment_type fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge "
    "total_amount congestion_surcharge airport_fee",
)
