"""DuckDB SQL for the exact results of :mod:`driftmend.queries.drift`."""

from driftmend.queries.dataset_sql import (
    ALL_LOADS,
    TRIP_KEY,
    LATEST_VERSION_ORDER,
    STAGED_COLUMNS,
    unpivot_sql,
    schema_sql,
    union_per_column,
    report,
    staged_sql,
)

_OLD_AND_NEW_TRIPS = "(SELECT *, false AS is_new FROM raw_trips UNION ALL SELECT *, true FROM incoming_trips)"
_MONEY_COLUMNS = (
    "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount "
    "congestion_surcharge airport_fee"
)


def _types_and_nulls_sql(table: str) -> str:
    return f"""(
        SELECT column_name, data_type, count(cells.column_name) - count(value) AS n_null
        FROM {schema_sql(table)} LEFT JOIN {unpivot_sql(table)} AS cells USING (column_name)
        GROUP BY column_name, data_type
    )"""


def _value_distribution_sql(table: str) -> str:
    return f"""(
        SELECT column_name, if(value = '-0.0', '0.0', value) AS spelling,
               count(*) / (SELECT count(*) FROM {table}) AS share
        FROM {unpivot_sql(table)}
        GROUP BY 1, 2
    )"""


SCHEMA_DRIFT = f"""
SELECT column_name,
       CASE WHEN b.data_type IS NULL THEN 'missing'
            WHEN a.data_type IS NULL THEN 'added'
            WHEN a.data_type <> b.data_type THEN 'retyped'
            WHEN a.n_null = 0 AND b.n_null > 0 THEN 'newly_nullable'
            ELSE 'unchanged' END AS drift_kind,
       a.data_type AS old_type, b.data_type AS new_type,
       a.n_null AS old_nulls, b.n_null AS new_nulls
FROM {_types_and_nulls_sql("raw_trips")} AS a
FULL JOIN {_types_and_nulls_sql("drifted_trips")} AS b USING (column_name)
"""

RENAME_MATCHES = f"""
WITH old_columns AS {schema_sql("raw_trips")}, new_columns AS {schema_sql("drifted_trips")},
scores AS (
    SELECT lost.column_name AS old_column, added.column_name AS new_column,
           coalesce(sum(least(a.share, b.share)) FILTER (b.share IS NOT NULL), 0) AS score
    FROM (FROM old_columns ANTI JOIN new_columns USING (column_name)) AS lost
    JOIN (FROM new_columns ANTI JOIN old_columns USING (column_name)) AS added USING (data_type)
    LEFT JOIN {_value_distribution_sql("raw_trips")} AS a ON a.column_name = lost.column_name
    LEFT JOIN {_value_distribution_sql("drifted_trips")} AS b
        ON b.column_name = added.column_name AND a.spelling IS NOT DISTINCT FROM b.spelling
    GROUP BY 1, 2
)
SELECT *, (row_number() OVER rivals)::INT AS place,
       place = 1 AND score >= 0.8 AND score - lead(score, 1, 0) OVER rivals >= 0.1 AS accepted
FROM scores
WINDOW rivals AS (PARTITION BY old_column ORDER BY score DESC, new_column)
"""

CAST_AUDIT = f"""
WITH counts AS (
    SELECT column_name, value, count(*) AS n,
           regexp_full_match(value, ' *[+-]?[0-9]+([.][0-9]+)? *') AS converts
    FROM {unpivot_sql("drifted_trips")}
    GROUP BY column_name, value
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (converts), 0)::BIGINT AS n_convertible,
       coalesce(sum(n) FILTER (NOT converts), 0)::BIGINT AS n_failed,
       first(value ORDER BY n DESC, value) FILTER (NOT converts) AS commonest_failure,
       n_failed = 0 AS lossless
FROM {schema_sql("raw_trips")} AS a
JOIN {schema_sql("drifted_trips")} AS b USING (column_name)
LEFT JOIN counts USING (column_name)
WHERE a.data_type IN ('bigint', 'double') AND b.data_type = 'string'
GROUP BY column_name
"""

PROPOSED_MAPPING = f"""
SELECT column_name, if(drift_kind = 'missing', new_column, column_name) AS source_column,
       CASE drift_kind WHEN 'missing' THEN if(new_column IS NULL, 'absent', 'rename')
            WHEN 'retyped' THEN 'cast' ELSE 'keep' END AS action,
       coalesce(n_failed, 0) AS lost_values
FROM ({SCHEMA_DRIFT})
LEFT JOIN ({CAST_AUDIT}) USING (column_name)
LEFT JOIN (
    FROM ({RENAME_MATCHES}) WHERE accepted QUALIFY count(*) OVER (PARTITION BY new_column) = 1
) ON old_column = column_name
WHERE drift_kind <> 'added'
"""

REPORT_DIFFERENCES = f"""
SELECT pickup_date, taxi_type, payment_type_name,
       CASE WHEN a.trip_count IS NULL THEN 'added' WHEN b.trip_count IS NULL THEN 'removed'
            ELSE 'changed' END AS diff_kind,
       a.trip_count AS old_trip_count, b.trip_count AS new_trip_count,
       a.total_amount AS old_total_amount, b.total_amount AS new_total_amount
FROM {report(staged_sql())} AS a
FULL JOIN {report(staged_sql(ALL_LOADS))} AS b USING (pickup_date, taxi_type, payment_type_name)
WHERE (a.trip_count, a.total_passengers) IS DISTINCT FROM (b.trip_count, b.total_passengers)
   OR greatest(abs(a.total_distance - b.total_distance),
               abs(a.total_fare_amount - b.total_fare_amount),
               abs(a.total_amount - b.total_amount),
               abs(a.avg_trip_distance - b.avg_trip_distance),
               abs(a.avg_fare_amount - b.avg_fare_amount)) > 0.005
"""

STAGED_ROW_DIFFERENCES = f"""
SELECT {STAGED_COLUMNS}, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
FROM (SELECT *, false AS is_new FROM {staged_sql()} UNION ALL SELECT *, true FROM {staged_sql(ALL_LOADS)})
GROUP BY {STAGED_COLUMNS}
HAVING n_old <> n_new
"""

PAYMENT_NAME_SHIFT = f"""
SELECT coalesce(payment_type_name, 'unknown') AS payment_type_name,
       count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
       old_rows / greatest(sum(old_rows) OVER (), 1) AS old_share,
       new_rows / greatest(sum(new_rows) OVER (), 1) AS new_share,
       count(payment_type) FILTER (NOT is_new AND payment_type_id IS NULL) AS old_unmatched,
       count(payment_type) FILTER (is_new AND payment_type_id IS NULL) AS new_unmatched,
       abs(new_share - old_share) >= 0.18 * old_share AS needs_human
FROM {_OLD_AND_NEW_TRIPS} LEFT JOIN payment_lookup ON payment_type = payment_type_id
GROUP BY 1
"""

NULL_AND_SCALE_DRIFT = """
SELECT *, round(new_null_rate - old_null_rate, 12) > 0.1 AS nulls_drifted,
       coalesce(new_median > 2 * old_median OR old_median > 2 * new_median, false) AS scale_drifted
FROM """ + union_per_column(
    f"""SELECT vendor_id, '$c' AS column_name,
               avg(($c IS NULL)::INT) FILTER (NOT is_new) AS old_null_rate,
               avg(($c IS NULL)::INT) FILTER (is_new) AS new_null_rate,
               quantile_disc($c, 0.5) FILTER ($c > 0 AND NOT is_new) AS old_median,
               quantile_disc($c, 0.5) FILTER ($c > 0 AND is_new) AS new_median
        FROM {_OLD_AND_NEW_TRIPS} GROUP BY vendor_id HAVING count(DISTINCT is_new) = 2""",
    "passenger_count trip_distance fare_amount tip_amount total_amount",
)

CODE_SHARE_DRIFT = "SELECT * FROM " + union_per_column(
    f"""SELECT vendor_id, '$c' AS column_name,
               sum(abs(n_old / old_total - n_new / new_total)) / 2 AS share_distance,
               count(*) FILTER (n_old = 0) AS new_values, count(*) FILTER (n_new = 0) AS lost_values
        FROM (
            SELECT vendor_id, count(*) FILTER (NOT is_new) AS n_old,
                   count(*) FILTER (is_new) AS n_new,
                   sum(n_old) OVER (PARTITION BY vendor_id) AS old_total,
                   sum(n_new) OVER (PARTITION BY vendor_id) AS new_total
            FROM {_OLD_AND_NEW_TRIPS} GROUP BY vendor_id, $c
        )
        WHERE old_total > 0 AND new_total > 0
        GROUP BY vendor_id""",
    "payment_type ratecode_id store_and_fwd_flag pu_location_id do_location_id",
)

KS_DISTANCES = "SELECT * FROM " + union_per_column(
    f"""SELECT pu_location_id, '$c' AS column_name, n_old, n_new,
               max(abs(old_upto / n_old - new_upto / n_new)) AS ks_distance
        FROM (
            SELECT pu_location_id,
                   (sum(olds) OVER whole)::BIGINT AS n_old, (sum(news) OVER whole)::BIGINT AS n_new,
                   sum(olds) OVER (whole ORDER BY $c) AS old_upto,
                   sum(news) OVER (whole ORDER BY $c) AS new_upto
            FROM (
                SELECT pu_location_id, $c, count(*) FILTER (is_new) AS news, count(*) - news AS olds
                FROM {_OLD_AND_NEW_TRIPS} WHERE $c IS NOT NULL GROUP BY 1, 2
            )
            WINDOW whole AS (PARTITION BY pu_location_id)
        )
        WHERE n_old > 0 AND n_new > 0
        GROUP BY pu_location_id, n_old, n_new""",
    "trip_distance fare_amount total_amount",
)

CLOCK_SHIFTS = f"""
WITH hourly AS (
    SELECT vendor_id, is_new, hour(pickup_datetime) AS h, count(*) AS n,
           (sum(n) OVER (PARTITION BY vendor_id, is_new))::BIGINT AS total
    FROM {_OLD_AND_NEW_TRIPS} WHERE pickup_datetime IS NOT NULL
    GROUP BY 1, 2, 3
), fits AS (
    SELECT a.vendor_id, a.total AS n_old, b.total AS n_new,
           ((b.h - a.h + 35) % 24 - 11)::INT AS shift_hours,
           sum(a.n * b.n) AS correlation, sum(least(a.n / a.total, b.n / b.total)) AS overlap
    FROM hourly AS a JOIN hourly AS b
        ON a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND NOT a.is_new AND b.is_new
    GROUP BY 1, 2, 3, 4
)
SELECT vendor_id, n_old, n_new, shift_hours,
       max(if(shift_hours = 0, overlap, 0)) OVER (PARTITION BY vendor_id) AS overlap_before,
       overlap AS overlap_after
FROM fits
QUALIFY row_number() OVER (
    PARTITION BY vendor_id ORDER BY correlation DESC, abs(shift_hours), shift_hours DESC
) = 1
"""

CLOCK_CORRECTED_LOADS = f"""
WITH vendors AS (
    SELECT vendor_id AS vendor, shift_hours AS shift, overlap_after - overlap_before AS gain,
           2 * sqrt(1 / n_old + 1 / n_new) AS chance, gain >= greatest(0.1, chance) AS moved,
           gain < least(0.1, chance) AND overlap_before > chance AS steady
    FROM ({CLOCK_SHIFTS})
), known AS (
    SELECT DISTINCT struct_pack({TRIP_KEY})::VARCHAR AS trip FROM raw_trips
)
SELECT * REPLACE (pickup_datetime - to_hours(shift_hours) AS pickup_datetime,
                  dropoff_datetime - to_hours(shift_hours) AS dropoff_datetime)
FROM (
    SELECT trips.*, if(moved AND trip IS NULL, shift, 0) AS shift_hours,
           CASE WHEN moved THEN if(trip IS NULL, 'restored', 'known_record')
                WHEN steady THEN 'steady' ELSE 'undecided' END AS clock
    FROM incoming_trips AS trips
    LEFT JOIN vendors ON vendor_id IS NOT DISTINCT FROM vendor
    LEFT JOIN known ON struct_pack({TRIP_KEY})::VARCHAR = trip
)
"""

PAYMENT_CODE_REMAPS = f"""
WITH latest AS (
    SELECT vendor_id, ({TRIP_KEY}, vendor_id) AS trip, is_new, payment_type FROM {_OLD_AND_NEW_TRIPS}
    WHERE payment_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip, is_new ORDER BY {LATEST_VERSION_ORDER}) = 1
), claims AS (
    SELECT b.vendor_id, b.payment_type AS new_code, a.payment_type AS old_code, count(*) AS n
    FROM latest AS a JOIN latest AS b ON a.trip IS NOT DISTINCT FROM b.trip AND a.is_new < b.is_new
    GROUP BY 1, 2, 3
    UNION SELECT vendor_id, payment_type, payment_type, 0 FROM incoming_trips
    WHERE payment_type IS NOT NULL
), codes AS (
    SELECT *, (sum(n) OVER code)::BIGINT AS n_records FROM claims
    WINDOW code AS (PARTITION BY vendor_id, new_code)
    QUALIFY row_number() OVER (code ORDER BY n DESC, old_code) = 1
), planned AS (
    SELECT *, old_code <> new_code AND row_number() OVER (
        PARTITION BY vendor_id, old_code ORDER BY n DESC, old_code <> new_code, new_code
    ) = 1 AS moves
    FROM codes
), proven AS (
    SELECT vendor_id AS vendor, sum(n) FILTER (moves) AS yes, sum(n_records) FILTER (moves) AS total
    FROM planned GROUP BY vendor_id
    HAVING count(DISTINCT if(moves, old_code, new_code)) = count(*)
       AND yes / total >= 0.8 AND yes > total / 2 + sqrt(total)
)
SELECT vendor_id, new_code, old_code, n_records, n / n_records AS share,
       moves AND total IS NOT NULL AS remapped, old_code <> new_code AND NOT remapped AS undecided
FROM planned LEFT JOIN proven ON vendor_id IS NOT DISTINCT FROM vendor
WHERE n_records > 0
"""

LOADS_WITH_BASELINE_CODES = f"""
SELECT trips.* REPLACE (if(remapped, old_code, payment_type) AS payment_type),
       trips.payment_type AS sent_code, undecided IS TRUE AS undecided
FROM incoming_trips AS trips LEFT JOIN ({PAYMENT_CODE_REMAPS}) AS remaps
    ON trips.vendor_id IS NOT DISTINCT FROM remaps.vendor_id AND payment_type = new_code
"""

LOADS_IN_BASELINE_UNITS = f"""
WITH factors AS (
    SELECT vendor_id AS vendor, coalesce(pow(10, round(log10(
        quantile_disc(total_amount, 0.5) FILTER (total_amount > 0 AND is_new)
        / quantile_disc(total_amount, 0.5) FILTER (total_amount > 0 AND NOT is_new)
    ))), 1) AS unit_factor
    FROM {_OLD_AND_NEW_TRIPS} GROUP BY vendor_id
)
SELECT * EXCLUDE (vendor) REPLACE ({", ".join(f"{c} / unit_factor AS {c}" for c in _MONEY_COLUMNS.split())})
FROM incoming_trips JOIN factors ON vendor_id IS NOT DISTINCT FROM vendor
"""

# The distance coefficient comes from regressing fare on the residuals of distance on duration.
# The intercept and duration coefficient come from regressing the remaining fare on duration.
FARE_DEVIATIONS = f"""
WITH usable AS (
    SELECT vendor_id, is_new, fare_amount AS fare, trip_distance AS miles,
           date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS mins
    FROM {_OLD_AND_NEW_TRIPS}
    WHERE fare > 0 AND miles > 0 AND miles <= 100 AND mins > 0 AND mins <= 180
), training AS (
    FROM usable WHERE NOT is_new AND fare <= 500
), by_distance AS (
    SELECT regr_slope(fare, miles - mins * (SELECT regr_slope(miles, mins) FROM training)) AS slope
    FROM training
), model AS (
    SELECT regr_intercept(fare - slope * miles, mins) AS intercept, any_value(slope) AS per_mile,
           regr_slope(fare - slope * miles, mins) AS per_minute
    FROM training, by_distance
)
SELECT vendor_id, count(*) AS n_rows, avg(fare) AS mean_fare, avg(fitted) AS mean_predicted,
       sqrt(avg((fare - fitted) ** 2)) AS rmse, intercept, per_mile, per_minute
FROM (SELECT *, intercept + per_mile * miles + per_minute * mins AS fitted FROM usable, model)
WHERE is_new
GROUP BY vendor_id, intercept, per_mile, per_minute
"""
