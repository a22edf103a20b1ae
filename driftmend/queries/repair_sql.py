"""DuckDB SQL for the results of :mod:`driftmend.queries.repair`."""

from driftmend.queries.dataset_sql import (
    YEAR_2022_FILTER,
    TRIP_KEY,
    LATEST_VERSION_ORDER,
    PATCHED_LOAD,
    VALID_AMOUNTS_FILTER,
    union_per_column,
    report,
    staged_sql,
    top_day_sql,
)

_TRIP_JOIN_CONDITION = " AND ".join(
    f"tried.{c} IS NOT DISTINCT FROM known.{c}" for c in TRIP_KEY.split(", ")
)
_INTEGER_COLUMNS = (
    "vendor_id",
    "pu_location_id",
    "do_location_id",
    "payment_method",
    "dispatch_channel",
)


def _to_double_sql(column: str) -> str:
    is_number = f"regexp_full_match({column}, ' *[+-]?[0-9]+([.][0-9]+)? *')"
    return f"if({is_number}, {column}, NULL)::DOUBLE AS {column}"


def _column_value_sql(name_expr: str) -> str:
    cases = " ".join(f"WHEN '{column}' THEN {column}" for column in _INTEGER_COLUMNS)
    return f"coalesce(CASE lower({name_expr}) {cases} END, default_code)"


def _verification_sql(variant: str, source: str) -> str:
    return f"""(
        WITH trips AS {staged_sql(source)}
        SELECT '{variant}' AS variant, if(null_dropoffs = 0, 'green', 'red') AS run_status,
               if(gross_revenue > 0, 'green', 'red') AS answer_status,
               run_status = 'green' AND answer_status = 'green' AS healed,
               pickup_date, gross_revenue
        FROM (SELECT count(*) - count(dropoff_datetime) AS null_dropoffs FROM trips)
        LEFT JOIN {top_day_sql("trips")} ON true
    )"""


CONFORMED_LOAD = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       {_to_double_sql("ratecode_id")}, store_and_fwd_flag, pu_location_id, do_location_id,
       payment_method AS payment_type, fare_amount, extra, mta_tax, gratuity_amount AS tip_amount,
       tolls_amount, improvement_surcharge, total_amount, {_to_double_sql("congestion_surcharge")},
       NULL::DOUBLE AS airport_fee, taxi_type, extracted_at
FROM drifted_trips
"""

CANDIDATE_REVIEWS = f"""
WITH winners AS (
    FROM (
        SELECT *, {_column_value_sql("code_column")} AS payment_type,
               {_column_value_sql("join_column")} AS name_code
        FROM drifted_trips, repair_candidates
        WHERE vendor_id IS NOT NULL AND {YEAR_2022_FILTER}
    )
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id, {TRIP_KEY} ORDER BY {LATEST_VERSION_ORDER}, name_code DESC
    ) = 1
), tried AS (
    SELECT winners.*, coalesce(payment_type_name, 'unknown') AS payment_type_name
    FROM winners LEFT JOIN payment_lookup ON name_code = payment_type_id
    WHERE {VALID_AMOUNTS_FILTER}
), trials AS (
    SELECT candidate_id,
           bool_and(tried.dropoff_datetime IS NOT NULL) AND max(tried.total_amount) > 0 AS sound,
           count(known.trip_id) FILTER (
               tried.payment_type IS DISTINCT FROM known.payment_type
               OR tried.payment_type_name <> known.payment_type_name
           ) AS changed
    FROM tried LEFT JOIN {staged_sql()} AS known ON {_TRIP_JOIN_CONDITION}
    GROUP BY candidate_id
), findings AS (
    SELECT candidate_id,
           lower(code_column) IN {_INTEGER_COLUMNS}
               AND lower(join_column) IN {_INTEGER_COLUMNS} AS resolves,
           if(resolves, coalesce(changed, 0), NULL) AS changed_trips,
           CASE WHEN NOT resolves THEN 'unresolved'
                WHEN sound IS NOT true THEN 'failed_check'
                WHEN changed > 0 THEN 'changes_known_trips'
                WHEN default_code IS NOT NULL THEN 'needless_default'
                ELSE 'none' END AS finding
    FROM repair_candidates LEFT JOIN trials USING (candidate_id)
)
SELECT candidate_id, if(finding = 'none', 'approve', 'reject') AS decision, finding, changed_trips,
       row_number() OVER (ORDER BY finding <> 'none', changed_trips, candidate_id)::INT AS place
FROM findings
"""

REPAIR_ATTEMPTS = f"""
WITH attempts AS (
    SELECT *, row_number() OVER (ORDER BY candidate_id)::INT AS attempt_n, count(*) OVER () AS n
    FROM ({CANDIDATE_REVIEWS})
)
SELECT max_attempts, attempt_n, candidate_id, decision, finding,
       CASE WHEN decision = 'approve' THEN 'deploy'
            WHEN attempt_n IN (max_attempts, n) THEN 'needs_human'
            ELSE 'fix' END AS next_step
FROM attempts JOIN (VALUES (3), (5)) AS limits(max_attempts) ON attempt_n <= max_attempts
WHERE attempt_n <= ALL (SELECT attempt_n FROM attempts WHERE decision = 'approve')
"""

VERIFICATIONS = f"""
SELECT * FROM {_verification_sql("baseline", "raw_trips")}
UNION ALL SELECT 'unpatched', 'red', 'red', false, NULL, NULL
UNION ALL SELECT * FROM {_verification_sql("patched", PATCHED_LOAD)}
"""

_PASSING_REPLACEMENTS = union_per_column(
    f"""(
        WITH tried AS {staged_sql("(SELECT *, $c AS payment_type FROM drifted_trips)")}
        FROM (
            SELECT '$c' AS new_column, count(*) AS staged_rows
            FROM tried LEFT JOIN {staged_sql()} AS known ON {_TRIP_JOIN_CONDITION}
            HAVING bool_and(tried.dropoff_datetime IS NOT NULL) AND max(tried.total_amount) > 0
               AND bool_and(tried.payment_type IS NOT DISTINCT FROM known.payment_type)
                   FILTER (known.trip_id IS NOT NULL)
        ), {top_day_sql("tried")}
    )""",
    "payment_method dispatch_channel",
)

LOAD_REPAIR_OUTCOMES = f"""
SELECT 'drifted_trips' AS load_name,
       if(new_column IS NULL, 'needs_human', 'healed') AS final_status, *
FROM (SELECT 'payment_type' AS old_column)
LEFT JOIN (FROM {_PASSING_REPLACEMENTS} QUALIFY count(*) OVER () = 1) ON true
UNION ALL BY NAME SELECT 'incoming_trips' AS load_name, 'noop' AS final_status
"""

REPORT_OF_REPAIRED_HISTORY = f"""
WITH proven AS (
    SELECT new_column FROM {_PASSING_REPLACEMENTS} QUALIFY count(*) OVER () = 1
), history AS (
    FROM raw_trips UNION ALL BY NAME FROM {PATCHED_LOAD} WHERE EXISTS (FROM proven)
)
SELECT days.*, if(new_column IS NULL, 'needs_human', 'healed') AS final_status, new_column
FROM {report(staged_sql("history"))} AS days LEFT JOIN proven ON true
"""
