"""DuckDB SQL for the results of :mod:`driftmend.queries.repair_logs`."""

_INLINE_WHITESPACE_CHARS = r"\t\v\f\r\x{85}\p{Z}"
_WHITESPACE_PATTERN = rf"[\n{_INLINE_WHITESPACE_CHARS}]"
_STALE_REFERENCE_PATTERN = "'payment_type([^a-z_]|$)'"


def _replies_sql(agent: str) -> str:
    return f"""(
        SELECT DISTINCT reply_id, incident_id, attempt_n, replied_at,
               coalesce(reply_text, '') AS body
        FROM agent_replies WHERE agent = '{agent}'
    )"""


def _trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _field_sql(key: str, default: str = "''") -> str:
    value = _trim_sql(
        f"regexp_extract(body, '(?im)^{key}:{_WHITESPACE_PATTERN}*(.*)', 1)"
    )
    return f"coalesce(nullif({value}, ''), {default})"


def _list_items_sql(key: str) -> str:
    block = rf"regexp_extract(body, '(?im)^{key}:[{_INLINE_WHITESPACE_CHARS}]*((\n{_WHITESPACE_PATTERN}*[-*].+)+)', 1)"
    return rf"""list_filter(
        CASE WHEN {block} <> '' THEN list_transform(
                 regexp_extract_all({block}, '.*[-*].*'), lambda line: trim(line, E' \t\r-*'))
             WHEN lower({_field_sql(key)}) <> 'none' THEN [{_field_sql(key)}]
             ELSE [] END,
        lambda item: item <> '')"""


def _to_integer_sql(digits: str) -> str:
    return f"coalesce(try_cast({digits} AS BIGINT), 0)"


def _criterion_sql(name: str) -> str:
    return f"""
        SELECT reply_id, '{name}', {_to_integer_sql("parts.score")},
               if(parts.score = '', entry, {_trim_sql("parts.note")})
        FROM (
            SELECT reply_id, {_field_sql(name)} AS entry,
                   regexp_extract(entry, '^([0-9]+){_WHITESPACE_PATTERN}*[-:](.*)', ['score', 'note']) AS parts
            FROM {_replies_sql("assessor")}
        )"""


def _normalize_sql(sql: str) -> str:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    collapsed_sql = rf"trim(regexp_replace({sql}, '[ \t\r\n]+', ' ', 'g'), ' ')"
    return f"translate({collapsed_sql}, '{letters}', '{letters.lower()}')"


def _latest_reply_sql(agent: str, select_expr: str) -> str:
    return f"""(
        SELECT incident_id, attempt_n, {select_expr} FROM {_replies_sql(agent)}
        QUALIFY row_number() OVER (
            PARTITION BY incident_id, attempt_n ORDER BY replied_at DESC, reply_id DESC
        ) = 1
    )"""


_FENCED_SQL = _trim_sql("regexp_extract(body, '(?is)```sql(.*?)```', 1)")
_PATCH = f"coalesce(nullif({_FENCED_SQL}, ''), current_sql)"
_FINDING = """CASE
    WHEN regexp_matches(patch, regexp_escape(lower(renamed_from)) || '([^a-z_]|$)')
        THEN 'stale_reference'
    WHEN contains(replace(patch, ' ', ''), 'coalesce(' || lower(renamed_to)) THEN 'dead_code'
    ELSE 'none'
END"""
_APPROVES = f"starts_with(lower({_field_sql('DECISION')}), 'approve')"
_OVERALL_SCORE = _to_integer_sql(f"regexp_extract({_field_sql('OVERALL')}, '[0-9]+')")

DIAGNOSES = f"""
SELECT reply_id, incident_id, {_field_sql("ROOT_CAUSE", "'upstream schema drift'")} AS root_cause,
       {_field_sql("WHY")} AS explanation, coalesce(left({_trim_sql("error_text")}, 200), '') AS evidence,
       coalesce(
           nullif(array_to_string({_list_items_sql("ACCEPTANCE_CRITERIA")}, chr(10)), ''),
           concat_ws(chr(10), 'remove all references to the old column',
                     'preserve payment_type_name', 'preserve all not_null checks',
                     'highest-grossing-day oracle returns a valid row')
       ) AS acceptance_criteria
FROM {_replies_sql("diagnoser")} LEFT JOIN repair_incidents USING (incident_id)
"""

FIXES = f"""
SELECT reply_id, incident_id, attempt_n, {_PATCH} AS patch_sql, {_FENCED_SQL} <> '' AS from_fence,
       {_field_sql("SUMMARY", "'patched staging SQL'")} AS summary,
       {_field_sql("BLAST_RADIUS", "'low'")} AS blast_radius
FROM {_replies_sql("fixer")} LEFT JOIN repair_incidents USING (incident_id)
"""

VERDICTS = f"""
SELECT reply_id, incident_id, attempt_n, if({_APPROVES}, 'approve', 'reject') AS decision,
       if(regexp_full_match(stated, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'),
          stated, '0')::DOUBLE AS confidence,
       {_field_sql("RATIONALE", "left(body, 200)")} AS rationale
FROM (SELECT *, {_field_sql("CONFIDENCE")} AS stated FROM {_replies_sql("reviewer")})
"""

SCORECARDS = f"""
SELECT reply_id, 'overall' AS criterion, {_OVERALL_SCORE} AS score,
       {_field_sql("REASON", "left(body, 200)")} AS note
FROM {_replies_sql("assessor")}
UNION ALL {_criterion_sql("correctness_contract")}
UNION ALL {_criterion_sql("minimality")}
UNION ALL {_criterion_sql("readability")}
UNION ALL {_criterion_sql("no_dead_code")}
UNION ALL {_criterion_sql("robustness")}
"""

LIST_ITEMS = f"""
SELECT reply_id, field_name, generate_subscripts(items, 1)::INT AS item_n, unnest(items) AS item
FROM (
    SELECT reply_id, 'ACCEPTANCE_CRITERIA' AS field_name, {_list_items_sql("ACCEPTANCE_CRITERIA")} AS items
    FROM {_replies_sql("diagnoser")}
    UNION ALL SELECT reply_id, 'CORRECTNESS', {_list_items_sql("CORRECTNESS")} FROM {_replies_sql("reviewer")}
    UNION ALL SELECT reply_id, 'QUALITY', {_list_items_sql("QUALITY")} FROM {_replies_sql("reviewer")}
)
"""

RULE_VERDICTS = f"""
SELECT reply_id, incident_id, attempt_n, if(finding = 'none', 'approve', 'reject') AS decision,
       finding,
       CASE finding WHEN 'none' THEN 0.92 WHEN 'dead_code' THEN 0.8 ELSE 0.9 END::DOUBLE
           AS confidence
FROM (
    SELECT *, lower({_PATCH}) AS patch, {_FINDING} AS finding
    FROM {_replies_sql("fixer")} JOIN repair_incidents USING (incident_id)
)
"""

CHANGED_LINES = rf"""
WITH patches AS (
    SELECT *, {_PATCH} AS patch FROM {_replies_sql("fixer")} JOIN repair_incidents USING (incident_id)
), balances AS (
    SELECT reply_id, incident_id, attempt_n, rtrim(line, E' \t\r') AS content,
           if(content = '', 0, sum(weight)) AS surplus
    FROM (
        SELECT *, unnest(string_split(patch, chr(10))) AS line, 1 AS weight FROM patches
        UNION ALL SELECT *, unnest(string_split(current_sql, chr(10))), -1 FROM patches
    )
    GROUP BY 1, 2, 3, 4
)
SELECT reply_id, incident_id, attempt_n, sum(greatest(surplus, 0))::BIGINT AS lines_added,
       sum(greatest(-surplus, 0))::BIGINT AS lines_removed,
       lines_added + lines_removed > 0 AND lines_added <= 2 AND lines_removed <= 2 AS minimal
FROM balances
GROUP BY 1, 2, 3
"""

REPAIR_OUTCOMES = f"""
WITH attempts AS (
    FROM {_latest_reply_sql("reviewer", f"{_APPROVES} AS approved")}
    LEFT JOIN {_latest_reply_sql("assessor", f"{_OVERALL_SCORE} AS score")} USING (incident_id, attempt_n)
    JOIN repair_incidents USING (incident_id)
    WHERE attempt_n BETWEEN 1 AND max_attempts
), shipped AS (
    SELECT incident_id, attempt_n AS shipped_n, score AS quality FROM attempts
    WHERE approved AND (score IS NULL OR score >= quality_min OR attempt_n = max_attempts)
    QUALIFY attempt_n = min(attempt_n) OVER (PARTITION BY incident_id)
)
SELECT incident_id,
       CASE WHEN shipped_n IS NOT NULL THEN 'deployed'
            WHEN coalesce(max(attempt_n), 0) >= incidents.max_attempts THEN 'needs_human'
            ELSE 'open' END AS outcome,
       coalesce(shipped_n, max(attempt_n), 0) AS attempts,
       count(*) FILTER (NOT approved AND attempt_n <= coalesce(shipped_n, attempt_n))::INT
           AS rejections,
       quality
FROM repair_incidents AS incidents
LEFT JOIN shipped USING (incident_id)
LEFT JOIN attempts USING (incident_id)
GROUP BY incident_id, incidents.max_attempts, shipped_n, quality
"""

DEPLOYED_PATCHES = f"""
SELECT incident_id, asset_name, attempt_n, {_FINDING} AS finding,
       finding <> 'stale_reference' AND contains(patch, lower(renamed_to)) AS healed
FROM (
    SELECT *, lower({_PATCH}) AS patch
    FROM (SELECT incident_id, attempts AS attempt_n, outcome FROM ({REPAIR_OUTCOMES}))
    LEFT JOIN {_latest_reply_sql("fixer", "body")} USING (incident_id, attempt_n)
    JOIN repair_incidents USING (incident_id)
    WHERE outcome = 'deployed'
)
"""

ASSETS_AFTER_DEPLOYMENT = rf"""
WITH shipped AS (
    SELECT *, if(body IS NULL, NULL, {_PATCH}) AS patch, array_to_string(list_transform(
               regexp_extract_all(current_sql, '\w+|\W+'),
               lambda token: if(lower(token) = lower(renamed_from), renamed_to, token)
           ), '') AS wanted
    FROM (SELECT incident_id, attempts AS attempt_n, outcome FROM ({REPAIR_OUTCOMES}))
    LEFT JOIN {_latest_reply_sql("fixer", "body")} USING (incident_id, attempt_n)
    JOIN repair_incidents USING (incident_id)
    WHERE outcome = 'deployed'
), verified AS (
    SELECT *, ({_normalize_sql("patch")} = {_normalize_sql("coalesce(wanted, '')")}) IS TRUE AS sound
    FROM shipped
)
SELECT asset_name, if(sound, patch, sql_text) AS sql_text,
       count(*) FILTER (sound) OVER asset AS n_deployed,
       count(*) FILTER (NOT sound) OVER asset AS n_withheld,
       if(sound, verified.incident_id, NULL) AS incident_id, if(sound, attempt_n, NULL) AS attempt_n
FROM sql_assets LEFT JOIN verified USING (asset_name)
WINDOW asset AS (PARTITION BY asset_name)
QUALIFY row_number() OVER (asset ORDER BY sound DESC, opened_at DESC, verified.incident_id DESC) = 1
"""

STALE_ASSETS = f"""
SELECT asset_name, len(pieces)::INT - 1 AS n_stale,
       if(n_stale > 0, len(string_split(pieces[1], chr(10))), NULL)::INT AS first_stale_line,
       contains(body, 'payment_method') AS has_new_name, n_stale = 0 AND has_new_name AS is_fixed
FROM (
    SELECT asset_name, lower(coalesce(sql_text, '')) AS body,
           string_split_regex(body || ' .', {_STALE_REFERENCE_PATTERN}) AS pieces
    FROM sql_assets
)
"""

REWRITTEN_ASSETS = r"""
SELECT asset_name,
       array_to_string(list_transform(
           tokens, lambda token: if(lower(token) = 'payment_type', 'payment_method', token)
       ), '') AS patched_sql,
       len(list_filter(tokens, lambda token: lower(token) = 'payment_type'))::INT AS n_replaced
FROM (SELECT asset_name, regexp_extract_all(sql_text, '\w+|\W+') AS tokens FROM sql_assets)
WHERE n_replaced > 0
"""

BLAST_RADIUS = f"""
WITH RECURSIVE edges AS (
    SELECT asset_name AS dependent, unnest(depends_on) AS upstream FROM sql_assets
), affected(asset_name, hops, cause) USING KEY (asset_name) AS (
    SELECT asset_name, 0, asset_name FROM sql_assets WHERE regexp_matches(lower(sql_text), {_STALE_REFERENCE_PATTERN})
    UNION ALL
    SELECT dependent, min(hops) + 1, min(cause)
    FROM affected JOIN edges ON upstream = asset_name
    WHERE dependent NOT IN (SELECT asset_name FROM recurring.affected)
    GROUP BY dependent
)
SELECT * FROM affected
"""
