"""Expected results of the recruiting jobs, as DuckDB SQL."""

from landfall.plans import expected_parts as part

_MEMBERS_CTE = f"""members AS (
    SELECT schema_name, table_name, unnest(json_keys(doc)) AS column_name,
           json_type(unnest(doc -> '$.*')) AS kind
    FROM (SELECT *, {part.try_parse_json_object("fields")} AS doc FROM recruiting_rows))"""

_SOURCE_TARGET_CTES = """
raw AS (FROM recruiting_rows WHERE schema_name = 'raw'),
stream AS (FROM recruiting_rows WHERE schema_name = 'stream')"""

RECRUITING_CATALOG_LISTING = f"""
WITH {_MEMBERS_CTE}
SELECT schema_name, table_name,
       row_number() OVER (PARTITION BY schema_name ORDER BY table_name)::INT AS table_no,
       coalesce(found, []) AS field_columns, row_count
FROM (SELECT schema_name, table_name, count(*) AS row_count FROM recruiting_rows GROUP BY ALL)
LEFT JOIN (SELECT schema_name, table_name, list_sort(list(DISTINCT column_name)) AS found
           FROM members GROUP BY ALL) USING (schema_name, table_name)
WHERE schema_name <> 'information_schema' AND schema_name NOT LIKE 'pg_%'
"""

RECRUITING_SCHEMA_DIFF = f"""
WITH {_MEMBERS_CTE},
types AS (
    SELECT schema_name, table_name, column_name,
           CASE count(DISTINCT name) WHEN 0 THEN 'null' WHEN 1 THEN max(name) ELSE 'mixed' END found
    FROM (SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                         WHEN kind <> 'NULL' THEN lower(kind) END AS name FROM members)
    WHERE schema_name IN ('raw', 'stream') GROUP BY ALL)
SELECT table_name, column_name, max(found) FILTER (schema_name = 'raw') AS expected_type,
       max(found) FILTER (schema_name = 'stream') AS actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN expected_type <> actual_type THEN 'type_differs' ELSE 'same' END AS status
FROM types GROUP BY table_name, column_name
"""

RECRUITING_RECONCILE = """
SELECT table_name, count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) stream_rows,
       min(created_at) FILTER (is_raw) AS raw_earliest, max(created_at) FILTER (is_raw) raw_latest,
       min(created_at) FILTER (NOT is_raw) AS stream_earliest,
       max(created_at) FILTER (NOT is_raw) AS stream_latest,
       count(*) FILTER (is_raw AND sides = 1) AS missing_rows,
       count(*) FILTER (NOT is_raw AND sides = 1) AS extra_rows
FROM (SELECT *, schema_name = 'raw' AS is_raw,
             count(DISTINCT schema_name) OVER (PARTITION BY table_name, id) AS sides
      FROM recruiting_rows WHERE schema_name IN ('raw', 'stream'))
GROUP BY ALL
"""

RECRUITING_OUTAGE_WINDOWS = f"""
WITH {_SOURCE_TARGET_CTES},
created AS (
    SELECT date_trunc('hour', created_at) AS slot,
           CASE WHEN NOT EXISTS (FROM stream WHERE (table_name, id) = (raw.table_name, raw.id))
                THEN created_at END AS lost_at
    FROM raw WHERE created_at IS NOT NULL AND table_name IN (SELECT table_name FROM stream)),
slots AS (
    SELECT slot, count(lost_at) > count(*) / 2 AS is_down,
           row_number() OVER (ORDER BY slot)
           - row_number() OVER (PARTITION BY is_down ORDER BY slot) AS run
    FROM created GROUP BY slot)
SELECT min(lost_at) AS first_lost, max(lost_at) AS last_lost, count(DISTINCT slot) AS hours,
       count(*) AS raw_rows, count(lost_at) missing_rows, 100 * missing_rows / raw_rows missing_pct
FROM created JOIN slots USING (slot) WHERE is_down GROUP BY run
"""

RECRUITING_BACKFILL_APPLICATIONS = f"""
WITH {_SOURCE_TARGET_CTES}
SELECT id, created_at, applied_at, fields, inserted
FROM (SELECT *, false AS inserted FROM stream
      UNION ALL SELECT *, true FROM raw ANTI JOIN stream USING (table_name, id))
WHERE table_name = 'applications'
"""

RECRUITING_BACKFILL_ALL_TABLES = f"""
WITH marked AS (
    SELECT *, CASE
        WHEN stream_rows = 0 THEN 'no_target' WHEN missing_rows = 0 THEN 'complete'
        WHEN table_name IN (SELECT table_name FROM ({RECRUITING_SCHEMA_DIFF})
                            WHERE status IN ('missing', 'extra')) THEN 'column_mismatch'
        ELSE 'backfilled' END AS outcome
    FROM ({RECRUITING_RECONCILE}) WHERE raw_rows > 0)
SELECT table_name, outcome AS status, CASE WHEN stream_rows > 0 THEN missing_rows END missing_rows,
       CASE WHEN outcome = 'backfilled' THEN missing_rows ELSE 0 END AS inserted_rows,
       nullif(stream_rows, 0) + inserted_rows AS target_rows
FROM marked
"""

RECRUITING_GAP_BACKFILL = f"""
WITH {_SOURCE_TARGET_CTES},
backed_up AS (
    SELECT *, doc -> '$.payload.payload.application' AS application,
           {part.integer_at("application", "id")} AS id
    FROM ({part.read_folder_lines("recruiting-data")})
    WHERE regexp_matches(object_key, '^recruiting-data/2025/12/0[5-8]/'))
SELECT id, {part.text_at("application", "status")} AS status,
       {part.time_at("application", "applied_at")} AS applied_at,
       {part.bigint_at("application", "candidate.id")} AS candidate_id,
       coalesce(applied_at BETWEEN '2025-12-05 17:13:00' AND '2025-12-08 23:59:00', false) AS in_gap
FROM backed_up
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM stream WHERE table_name = 'applications')
QUALIFY 1 = row_number() OVER (PARTITION BY id
    ORDER BY {part.time_at("doc", "timestamp")} DESC NULLS LAST, object_key DESC, line_no DESC)
"""
