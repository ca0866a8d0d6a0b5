"""DuckDB SQL queries that define the expected output of the archive jobs."""

from landfall.plans import expected_parts as part

_PAYLOADS_CTE = f"""payloads AS (
    SELECT CASE WHEN json_type(doc, '$.payload') = 'OBJECT' THEN doc -> '$.payload' ELSE doc END p
    FROM ({part.read_folder_lines("webhook-data")}) WHERE doc IS NOT NULL)"""

_MEMBER_TYPE = """CASE json_type(member)
    WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool' WHEN 'ARRAY' THEN 'list'
    WHEN 'OBJECT' THEN 'dict' WHEN 'NULL' THEN 'null'
    ELSE CASE WHEN regexp_matches(member, '[.eE]') THEN 'float' ELSE 'int' END END"""

BUCKET_INVENTORY = """
SELECT CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) ELSE '' END folder,
       last_modified::DATE AS modified_date, count(*) FILTER (size > 0) AS files,
       count(*) FILTER (size = 0) AS empty_files, sum(size)::BIGINT AS total_bytes,
       min(object_key) FILTER (size > 0) AS first_key, max(last_modified) AS newest
FROM (SELECT *, octet_length(content) AS size FROM bucket_objects) GROUP BY ALL
"""

HISTORY_ARCHIVE_COPY = """
SELECT object_key AS source_key, 'historical/' || object_key[14:] AS dest_key,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM bucket_objects WHERE starts_with(object_key, 'webhook-data/') AND size_bytes > 0
"""

HISTORY_FIELD_PROFILE = f"""
WITH {_PAYLOADS_CTE},
required AS (
    SELECT unnest(['version', 'organizationId', 'networkId', 'deviceSerial', 'alertType']) field),
counts AS (
    SELECT field, sum(seen)::BIGINT AS present_count, (SELECT count(*) FROM payloads) AS total
    FROM (SELECT unnest(json_keys(p)) AS field, 1 AS seen FROM payloads
          UNION ALL SELECT field, 0 FROM required)
    GROUP BY field)
SELECT field, present_count, total - present_count AS missing_count,
       100 * present_count / nullif(total, 0) AS present_pct,
       present_count < 0.95 * total AS is_optional, field IN (FROM required) AS is_required
FROM counts
"""

HISTORY_TYPE_DISTRIBUTION = f"""
WITH {_PAYLOADS_CTE},
types AS (
    SELECT 'alert_type' AS dimension, p ->> 'alertType' AS name FROM payloads
    UNION ALL
    SELECT 'trigger_type', p ->> '$.alertData.triggerData[0].trigger.type' FROM payloads
    WHERE json_array_length(p, '$.alertData.triggerData') > 0)
SELECT dimension, coalesce(name, 'unknown') AS type_name, count(*) AS payload_count,
       100 * count(*) / (SELECT count(*) FROM payloads) AS pct
FROM types GROUP BY 1, 2
"""

HISTORY_DETAIL_PROFILE = f"""
WITH {_PAYLOADS_CTE},
typed AS (
    SELECT coalesce(p ->> 'alertType', 'unknown') AS alert_type, p -> 'alertData' AS details,
           count(*) OVER (PARTITION BY alert_type) AS total
    FROM payloads)
SELECT alert_type, field, list_sort(list(DISTINCT {_MEMBER_TYPE})) AS kinds,
       count(*) AS present_count, 100 * count(*) / max(total) AS present_pct
FROM (SELECT *, unnest(json_keys(details)) AS field, unnest(details -> '$.*') AS member FROM typed)
GROUP BY alert_type, field
"""

RAW_PAYLOAD_PROFILE = f"""
WITH documents AS (
    SELECT {part.try_parse_json_object("text")} AS doc FROM {part.read_folder_files("raw")} WHERE doc IS NOT NULL),
kinds AS (
    SELECT field, {_MEMBER_TYPE} AS kind, count(*) AS kind_count
    FROM (SELECT unnest(json_keys(doc)) AS field, unnest(doc -> '$.*') AS member FROM documents)
    GROUP BY ALL)
SELECT *, (sum(kind_count) OVER (PARTITION BY field))::BIGINT AS present_count,
       100 * present_count / (SELECT count(*) FROM documents) AS present_pct,
       present_count < 0.95 * (SELECT count(*) FROM documents) AS is_optional,
       bool_or(kind = 'dict') OVER (PARTITION BY field) AS is_nested
FROM kinds
"""

BUCKET_PREFIX_LISTING = """
SELECT *, count(*) FILTER (size_bytes > 0) OVER (PARTITION BY prefix) AS prefix_files,
       (sum(size_bytes) OVER (PARTITION BY prefix))::BIGINT AS prefix_bytes
FROM (SELECT regexp_extract(object_key, '^(raw|backup|webhook-data|copy-job/2025/12/19)/') prefix,
             object_key, octet_length(content) AS size_bytes
      FROM bucket_objects)
WHERE prefix <> ''
"""
