"""Expected results of the alert jobs, as DuckDB SQL."""

from landfall.plans import expected_parts as part

ALERT_WAREHOUSE_SETUP = """
SELECT 'alerts' AS object_name, 'table' AS kind,
       (SELECT list(column_name) FROM (DESCRIBE network_alerts)) AS column_names,
       count(*) AS row_count
FROM network_alerts
UNION ALL
SELECT 'recent_alerts', 'view',
       ['device_name', 'device_model', 'network_name', 'alert_type', 'alert_level', 'trigger_type',
        'trigger_sensor_value', 'occurred_at', 'ingestion_timestamp'], count(*)
FROM network_alerts WHERE occurred_at >= '2025-12-12 18:00:00'
UNION ALL
SELECT 'temperature_alerts', 'view',
       ['device_name', 'network_name', 'temperature_celsius', 'temperature_fahrenheit',
        'occurred_at', 'alert_config_name', 'started_alerting'], count(*)
FROM network_alerts WHERE trigger_type = 'temperature'
"""

_REPAIRED_COLUMNS = {
    name: f"CASE WHEN doc IS NULL THEN {name} ELSE {value} END"
    for name, value in part.alert_columns("doc").items()
}
ALERT_FIELD_BACKFILL = f"""
SELECT id, doc IS NOT NULL AS repaired, {part.select_list(_REPAIRED_COLUMNS)}
FROM (SELECT *, CASE WHEN device_name IS NULL OR alert_type IS NULL
                     THEN {part.try_parse_json_object("payload_json")} END AS doc
      FROM network_alerts)
"""

ALERT_TABLE_RELOAD = f"""
SELECT (SELECT count(*) FROM network_alerts) AS rows_removed, count(*) AS total_records,
       count(*) FILTER (NOT {part.is_blank(part.text_at("doc", "device_name"))}) with_device_name,
       count(*) FILTER (NOT {part.is_blank(part.text_at("doc", "alert_type"))}) with_alert_type,
       count({part.double_at("doc", "trigger_sensor_value")}) AS with_sensor_value,
       min({part.time_at("doc", "occurred_at")}) AS earliest,
       max({part.time_at("doc", "occurred_at")}) AS latest
FROM ({part.read_folder_lines("copy-job")}) WHERE doc IS NOT NULL
"""

_CHECKED_KEYS = {
    "sent_at": part.time_at,
    "occurred_at": part.time_at,
    "alert_config_id": part.bigint_at,
    "condition_id": part.bigint_at,
    "trigger_node_id": part.bigint_at,
    "trigger_ts": part.double_at,
    "trigger_sensor_value": part.double_at,
    "started_alerting": part.boolean_at,
}
_BAD_VALUES = "".join(
    f"""UNION ALL SELECT object_key, line_no, '{key}', 'bad_value', last_modified FROM lines
        WHERE NOT {part.is_blank(f"doc ->> '{key}'")} AND ({extract("doc", key)}) IS NULL
    """
    for key, extract in _CHECKED_KEYS.items()
)
STAGING_LOAD_ERRORS = f"""
WITH lines AS ({part.read_folder_lines("copy-job")}),
errors AS (
    SELECT object_key, 0 AS line_no, '' AS column_name, 'bad_file' AS reason,
           last_modified AS failed_at
    FROM {part.read_folder_files("copy-job")} WHERE text IS NULL
    UNION ALL SELECT object_key, line_no, '', 'bad_line', last_modified FROM lines
    WHERE doc IS NULL AND NOT {part.is_blank("line")}
    {_BAD_VALUES})
SELECT *, row_number() OVER (ORDER BY failed_at DESC, object_key, line_no, column_name)::INT place
FROM errors WHERE failed_at >= '2025-12-12' QUALIFY place <= 20
"""

STAGING_SYNC_CYCLES = f"""
WITH per_file AS (
    SELECT object_key, count(doc) AS good,
           count(*) FILTER (doc IS NULL AND NOT {part.is_blank("line")}) AS bad
    FROM ({part.read_folder_lines("copy-job")}) GROUP BY ALL),
cycles AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, last_modified) + INTERVAL 5 MINUTE AS cycle_at,
           count(*) AS files, coalesce(sum(good), 0)::BIGINT AS rows_loaded,
           coalesce(sum(bad), 0)::BIGINT AS bad_lines
    FROM {part.read_folder_files("copy-job")} LEFT JOIN per_file USING (object_key) GROUP BY ALL)
SELECT *, (sum(rows_loaded) OVER (ORDER BY cycle_at))::BIGINT
          + (SELECT count(*) FROM network_alerts) AS total_records
FROM cycles
"""

RECENT_ALERTS = """
SELECT id, device_name, device_model, network_name, alert_type, alert_level, trigger_type,
       trigger_sensor_value, occurred_at, ingestion_timestamp
FROM network_alerts WHERE occurred_at >= '2025-12-12 18:00:00'
"""

TEMPERATURE_ALERTS = f"""
SELECT id, device_name, network_name, trigger_sensor_value AS temperature_celsius,
       {part.to_fahrenheit("trigger_sensor_value")} AS temperature_fahrenheit,
       coalesce(temperature_fahrenheit > 70, false) AS above_70,
       occurred_at, alert_config_name, started_alerting
FROM network_alerts WHERE trigger_type = 'temperature'
"""

ALERT_TYPE_SUMMARY = """
SELECT alert_type, count(*) AS alert_count, min(occurred_at) AS first_seen,
       max(occurred_at) AS last_seen,
       row_number() OVER (ORDER BY count(*) DESC, alert_type NULLS LAST)::INT AS count_rank
FROM network_alerts GROUP BY alert_type
"""

HOURLY_TEMPERATURE_TRENDS = """
SELECT device_name, date_trunc('hour', occurred_at) AS hour,
       avg(trigger_sensor_value) AS avg_temp_celsius, min(trigger_sensor_value) AS min_temp_celsius,
       max(trigger_sensor_value) AS max_temp_celsius
FROM network_alerts WHERE trigger_type = 'temperature' AND occurred_at >= '2025-12-12' GROUP BY ALL
"""

DEVICE_HEALTH = """
SELECT device_name, device_model, network_name, count(*) alert_count, max(occurred_at) last_alert
FROM network_alerts WHERE occurred_at >= '2025-12-12' GROUP BY ALL
"""

DEVICE_ALERT_COUNTS = (
    "SELECT device_name, count(*) AS alert_count FROM network_alerts GROUP BY ALL"
)

ALERTS_PER_DAY = """
SELECT occurred_at::DATE AS alert_date, count(*) AS record_count FROM network_alerts GROUP BY ALL
"""

LATEST_ALERTS = """
SELECT id, row_number() OVER (ORDER BY occurred_at DESC, id DESC)::INT AS place, occurred_at,
       alert_type, device_name, device_model, organization_name, network_name
FROM network_alerts WHERE occurred_at IS NOT NULL QUALIFY place <= 10
"""

ALERT_LOAD_QUALITY = """
WITH whole AS (SELECT count(*) AS n, min(occurred_at) AS a, max(occurred_at) b FROM network_alerts)
SELECT column_name, filled_count, 100 * filled_count / nullif((SELECT n FROM whole), 0) filled_pct,
       (SELECT n FROM whole) AS total_records, (SELECT a FROM whole) AS earliest,
       (SELECT b FROM whole) AS latest
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM network_alerts)
      ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
"""

ALERTS_LOADED_TODAY = f"""
SELECT count(*) AS total_records, min(received) earliest_timestamp, max(received) latest_timestamp
FROM (SELECT {part.parse_iso_timestamp('"timestamp"')} AS received FROM network_alerts)
WHERE received >= '2025-12-19'
"""

TEMPERATURE_TRENDS_BY_LOCATION = """
WITH readings AS (
    SELECT network_id, device_serial, occurred_at::DATE reading_date, trigger_sensor_value celsius
    FROM network_alerts
    WHERE trigger_type = 'temperature' AND celsius IS NOT NULL AND occurred_at IS NOT NULL
    QUALIFY coalesce(alert_id, '') = '' OR id = min(id) OVER (PARTITION BY alert_id))
SELECT network_id, reading_date, count(*) AS readings, count(DISTINCT device_serial) AS devices,
       avg(celsius) AS avg_celsius, min(celsius) AS min_celsius, max(celsius) AS max_celsius,
       any_value(week) AS week_avg_celsius
FROM (SELECT *, avg(celsius) OVER (PARTITION BY network_id ORDER BY reading_date
                                   RANGE INTERVAL 6 DAY PRECEDING) AS week FROM readings)
GROUP BY ALL
"""

ALERT_FREQUENCY_ANALYSIS = """
WITH alerts AS (
    SELECT DISTINCT device_serial, alert_type, occurred_at FROM network_alerts
    WHERE device_serial IS NOT NULL AND alert_type IS NOT NULL AND occurred_at IS NOT NULL),
spaced AS (
    SELECT *, (epoch_us(occurred_at) - lag(epoch_us(occurred_at))
               OVER (PARTITION BY device_serial, alert_type ORDER BY occurred_at)) / 1e6 AS gap,
           count(*) OVER (PARTITION BY device_serial, alert_type, date_trunc('hour', occurred_at)) n
    FROM alerts)
SELECT device_serial, alert_type, count(*) AS alerts, count(DISTINCT occurred_at::DATE) active_days,
       max(n) AS busiest_hour_alerts, median(gap) AS median_gap_seconds, max(gap) AS max_gap_seconds
FROM spaced GROUP BY ALL
"""

_PAYLOAD_COLUMNS = part.alert_columns("payload")
ALERT_LIVE_VIEWS = f"""
WITH held AS (
    SELECT [1, 2, 3] AS stages, occurred_at, trigger_type, trigger_sensor_value FROM network_alerts
    UNION ALL
    SELECT [2, 3, 5], {_PAYLOAD_COLUMNS["occurred_at"]}, {_PAYLOAD_COLUMNS["trigger_type"]},
           {_PAYLOAD_COLUMNS["trigger_sensor_value"]}
    FROM (SELECT if(json_type(doc, '$.payload') = 'OBJECT', (doc -> '$.payload'), doc) AS payload
          FROM ({part.read_folder_lines("webhook-data")}) WHERE doc IS NOT NULL)
    UNION ALL
    SELECT [3, 4, 5], {part.time_at("doc", "occurred_at")}, {part.text_at("doc", "trigger_type")},
           {part.double_at("doc", "trigger_sensor_value")}
    FROM ({part.read_folder_lines("copy-job")}) WHERE doc IS NOT NULL)
SELECT range::INT AS stage, count(stages) AS total_records,
       count(*) FILTER (occurred_at >= '2025-12-12 18:00:00') AS recent_rows,
       count(*) FILTER (trigger_type = 'temperature') AS temperature_rows,
       avg(trigger_sensor_value) FILTER (trigger_type = 'temperature') AS avg_celsius
FROM range(1, 6) LEFT JOIN held ON list_contains(stages, range) GROUP BY 1
"""
