"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from landfall.plans import expected_parts as part
from landfall.plans.expected_parts import (
    DECODED_RECORDS,
    LANDED_STATES,
    LATEST_STATE_ORDER,
)
from landfall.plans.webhooks.expected import ALERTS, REQUESTS, VALIDATED_REQUESTS
from landfall.schemas import ALERT_TEXT_LENGTHS

_DELIVERED_CTE = f"""delivered AS (
    SELECT *, {part.try_parse_json_object("text")} AS doc FROM {DECODED_RECORDS} WHERE doc IS NOT NULL)"""


def _truncate_to_column_length(name: str) -> str:
    if name not in ALERT_TEXT_LENGTHS:
        return name
    return f"CASE WHEN NOT {part.is_blank(name)} THEN left({name}, {ALERT_TEXT_LENGTHS[name]}) END"


ALERT_WEBHOOK_INGEST = f"""
SELECT request_id AS lambda_request_id, received_at, source, 'production' AS environment,
       {part.select_list({name: _truncate_to_column_length(name) for name in part.alert_columns("doc")})},
       sent AS payload_json
FROM {ALERTS}
"""

ALERT_THRESHOLD_STREAM = f"""
WITH alerts AS {ALERTS}
SELECT request_id, 'critical' AS reason, device_serial, network_name, alert_type, occurred_at,
       NULL::DOUBLE AS temperature_fahrenheit
FROM alerts WHERE alert_level = 'critical'
UNION ALL
SELECT request_id, 'temperature', device_serial, network_name, alert_type, occurred_at,
       {part.to_fahrenheit("trigger_sensor_value")} AS degrees
FROM alerts WHERE trigger_type = 'temperature' AND degrees > 70
"""

UNKNOWN_SCHEMA_STREAM = f"""
SELECT request_id, received_at,
       CASE WHEN doc IS NULL THEN 'processing_error' ELSE 'unknown_schema' END AS kind,
       CASE WHEN doc IS NOT NULL THEN list_filter(
           ['organizationId', 'networkId', 'deviceSerial', 'alertType'],
           lambda name: NOT list_contains(json_keys(doc), name)) END AS missing_keys,
       body
FROM {REQUESTS}
WHERE source = 'alert_webhook' AND ({part.string_at("doc", "version")}) IS DISTINCT FROM '0.1'
  AND missing_keys IS DISTINCT FROM []
"""

WEBHOOK_VALIDATION_STREAM = VALIDATED_REQUESTS

DELIVERY_LAKE_STREAM = f"""
WITH {_DELIVERED_CTE}
SELECT record_id, {part.time_at("doc", "timestamp")} AS timestamp,
       {part.text_at("payload", "networkId")} AS network_id,
       {part.text_at("payload", "deviceSerial")} AS device_serial, {part.strip_whitespace("text")} AS data
FROM (SELECT *, CASE WHEN json_type(doc, '$.payload') = 'OBJECT' THEN doc -> '$.payload'
                     ELSE doc END AS payload FROM delivered)
"""

LAKE_SCHEMA_EVOLUTION = f"""
WITH {_DELIVERED_CTE}
SELECT lower(name) AS column_name,
       count(DISTINCT record_id) FILTER (json_type(member) <> 'NULL') AS filled_rows,
       min(arrived_at) AS first_seen, (SELECT count(*) FROM delivered) AS table_rows
FROM (SELECT record_id, arrived_at, unnest(json_keys(doc, '$.payload.alertData')) AS name,
             unnest(doc -> '$.payload.alertData.*') AS member FROM delivered)
GROUP BY 1
"""

ATTENDANCE_UPSERT_STREAM = f"""
SELECT * FROM {LANDED_STATES}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_STATE_ORDER}) = 1
"""

METRIC_WINDOWS_STREAM = """
SELECT service, resource, metric, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       count(*) AS samples, sum(value) AS total, avg(value) AS average
FROM service_metrics WHERE value IS NOT NULL GROUP BY ALL
"""

DELIVERY_LAG_STREAM = """
SELECT time_bucket(INTERVAL 5 MINUTE, ingestion_timestamp) AS window_start, count(*) AS records,
       count(delay) AS timed_records, avg(delay) AS avg_lag_seconds, max(delay) AS max_lag_seconds
FROM (SELECT *, (epoch_us(ingestion_timestamp) - epoch_us(occurred_at)) / 1e6 AS delay
      FROM network_alerts)
GROUP BY ALL
"""

ALERT_PATH_END_TO_END = f"""
SELECT date_trunc('hour', sent.received_at)::TIMESTAMP AS received_hour, count(*) AS requests,
       count(*) - count(lambda_request_id) AS rejected, count(lambda_request_id) AS archived,
       archived AS staged, archived AS loaded, archived AS reloaded,
       count({_truncate_to_column_length("device_name")}) AS with_device_name,
       count({_truncate_to_column_length("alert_type")}) AS with_alert_type,
       count(trigger_sensor_value) AS with_sensor_value,
       min(occurred_at) AS earliest, max(occurred_at) AS latest
FROM (SELECT DISTINCT request_id, received_at FROM webhook_requests
      WHERE source = 'alert_webhook') sent
LEFT JOIN (SELECT *, request_id AS lambda_request_id FROM {ALERTS}) USING (request_id)
GROUP BY 1
"""

RECRUITING_QUEUE_LOAD = f"""
SELECT {part.integer_at("application", "id")} AS id,
       {part.text_at("application", "status")} AS status,
       {part.time_at("application", "applied_at")} AS applied_at,
       {part.bigint_at("application", "candidate.id")} AS candidate_id, request_id, received_at
FROM (SELECT *, {part.try_parse_json_object("body")} -> '$.payload.application' AS application
      FROM webhook_requests WHERE source = 'recruiting_webhook')
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_id DESC) = 1
"""
