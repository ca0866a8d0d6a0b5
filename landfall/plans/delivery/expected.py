"""Expected delivery job results as DuckDB SQL. Jobs that decompress gzip can't be expressed in it."""

from landfall.plans import expected_parts as part
from landfall.plans.expected_parts import DECODED_RECORDS

DELIVERY_BATCH_RESULTS = f"""
SELECT batch_id, count(*) FILTER (json_valid(text)) AS ok, count(*) - ok AS failed
FROM {DECODED_RECORDS} GROUP BY batch_id
"""

DELIVERY_EXPLODE_TRIGGERS = f"""
WITH lines AS (
    SELECT *, doc -> '$.payload' AS payload, payload -> '$.alertData.triggerData[*]' AS elements
    FROM ({part.explode_lines(DECODED_RECORDS, "text")}) WHERE NOT {part.is_blank("line")}
    QUALIFY bool_and(doc IS NOT NULL) OVER (PARTITION BY record_id)),
alerts AS (SELECT *, {part.select_list(part.alert_columns("payload"))} FROM lines),
triggers AS (
    SELECT record_id, line_no, generate_subscripts(elements, 1)::INT AS trigger_no,
           unnest(elements) AS element
    FROM lines)
SELECT record_id, line_no, trigger_no, {part.time_at("doc", "timestamp")} AS alert_timestamp,
       {part.text_at("doc", "source")} AS alert_source,
       {part.text_at("doc", "lambda_request_id")} AS lambda_request_id,
       {part.text_at("doc", "environment")} AS environment,
       version AS webhook_version, sent_at AS alert_sent_at, organization_id, organization_name,
       organization_url, network_id, network_name, network_url, device_serial, device_mac,
       device_name, device_url, device_model, alert_id, alert_type, alert_type_id, alert_level,
       occurred_at AS alert_occurred_at, alert_config_id, alert_config_name, started_alerting,
       {part.bigint_at("element", "conditionId")} AS condition_id,
       try(epoch_ms(round({part.double_at("element", "trigger.ts")} * 1000)::BIGINT))
           AS event_timestamp,
       {part.text_at("element", "trigger.type")} AS sensor_type,
       {part.bigint_at("element", "trigger.nodeId")} AS node_id,
       {part.double_at("element", "trigger.sensorValue")} AS sensor_value
FROM alerts LEFT JOIN triggers USING (record_id, line_no)
"""
