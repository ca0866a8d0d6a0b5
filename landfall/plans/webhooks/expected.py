"""Expected results of the webhook batch jobs, as DuckDB SQL."""

from landfall.plans import expected_parts as part

# Deduplicated requests. ``doc`` is the body if it is a JSON object; a null or empty body is ``{}``.
REQUESTS = f"""(
    SELECT *, {part.try_parse_json_object("sent")} AS doc
    FROM (SELECT DISTINCT *, coalesce(nullif(body, ''), '{{}}') AS sent FROM webhook_requests))"""

ALERTS = f"""(
    SELECT *, {part.select_list(part.alert_columns("doc"))}
    FROM {REQUESTS} WHERE source = 'alert_webhook' AND doc IS NOT NULL)"""

VALIDATED_REQUESTS = f"""
SELECT request_id, source,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN absent = [] THEN 'valid' ELSE 'incomplete' END
           AS status,
       CASE WHEN doc IS NOT NULL THEN absent END AS missing_fields
FROM (SELECT *, list_filter(CASE source
          WHEN 'alert_webhook'
              THEN ['version', 'organizationId', 'networkId', 'deviceSerial', 'alertType']
          WHEN 'app_webhook' THEN ['id', 'timestamp', 'type'] ELSE [] END,
          lambda name: NOT list_contains(json_keys(doc), name)) AS absent
      FROM {REQUESTS})
"""

WEBHOOK_VALIDATION_FAILURES = f"""
SELECT source, status, field, count(*) AS requests
FROM (SELECT *, unnest(coalesce(missing_fields, [NULL])) AS field FROM ({VALIDATED_REQUESTS}))
GROUP BY ALL
"""

DEVICE_DASHBOARD_FROM_REQUESTS = f"""
WITH firsts AS (
    SELECT *, nullif({part.string_at("doc", "alertId")}, '') AS own_id FROM {ALERTS}
    WHERE (doc ->> 'sharedSecret') IN ('example-secret-a', 'example-secret-b')
    QUALIFY 1 = row_number() OVER (PARTITION BY own_id, CASE WHEN own_id IS NULL THEN body END
                                   ORDER BY received_at, request_id))
SELECT device_serial, occurred_at::DATE AS alert_date, count(*) AS alerts,
       count(*) FILTER (alert_level = 'critical') AS critical_alerts, max(occurred_at) last_alert,
       max(trigger_sensor_value) FILTER (trigger_type = 'temperature') AS max_celsius
FROM firsts WHERE json_type(doc, '$.deviceSerial') = 'VARCHAR' AND occurred_at IS NOT NULL
GROUP BY ALL
"""
