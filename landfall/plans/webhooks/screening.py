"""Authentication, deduplication, schema checks and notifications for alert requests."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.documents import drop_string_field
from landfall.functions.fields import Field, extract_fields
from landfall.functions.numbers import fahrenheit
from landfall.functions.sql import Sql, literals, aliased_columns
from landfall.functions.variants import only_string, spelling
from landfall.operators.evaluation import evaluate_once
from landfall.operators.ranking import first_per_key
from landfall.plans.alerts.payloads import IDENTIFYING_KEYS, payload_fields
from landfall.plans.alerts.reports import HIGH_TEMP_THRESHOLD_F
from landfall.plans.webhooks.requests import (
    REQUEST_METADATA,
    missing_keys_expr,
    key_presence_fields,
    parse_bodies,
)

KNOWN_VERSION = "0.1"
SECRET_KEY = "sharedSecret"

_READING_COLUMNS = (
    "alert_level",
    "occurred_at",
    "trigger_type",
    "trigger_sensor_value",
)
_IS_CRITICAL = "payload.alert_level = 'critical'"
_CELSIUS = (
    "IF(payload.trigger_type = 'temperature', payload.trigger_sensor_value, NULL)"
)
# Deduplicate retries by alert id, falling back to a body hash because many alert types have no id.
_DEDUP_KEY = (
    "IF(payload.alertId != '', 'id:' || payload.alertId, 'body:' || sha2(body, 256))"
)


def _string_fields(*keys: str) -> dict[str, Field]:
    return {key: fields.value(key, only_string) for key in keys}


def _matches_any_secret(secret_expr: Sql, secrets: Sequence[str]) -> Sql:
    """Compare SHA-256 digests so that secrets never appear in query plans or event logs."""
    digests = (hashlib.sha256(secret.encode()).hexdigest() for secret in secrets)
    return f"sha2({secret_expr}, 256) IN ({literals(digests) or 'NULL'})"


def parse_alert_payloads(
    requests: DataFrame, field_specs: Mapping[str, Field]
) -> DataFrame:
    """Keep requests whose body is a JSON object and extract the given fields into ``payload``."""
    return evaluate_once(requests, payload=extract_fields("body", field_specs)).filter(
        "payload IS NOT NULL"
    )


def with_dedup_key(requests: DataFrame) -> DataFrame:
    """Keep requests with a parseable payload and add their ``dedup_key``."""
    alerts = parse_alert_payloads(requests, _string_fields("alertId"))
    return alerts.selectExpr(*requests.columns, f"{_DEDUP_KEY} AS dedup_key")


def validate_secrets(requests: DataFrame, secrets: Sequence[str]) -> DataFrame:
    """Validate each request's shared secret and return the result as ``verdict``.

    Only accepted requests keep their payload, with the secret removed.
    """

    def verdict_expr(secret_expr: Sql) -> Sql:
        return f"""CASE
            WHEN {_matches_any_secret(only_string(secret_expr), secrets)} THEN 'accepted'
            WHEN {spelling(secret_expr)} IS NULL THEN 'missing'
            ELSE 'wrong' END"""

    field_specs = {
        "verdict": fields.value(SECRET_KEY, verdict_expr),
        **payload_fields("network_id"),
    }
    redacted_payload = (
        f"IF(sent.verdict = 'accepted', {drop_string_field('body', SECRET_KEY)}, NULL)"
    )
    return evaluate_once(requests, sent=extract_fields("body", field_specs)).selectExpr(
        *REQUEST_METADATA.names,
        "coalesce(sent.verdict, 'unreadable') AS verdict",
        "sent.network_id",
        f"{redacted_payload} AS payload_json",
    )


def filter_unknown_schema(requests: DataFrame) -> DataFrame:
    """Return malformed requests and those with neither the known version nor all identifying keys."""
    has_identifying_keys = " AND ".join(f"payload.{key}" for key in IDENTIFYING_KEYS)
    return (
        parse_bodies(
            requests, _string_fields("version") | key_presence_fields(IDENTIFYING_KEYS)
        )
        .filter(
            f"(payload.version = '{KNOWN_VERSION}' OR {has_identifying_keys}) IS NOT TRUE"
        )
        .selectExpr(
            *REQUEST_METADATA.names,
            "IF(is_accepted, 'unknown_schema', 'processing_error') AS kind",
            f"IF(is_accepted, {missing_keys_expr(IDENTIFYING_KEYS)}, NULL) AS missing_keys",
            "body",
        )
    )


def notifications(
    requests: DataFrame, threshold_f: float = HIGH_TEMP_THRESHOLD_F
) -> DataFrame:
    """Return one notification per request and ``reason``: critical level or high temperature."""
    output_columns = ("device_serial", "network_name", "alert_type", "occurred_at")
    critical_reason = f"IF({_IS_CRITICAL}, 'critical', NULL)"
    temperature_reason = f"IF(degrees > {threshold_f:f}, 'temperature', NULL)"
    parsed = parse_alert_payloads(
        requests, payload_fields(*output_columns, *_READING_COLUMNS)
    )
    return (
        evaluate_once(parsed, degrees=fahrenheit(_CELSIUS))
        .selectExpr(
            "*", f"explode(array({critical_reason}, {temperature_reason})) AS reason"
        )
        .filter("reason IS NOT NULL")
        .selectExpr(
            *REQUEST_METADATA.names,
            "reason",
            *(f"payload.{name}" for name in output_columns),
            "IF(reason = 'temperature', degrees, NULL) AS temperature_fahrenheit",
        )
    )


def aggregate_daily_device_alerts(
    requests: DataFrame, secrets: Sequence[str]
) -> DataFrame:
    """Aggregate alerts by device and day, using the first authenticated request for each alert.

    Requests are projected to a few columns before retries are deduplicated.
    """
    field_specs = _string_fields(
        SECRET_KEY, "alertId", "deviceSerial"
    ) | payload_fields(*_READING_COLUMNS)
    authenticated = (
        parse_alert_payloads(requests, field_specs)
        .filter(_matches_any_secret(f"payload.{SECRET_KEY}", secrets))
        .selectExpr(
            *REQUEST_METADATA.names,
            f"{_DEDUP_KEY} AS dedup_key",
            "payload.deviceSerial AS device_serial",
            "payload.occurred_at",
            f"{_IS_CRITICAL} AS is_critical",
            f"{_CELSIUS} AS celsius",
        )
    )
    return (
        first_per_key(authenticated, ["dedup_key"], ["received_at", "request_id"])
        .filter("device_serial IS NOT NULL AND occurred_at IS NOT NULL")
        .groupBy("device_serial", *aliased_columns(alert_date="date(occurred_at)"))
        .agg(
            *aliased_columns(
                alerts="count(*)",
                critical_alerts="count_if(is_critical)",
                last_alert="max(occurred_at)",
                max_celsius="max(celsius)",
            )
        )
    )
