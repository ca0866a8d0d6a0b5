"""Transformations for requests from any source. As plain projections, they also work on streams."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.documents import json_object
from landfall.functions.fields import Field, extract_fields
from landfall.functions.sql import Sql, literal, aliased_columns, quoted
from landfall.functions.times import iso_text
from landfall.functions.variants import is_sent, only_string
from landfall.operators.evaluation import evaluate_once
from landfall.plans.alerts.payloads import REQUIRED_KEYS
from landfall.schemas import TEXT, TIME, build_schema

ALERT_SOURCE = "alert_webhook"
RECRUITING_SOURCE = "recruiting_webhook"
APP_SOURCE = "app_webhook"

# Required top-level keys for each source.
REQUIRED_BY_SOURCE = {
    ALERT_SOURCE: REQUIRED_KEYS,
    APP_SOURCE: ("id", "timestamp", "type"),
}

REQUEST_METADATA = build_schema(request_id=TEXT, received_at=TIME)

# Treat a null or empty body, as sent by endpoint test calls, as an empty JSON object.
PAYLOAD_JSON = "IF(body != '', body, '{}')"

# Payload keys that identify the event type.
LABEL_FIELDS = {key: fields.value(key, only_string) for key in ("action", "alertType")}
EVENT_LABEL = "coalesce(nullif(payload.action, ''), nullif(payload.alertType, ''))"


def filter_by_source(requests: DataFrame, source: str) -> DataFrame:
    return requests.filter(f"source = {literal(source)}")


def parse_bodies(requests: DataFrame, field_specs: Mapping[str, Field]) -> DataFrame:
    """Extract the given fields into ``payload`` and flag JSON object bodies as ``is_accepted``."""
    parsed = evaluate_once(requests, payload=extract_fields(PAYLOAD_JSON, field_specs))
    return parsed.selectExpr("*", "payload IS NOT NULL AS is_accepted")


def envelope_metadata(environment: str) -> dict[str, Sql]:
    """Return the SQL expressions for an envelope's request metadata."""
    return {
        "timestamp": iso_text("received_at"),
        "source": "source",
        "lambda_request_id": "request_id",
        "environment": literal(environment),
    }


def build_envelope(environment: str) -> Sql:
    """Build an expression that serializes an accepted request as a single JSON line."""
    return json_object(envelope_metadata(environment), payload=PAYLOAD_JSON)


def raw_key() -> Sql:
    """Build an expression for the object key under which a request body is archived."""
    timestamp_expr = (
        "translate(substring_index(string(received_at), '.', 1), ' :', '--')"
    )
    return f"concat('raw/', {timestamp_expr}, '-', request_id, '.json')"


def to_raw_objects(accepted: DataFrame) -> DataFrame:
    """Convert accepted request bodies to raw archive objects, keeping the request metadata."""
    return accepted.selectExpr(
        f"{raw_key()} AS object_key",
        "received_at AS last_modified",
        f"binary({PAYLOAD_JSON}) AS content",
        *REQUEST_METADATA.names,
    )


def key_presence_fields(keys: Iterable[str]) -> dict[str, Field]:
    """Build fields that flag whether each top-level key is present, even with a null value."""
    return {key: fields.value(key, is_sent) for key in keys}


def missing_keys_expr(keys: Iterable[str]) -> Sql:
    """Build an array of the keys missing from a ``payload`` of :func:`key_presence_fields`."""
    key_checks = ", ".join(
        f"IF(payload.{quoted(key)}, NULL, {literal(key)})" for key in keys
    )
    return f"array_compact(array({key_checks}))"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` (valid, incomplete or malformed) and source-specific ``missing_fields``."""
    presence_fields = key_presence_fields(
        key for keys in REQUIRED_BY_SOURCE.values() for key in keys
    )
    source_cases = " ".join(
        f"WHEN source = {literal(source)} THEN {missing_keys_expr(keys)}"
        for source, keys in REQUIRED_BY_SOURCE.items()
    )
    missing_expr = (
        f"CASE WHEN NOT is_accepted THEN NULL {source_cases} ELSE array() END"
    )
    status_expr = "IF(is_accepted, IF(size(missing_fields) > 0, 'incomplete', 'valid'), 'malformed')"
    validated = evaluate_once(
        parse_bodies(requests, presence_fields), missing_fields=missing_expr
    )
    return validated.selectExpr(
        *requests.columns, f"{status_expr} AS status", "missing_fields"
    )


def failure_counts(validated: DataFrame) -> DataFrame:
    """Count failed requests by source, status and missing ``field`` (null if malformed)."""
    return (
        validated.filter("status != 'valid'")
        .selectExpr("source", "status", "explode_outer(missing_fields) AS field")
        .groupBy("source", "status", "field")
        .agg(*aliased_columns(requests="count(*)"))
    )
