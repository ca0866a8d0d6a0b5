"""Explode delivered alert envelopes into one row per sensor trigger."""

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.conversions import to_type
from landfall.functions.fields import Field, extract_fields
from landfall.functions.sql import Sql, struct
from landfall.functions.text import is_blank, split_lines
from landfall.functions.times import from_epoch_seconds, utc_now
from landfall.functions.variants import get_variant_field, cast_variant
from landfall.operators.evaluation import evaluate_once
from landfall.plans.alerts.payloads import TRIGGER_PATHS, TRIGGERS_PATH, payload_fields
from landfall.plans.alerts.table import PUBLIC_PAYLOAD_COLUMNS
from landfall.plans.delivery.records import (
    DROPPED,
    OK,
    result_expr,
    filter_by_result,
    with_decoded_text,
)
from landfall.schemas import ALERT_TRIGGER, TIME

# Maps alert table column names to lake table column names where they differ.
LAKE_COLUMN_RENAMES = {
    "version": "webhook_version",
    "sent_at": "alert_sent_at",
    "occurred_at": "alert_occurred_at",
}


def _parse_triggers(elements: Sql) -> Sql:
    columns = {
        name: to_type(
            get_variant_field("_element", path, "string"), ALERT_TRIGGER[name].dataType
        )
        for name, path in TRIGGER_PATHS.items()
    }
    return f"transform({cast_variant(elements, 'array<variant>')}, _element -> {struct(**columns)})"


def _envelope_fields() -> dict[str, Field]:
    field_names = [name for name in PUBLIC_PAYLOAD_COLUMNS if name not in TRIGGER_PATHS]
    alert_fields = fields.below("payload", payload_fields(*field_names))
    return {
        "alert_timestamp": fields.typed_field("timestamp", TIME),
        "alert_source": fields.text("source"),
        "lambda_request_id": fields.text("lambda_request_id"),
        "environment": fields.text("environment"),
        **{
            LAKE_COLUMN_RENAMES.get(name, name): field
            for name, field in alert_fields.items()
        },
        "triggers": fields.value(f"payload.{TRIGGERS_PATH}", _parse_triggers),
    }


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Parse each record's non-blank lines into ``lines`` and add its ``result``.

    A record is Ok only if all non-blank lines are JSON objects, and Dropped if it has no such
    lines. Only failed records retain their ``data``.
    """
    parsed_line = struct(
        line_no="_index + 1", sent=extract_fields("_line", _envelope_fields())
    )
    parse_lambda = f"(_line, _index) -> IF({is_blank('_line')}, NULL, {parsed_line})"
    lines_expr = f"array_compact(transform({split_lines('text')}, {parse_lambda}))"
    all_lines_valid = "forall(lines, _line -> _line.sent IS NOT NULL)"
    return evaluate_once(with_decoded_text(records), lines=lines_expr).selectExpr(
        "* EXCEPT (data, text)",
        f"IF({all_lines_valid}, NULL, data) AS data",
        f"IF(size(lines) = 0, '{DROPPED}', {result_expr(all_lines_valid)}) AS result",
    )


def explode_triggers(parsed: DataFrame) -> DataFrame:
    """Explode Ok records into one row per trigger. An alert without triggers still yields one row."""
    return (
        filter_by_result(parsed, OK)
        .selectExpr("record_id", "inline(lines)")
        .selectExpr("record_id", "line_no", "sent.*")
        .selectExpr("*", "posexplode_outer(triggers) AS (place, trigger)")
        .selectExpr(
            "record_id",
            "line_no",
            "place + 1 AS trigger_no",
            "* EXCEPT (record_id, line_no, triggers, place, trigger)",
            "trigger.condition_id",
            f"{from_epoch_seconds('trigger.trigger_ts')} AS event_timestamp",
            "trigger.trigger_type AS sensor_type",
            "trigger.trigger_node_id AS node_id",
            "trigger.trigger_sensor_value AS sensor_value",
            f"{utc_now()} AS processed_at",
        )
    )
