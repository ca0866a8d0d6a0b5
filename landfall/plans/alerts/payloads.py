"""Map alert payload fields to alert table columns."""

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.fields import Field
from landfall.functions.leaves import camel_case
from landfall.functions.sql import Sql, let
from landfall.functions.text import truncate_text
from landfall.schemas import ALERT_HEADER, ALERT_PAYLOAD, ALERT_RULE, ALERT_TEXT_LENGTHS

TAG_COLUMNS = ("network_tags", "device_tags")

# Keys that identify a payload as a network alert.
IDENTIFYING_KEYS = ("organizationId", "networkId", "deviceSerial", "alertType")
REQUIRED_KEYS = ("version", *IDENTIFYING_KEYS)

TRIGGERS_PATH = "alertData.triggerData"
# JSON path of each trigger column, relative to an element of the triggers array.
TRIGGER_PATHS = {
    "condition_id": "conditionId",
    "trigger_ts": "trigger.ts",
    "trigger_type": "trigger.type",
    "trigger_node_id": "trigger.nodeId",
    "trigger_sensor_value": "trigger.sensorValue",
}
# JSON path of each payload column. The alert table keeps only the first trigger.
PAYLOAD_PATHS = {
    **{name: camel_case(name) for name in ALERT_HEADER.names},
    **{name: f"alertData.{camel_case(name)}" for name in ALERT_RULE.names},
    **{name: f"{TRIGGERS_PATH}[0].{path}" for name, path in TRIGGER_PATHS.items()},
}


def _tags_to_json(tags: Sql) -> Sql:
    """Serialize a tag array as compact JSON; missing tags become ``[]`` and other values null."""
    json_array_expr = (
        "CASE WHEN startswith(_json, '[') THEN _json WHEN _json = 'null' THEN '[]' END"
    )
    return let("_json", f"coalesce(to_json({tags}), 'null')", json_array_expr)


def payload_fields(*columns: str) -> dict[str, Field]:
    """Return field definitions for the given payload columns, or for all 29 by default."""

    def build_field(name: str) -> Field:
        path = PAYLOAD_PATHS[name]
        if name in TAG_COLUMNS:
            return fields.value(path, _tags_to_json)
        return fields.typed_field(path, ALERT_PAYLOAD[name].dataType)

    return {name: build_field(name) for name in columns or ALERT_PAYLOAD.names}


def normalize_text_columns(alerts: DataFrame) -> DataFrame:
    """Convert blank strings to null and truncate long ones to the column's declared length."""
    truncate_exprs = {
        name: truncate_text(name, length) for name, length in ALERT_TEXT_LENGTHS.items()
    }
    return alerts.selectExpr(
        *(f"{truncate_exprs.get(name, name)} AS {name}" for name in alerts.columns)
    )
