"""Staged alerts: JSON lines keyed by the alert table's column names, plus the ``payload``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.conversions import to_type
from landfall.functions.documents import is_json_object, json_object
from landfall.functions.fields import Field, extract_fields
from landfall.functions.sql import Sql, aliased_columns
from landfall.functions.text import is_blank
from landfall.functions.times import interval_start
from landfall.functions.variants import is_object, spelling
from landfall.operators.evaluation import evaluate_once, with_row_count
from landfall.operators.ranking import top_rows
from landfall.plans.alerts.payloads import TAG_COLUMNS
from landfall.schemas import ALERT_METADATA, ALERT_PAYLOAD, TEXT, build_schema
from landfall.sources.objects import LINE_METADATA, IS_FIRST_LINE, line_errors

SYNC_INTERVAL_SECONDS = 300

STAGING_SCHEMA = build_schema(ALERT_METADATA, ALERT_PAYLOAD)
_NON_TEXT_TYPES = {
    column.name: column.dataType for column in STAGING_SCHEMA if column.dataType != TEXT
}


def serialize_staged_line() -> Sql:
    """Return SQL that serializes an alert row as a JSON line for :func:`staged_alerts`."""
    return json_object(
        {name: name for name in STAGING_SCHEMA.names}, payload="payload_json"
    )


def _tags(value: Sql) -> Sql:
    """Extract tags as text, whether they were staged as a JSON string or as an array."""
    return f"IF({is_object(value)}, NULL, {spelling(value)})"


def _parse_and_validate(
    lines: DataFrame, text_fields: Mapping[str, Field]
) -> DataFrame:
    """Parse ``text_fields`` and all non-text columns, adding ``is_alert`` and ``errors``."""
    raw_fields = {name: fields.value(name, spelling) for name in _NON_TEXT_TYPES}
    parsed = evaluate_once(
        lines, sent=extract_fields("line", {**text_fields, **raw_fields})
    )
    typed = evaluate_once(
        parsed,
        **{
            name: to_type(f"sent.{name}", data_type)
            for name, data_type in _NON_TEXT_TYPES.items()
        },
    )
    cast_failures = ", ".join(
        f"IF({name} IS NULL AND NOT {is_blank(f'sent.{name}')}, '{name}', NULL)"
        for name in _NON_TEXT_TYPES
    )
    errors = line_errors("sent IS NOT NULL", f"array_compact(array({cast_failures}))")
    return typed.selectExpr(
        *LINE_METADATA.names,
        *(f"sent.{name}" for name in text_fields),
        *_NON_TEXT_TYPES,
        "sent IS NOT NULL AS is_alert",
        f"{errors} AS errors",
    )


def staged_alerts(lines: DataFrame) -> DataFrame:
    """Parse staged lines into alert columns, an ``is_alert`` flag and an ``errors`` array.

    Values that fail to cast become null and are reported as errors, but the row is kept.
    """
    text_fields = {
        name: fields.text(name)
        for name in STAGING_SCHEMA.names
        if name not in _NON_TEXT_TYPES
    }
    text_fields |= {name: fields.value(name, _tags) for name in TAG_COLUMNS}
    return _parse_and_validate(
        lines, {**text_fields, "payload_json": fields.json("payload")}
    )


def validate_staged_lines(lines: DataFrame) -> DataFrame:
    """Find the same ``errors`` as :func:`staged_alerts` without extracting the text columns."""
    return _parse_and_validate(lines, {})


def get_latest_errors(errors: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` errors from the most recently modified files, in line order."""
    location_columns = ["object_key", "line_no", "column_name"]
    timestamped_errors = errors.selectExpr(
        *location_columns, "reason", "last_modified AS failed_at"
    )
    return top_rows(timestamped_errors, ["failed_at DESC", *location_columns], count)


def summarize_sync_cycles(
    lines: DataFrame, alerts: DataFrame, interval_seconds: int = SYNC_INTERVAL_SECONDS
) -> DataFrame:
    """Return load counts for each periodic sync cycle and the resulting row count of ``alerts``.

    A file is loaded by the first cycle strictly after it was written. The running total window
    processes one row per cycle (288 a day by default), regardless of how many files arrive.
    """
    interval = f"{interval_seconds:d} seconds"
    cycles = (
        evaluate_once(lines, is_alert=is_json_object("line"))
        .groupBy(
            *aliased_columns(
                cycle_at=f"{interval_start('last_modified', interval)} + INTERVAL {interval}"
            )
        )
        .agg(
            *aliased_columns(
                files=f"count_if({IS_FIRST_LINE})",
                rows_loaded="count_if(is_alert)",
                bad_lines="count_if(line IS NOT NULL AND NOT is_alert)",
            )
        )
    )
    return with_row_count(cycles, "at_start", alerts).selectExpr(
        *cycles.columns,
        "at_start + sum(rows_loaded) OVER (ORDER BY cycle_at) AS total_records",
    )
