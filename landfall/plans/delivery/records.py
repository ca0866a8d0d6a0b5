"""Decode delivery records using stateless projections that also work on streaming DataFrames."""

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.documents import (
    is_json,
    is_json_object,
    json_object,
    to_single_line,
    set_json_field,
)
from landfall.functions.encoding import (
    from_base64,
    gunzip,
    is_gzip,
    decode_with_fallback,
    to_base64,
    decode_utf8,
)
from landfall.functions.fields import extract_fields
from landfall.functions.sql import Sql, aliased_columns
from landfall.functions.text import is_blank, matches, split_lines, strip_blanks
from landfall.functions.times import iso_text, utc_now
from landfall.functions.variants import get_variant_field, scalar_to_text
from landfall.operators.evaluation import evaluate_once, with_columns
from landfall.plans.alerts.payloads import payload_fields
from landfall.plans.archive.payloads import extract_payload
from landfall.schemas import TEXT, TIME, build_schema

# Result statuses that a transformer returns for each record.
OK = "Ok"
DROPPED = "Dropped"
FAILED = "ProcessingFailed"

COMPACT_SCHEMA = build_schema(
    timestamp=TEXT,
    alert_type=TEXT,
    organization_name=TEXT,
    network_name=TEXT,
    device_serial=TEXT,
    alert_data=TEXT,
    raw_payload=TEXT,
)
LAKE_SCHEMA = build_schema(
    timestamp=TIME, network_id=TEXT, device_serial=TEXT, data=TEXT
)


def result_expr(is_ok: Sql) -> Sql:
    return f"IF({is_ok}, '{OK}', '{FAILED}')"


def filter_by_result(records: DataFrame, result: str) -> DataFrame:
    return records.filter(f"result = '{result}'")


def with_decoded_text(records: DataFrame) -> DataFrame:
    """Add ``text`` by decoding ``data`` as base64-encoded UTF-8; null if decoding fails."""
    return evaluate_once(records, text=decode_utf8(from_base64("data")))


def _with_decoded_bytes(records: DataFrame) -> DataFrame:
    """Add ``raw`` (base64-decoded bytes) and ``unpacked`` (decompressed, if ``raw`` is complete gzip)."""
    return evaluate_once(records, raw=from_base64("data")).withColumn(
        "unpacked", gunzip("raw")
    )


def _encode_json_line(json_text: Sql) -> Sql:
    return to_base64(rf"concat({json_text}, '\n')")


def to_json_lines(records: DataFrame) -> DataFrame:
    """Rewrite each record containing one JSON value as a single line; others keep their ``data``.

    Only whitespace is changed, so numeric precision is preserved.
    """
    classified = evaluate_once(
        with_decoded_text(records), result=result_expr(is_json("text"))
    )
    data_expr = (
        f"IF(result = '{OK}', {_encode_json_line(to_single_line('text'))}, data)"
    )
    return with_columns(classified, data=data_expr).drop("text")


def decode_leniently(records: DataFrame) -> DataFrame:
    """Decode gzip, UTF-8 or Latin-1 records and convert the resulting text to JSON.

    Non-JSON text is nested under ``raw_data`` and flagged ``wrapped``; objects get ``processed_at``.
    ``data`` is replaced with the base64-encoded output line; failed records keep the original.
    """
    text_expr = f"IF({is_gzip('raw')}, {decode_utf8('unpacked')}, {decode_with_fallback('raw')})"
    classified = evaluate_once(
        evaluate_once(_with_decoded_bytes(records), decoded_text=text_expr),
        result=result_expr("decoded_text IS NOT NULL"),
        encoding=f"""CASE
            WHEN decoded_text IS NULL THEN NULL
            WHEN {is_gzip("raw")} THEN 'gzip'
            WHEN is_valid_utf8(string(raw)) THEN 'utf8'
            ELSE 'latin1' END""",
        wrapped=f"IF(decoded_text IS NULL, NULL, NOT {is_json('decoded_text')})",
    )
    now = iso_text(utc_now())
    is_object = matches("decoded_text", r"\A\s*\{")
    output_expr = f"""CASE
        WHEN wrapped THEN {json_object({"raw_data": "decoded_text", "processed_at": now})}
        WHEN {is_object} THEN {set_json_field("decoded_text", "processed_at", now)}
        ELSE {to_single_line("decoded_text")} END"""
    transformed = evaluate_once(classified, output_json=output_expr).drop(
        "raw", "unpacked"
    )
    return with_columns(
        transformed, data=f"coalesce({_encode_json_line('output_json')}, data)"
    )


def to_compact_rows(records: DataFrame) -> DataFrame:
    """Add ``result`` and the :data:`COMPACT_SCHEMA` columns, which are non-null for Ok records.

    Fields are extracted by full path to avoid collisions with same-named keys in ``alertData``.
    Only failed records retain their ``data``.
    """
    field_names = ("alert_type", "organization_name", "network_name", "device_serial")
    field_specs = {
        "timestamp": fields.text("timestamp"),
        **fields.below("payload", payload_fields(*field_names)),
        "details": fields.json("payload.alertData"),
    }
    decoded = evaluate_once(
        _with_decoded_bytes(records), text=decode_utf8("coalesce(unpacked, raw)")
    )
    nested_alert_type = scalar_to_text(
        get_variant_field("try_parse_json(sent.details)", "alertType")
    )
    return with_columns(
        evaluate_once(decoded, sent=extract_fields("text", field_specs)),
        data="IF(sent IS NULL, data, NULL)",
        result=result_expr("sent IS NOT NULL"),
        timestamp=f"coalesce(sent.timestamp, {iso_text('arrived_at', zone='')})",
        alert_type=f"coalesce(sent.alert_type, {nested_alert_type}, '')",
        **{name: f"coalesce(sent.{name}, '')" for name in field_names[1:]},
        alert_data="coalesce(sent.details, '{}')",
        raw_payload=strip_blanks("text"),
    ).drop("raw", "unpacked", "text", "sent")


def to_lake_rows(decoded: DataFrame) -> DataFrame:
    """Parse the ``text`` column into ``result`` and the :data:`LAKE_SCHEMA` columns.

    The text may be an envelope or a bare payload. Failed rows retain their original ``data``.
    """
    field_specs = payload_fields("network_id", "device_serial")
    payload_expr = extract_payload(
        "text", field_specs, timestamp=fields.typed_field("timestamp", TIME)
    )
    return evaluate_once(decoded, sent=payload_expr).selectExpr(
        "* EXCEPT (data, text, sent)",
        "sent.*",
        f"IF(sent IS NULL, data, {strip_blanks('text')}) AS data",
        f"{result_expr('sent IS NOT NULL')} AS result",
    )


def diagnose_failures(failed: DataFrame) -> DataFrame:
    """Classify failed records by cause and reparse them, allowing gzip, Latin-1 and multiple lines.

    Adds ``reason``, the ``recovered`` lines, counts of valid and invalid lines, and a
    ``resolved`` flag for fully recovered records.
    """
    reason_expr = f"""CASE
        WHEN raw IS NULL THEN 'bad_base64'
        WHEN {is_gzip("raw")} THEN 'gzip'
        WHEN NOT is_valid_utf8(string(raw)) THEN 'not_utf8'
        WHEN {is_blank("string(raw)")} THEN 'blank'
        ELSE 'not_json' END"""
    text_expr = decode_with_fallback(f"IF({is_gzip('raw')}, unpacked, raw)")
    lines_expr = f"coalesce(filter({split_lines(text_expr)}, _line -> NOT {is_blank('_line')}), array())"
    decoded = evaluate_once(
        _with_decoded_bytes(failed), reason=reason_expr, lines=lines_expr
    )
    recovered_expr = f"filter(lines, _line -> {is_json_object('_line')})"
    return evaluate_once(decoded, recovered=recovered_expr).selectExpr(
        "* EXCEPT (raw, unpacked, lines)",
        "size(recovered) AS recovered_lines",
        "size(lines) - size(recovered) AS bad_lines",
        "size(recovered) > 0 AND size(recovered) = size(lines) AS resolved",
    )


def count_results_by_batch(records: DataFrame) -> DataFrame:
    """Count Ok and failed records per batch (one transformer invocation)."""
    return records.groupBy("batch_id").agg(
        *aliased_columns(
            ok=f"count_if(result = '{OK}')", failed=f"count_if(result = '{FAILED}')"
        )
    )
