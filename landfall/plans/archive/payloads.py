"""Parse archived webhook lines, whose payloads may be wrapped in an envelope.

The payload is the line's ``payload`` field if that is an object, and otherwise the line itself.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.documents import VARIANT_MAP_TYPE, object_keys, parse_document
from landfall.functions.fields import Field, extract_fields
from landfall.functions.sql import Sql, let
from landfall.functions.text import strip_blanks
from landfall.operators.evaluation import evaluate_once

ARCHIVE_FOLDER = "webhook-data"
BACKUP_FOLDER = "backup"


def with_payload_json(lines_df: DataFrame) -> DataFrame:
    """Add the full payload as ``payload_json``, or null if the line is not a JSON object."""
    envelope_expr = extract_fields("line", {"inside": fields.json("payload")})
    payload_expr = f"""CASE
        WHEN startswith(_envelope.inside, '{{') THEN _envelope.inside
        WHEN _envelope IS NOT NULL THEN {strip_blanks("line")} END"""
    return evaluate_once(
        lines_df, payload_json=let("_envelope", envelope_expr, payload_expr)
    )


def extract_payload_keys(lines_df: DataFrame) -> DataFrame:
    """Filter to lines containing a payload and add the payload's top-level ``keys``."""
    envelope_expr = parse_document("line", f"struct<payload: {VARIANT_MAP_TYPE}>")
    keys_expr = f"coalesce(map_keys({envelope_expr}.payload), {object_keys('line')})"
    return evaluate_once(lines_df, keys=keys_expr).filter("keys IS NOT NULL")


def extract_payload(
    text: Sql, payload_fields: Mapping[str, Field], **envelope_fields: Field
) -> Sql:
    """Build a struct of ``envelope_fields`` from the whole line, followed by ``payload_fields``."""
    wrapped_expr = extract_fields(
        text,
        envelope_fields | fields.below("payload", payload_fields),
        within="payload",
    )
    return f"coalesce({wrapped_expr}, {extract_fields(text, {**envelope_fields, **payload_fields})})"


def extract_payload_values(
    lines_df: DataFrame, payload_fields: Mapping[str, Field]
) -> DataFrame:
    """Filter to lines containing a payload and add ``payload_fields`` as columns."""
    parsed_df = evaluate_once(lines_df, _found=extract_payload("line", payload_fields))
    return parsed_df.filter("_found IS NOT NULL").selectExpr(
        *lines_df.columns, "_found.*"
    )
