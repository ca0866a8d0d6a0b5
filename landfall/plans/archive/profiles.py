"""Profile archived payloads before designing or loading a table."""

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.documents import VARIANT_MAP_TYPE, parse_document
from landfall.functions.encoding import decode_utf8
from landfall.functions.numbers import percent
from landfall.functions.sql import Sql, literal, aliased_columns, struct
from landfall.functions.variants import (
    variant_to_text,
    is_sent,
    get_variant_field,
    cast_variant,
)
from landfall.operators.evaluation import evaluate_once
from landfall.operators.profile import (
    field_presence,
    variant_field_types,
    count_document_frequency,
)
from landfall.operators.ranking import first_per_key
from landfall.plans.alerts.payloads import REQUIRED_KEYS, TRIGGERS_PATH
from landfall.plans.archive.payloads import (
    extract_payload_keys,
    extract_payload_values,
    with_payload_json,
)

# This sample size keeps the standard error of a proportion below one percentage point.
TARGET_SAMPLE_FILES = 4000
# Fallback mean file size, used when computing it would require reading file contents.
TYPICAL_FILE_BYTES = 4096


def _type_name(value: Sql) -> Sql:
    return f"coalesce({variant_to_text(value)}, 'unknown')"


def _first_trigger_type(triggers: Sql) -> Sql:
    first_trigger = f"try_variant_get({triggers}, '$[0]')"
    return f"IF({is_sent(first_trigger)}, {_type_name(get_variant_field(first_trigger, 'trigger.type'))}, NULL)"


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Count the payloads containing each top-level key and mark it as optional or required."""
    return field_presence(extract_payload_keys(lines_df), "keys", REQUIRED_KEYS)


def compute_type_distribution(lines_df: DataFrame) -> DataFrame:
    """Compute payload counts and percentages by alert type and by the first trigger's type."""
    dimensions = {
        "alert_type": fields.value("alertType", _type_name),
        "trigger_type": fields.value(TRIGGERS_PATH, _first_trigger_type),
    }
    pairs = ", ".join(
        struct(dimension=literal(name), type_name=name) for name in dimensions
    )
    non_null_pairs = f"filter(array({pairs}), _pair -> _pair.type_name IS NOT NULL)"
    return count_document_frequency(
        extract_payload_values(lines_df, dimensions), non_null_pairs
    ).selectExpr(
        "trait.*",
        "holders AS payload_count",
        f"{percent('holders', 'documents')} AS pct",
    )


def profile_alert_data(lines_df: DataFrame) -> DataFrame:
    """Profile the frequency and data types of each ``alertData`` field per alert type."""
    payload_fields = {
        "alert_type": fields.value("alertType", _type_name),
        "members": fields.value(
            "alertData",
            lambda value: variant_field_types(cast_variant(value, VARIANT_MAP_TYPE)),
        ),
    }
    # Also count every payload under a null field to get each type's total in the same pass.
    explode_expr = "inline(array_append(coalesce(members, array()), NULL))"
    counts_df = (
        extract_payload_values(lines_df, payload_fields)
        .selectExpr("alert_type", explode_expr)
        .groupBy("alert_type", "field", "kind")
        .agg(*aliased_columns(holders="count(*)"))
        .groupBy("alert_type", "field")
        .agg(
            *aliased_columns(
                kinds="sort_array(collect_list(kind))", present_count="sum(holders)"
            )
        )
    )
    present_pct = percent(
        "present_count", "max(present_count) OVER (PARTITION BY alert_type)"
    )
    return counts_df.selectExpr("*", f"{present_pct} AS present_pct").filter(
        "field IS NOT NULL"
    )


def get_first_payload_per_type(lines_df: DataFrame) -> DataFrame:
    """Return the first payload of each alert type, ordered by object key and line number."""
    order_columns = ["object_key", "line_no"]
    payloads_df = extract_payload_values(
        lines_df, {"alert_type": fields.value("alertType", _type_name)}
    )
    first_payloads_df = first_per_key(payloads_df, ["alert_type"], order_columns)
    return with_payload_json(first_payloads_df).selectExpr(
        "alert_type", *order_columns, "payload_json"
    )


def sample_files(
    objects_df: DataFrame, file_count: int, mean_bytes: float, target_count: int
) -> DataFrame:
    """Deterministically sample one to two times ``target_count`` files and add a ``weight``.

    A few large files may contain most payloads, so the inclusion probability increases with
    file size. Inverse probability weighting corrects for this bias. ``file_count`` and
    ``mean_bytes`` describe the full input.
    """
    probability = f"least(1, greatest(1, size / {max(mean_bytes, 1)}) * {target_count:d} / {max(file_count, 1)})"
    uniform_hash = "shiftrightunsigned(xxhash64(object_key), 11) / pow(2, 53)"
    return objects_df.filter(f"{uniform_hash} < {probability}").selectExpr(
        "*", f"1 / {probability} AS weight"
    )


def estimate_key_presence(payloads_df: DataFrame) -> DataFrame:
    """Estimate the percentage of payloads containing each key from a sample's weighted ``keys``."""
    return count_document_frequency(payloads_df, "keys", weight="weight").selectExpr(
        "trait AS field", f"round({percent('holders', 'documents')}, 6) AS present_pct"
    )


def parse_raw_documents(objects_df: DataFrame) -> DataFrame:
    """Decode each file to ``text`` and, for UTF-8 JSON objects, add field types as ``kinds``."""
    decoded_df = objects_df.selectExpr(
        "object_key", f"{decode_utf8('content')} AS text"
    )
    return evaluate_once(
        decoded_df, kinds=variant_field_types(parse_document("text", VARIANT_MAP_TYPE))
    )
