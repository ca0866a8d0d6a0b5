"""Strictly parse JSON documents, and edit them with as little parsing as possible."""

import secrets
from collections.abc import Mapping

from landfall.functions.sql import Sql, let, literal, struct
from landfall.functions.text import (
    first_group,
    matches,
    strip_blanks,
    remove_line_breaks,
)
from landfall.functions.variants import cast_variant

EMPTY_STRUCT_TYPE = "struct<>"
VARIANT_MAP_TYPE = "map<string, variant>"

# Sentinel keys, randomized so that senders can't guess them.
_BEFORE = secrets.token_hex(8)
_AFTER = secrets.token_hex(8)
_STRICT_PARSE_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'damage')"""
_ESCAPED_LETTER_PATTERN = r"\\u00[4-7]"
_NON_EMPTY_OBJECT_PATTERN = r'\A\{\s*"'
_LOSSLESS_OUTPUT_OPTIONS = r"""map(
    'ignoreNullFields', 'false',
    'timestampNTZFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSS\'Z\'')"""


def _parse_wrapped(text: Sql, schema: str) -> Sql:
    """Parse exactly one JSON value matching ``schema`` into a wrapper map, or return null.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is
    wrapped between two sentinel keys, and the parsed map must contain only those keys.
    """
    wrapped = f"""concat('{{"parts":{{"{_BEFORE}":', {text}, ',"{_AFTER}":null}}}}')"""
    wrapper_schema = literal(f"parts map<string, {schema}>, damage string")
    is_valid = (
        f"_it.damage IS NULL AND map_keys(_it.parts) = array('{_BEFORE}', '{_AFTER}')"
    )
    parsed = f"from_json({wrapped}, {wrapper_schema}, {_STRICT_PARSE_OPTIONS})"
    return f"get(filter(array({parsed}), _it -> {is_valid}), 0).parts"


def parse_variant(text: Sql) -> Sql:
    """Parse the text as a variant, returning null unless it is exactly one JSON value."""
    return f"{_parse_wrapped(text, 'variant')}['{_BEFORE}']"


def parse_document(text: Sql, schema: str) -> Sql:
    """Parse exactly one JSON value, returning null if it is malformed or of the wrong type.

    ``schema`` is a Spark DDL type. Keys not in it are syntax-checked and skipped. A mismatched
    nested field becomes null and the rest is kept; only those documents are parsed twice.
    """
    return f"coalesce({_parse_wrapped(text, schema)}['{_BEFORE}'], {cast_variant(parse_variant(text), schema)})"


def is_json(text: Sql) -> Sql:
    """Check whether the text is exactly one JSON value of any type."""
    return f"isnotnull({_parse_wrapped(text, 'string')})"


def is_json_object(text: Sql) -> Sql:
    return f"isnotnull({_parse_wrapped(text, EMPTY_STRUCT_TYPE)}['{_BEFORE}'])"


def object_keys(text: Sql) -> Sql:
    """Return the top-level keys, including null-valued ones, or null if not a JSON object."""
    return f"map_keys({parse_document(text, VARIANT_MAP_TYPE)})"


def to_single_line(json_text: Sql) -> Sql:
    """Remove line breaks from valid JSON. They only occur between tokens, so no value changes."""
    return f"trim({remove_line_breaks(json_text)})"


def _unclosed_object(values: Mapping[str, Sql]) -> Sql:
    return first_group(
        f"to_json({struct(**values)}, {_LOSSLESS_OUTPUT_OPTIONS})", r"(?s)(.*)\}"
    )


def json_object(values: Mapping[str, Sql], **documents: Sql) -> Sql:
    """Build a single-line JSON object of scalar ``values``, then pre-serialized ``documents``."""
    nested = [
        f"""',"{key}":', {to_single_line(text)}""" for key, text in documents.items()
    ]
    return f"concat({', '.join([_unclosed_object(values), *nested])}, '}}')"


def _rebuild_without_key(json_text: Sql, key: str) -> Sql:
    fields = parse_document(json_text, VARIANT_MAP_TYPE)
    return f"to_json(map_filter({fields}, (_key, _value) -> _key != {literal(key)}))"


def drop_string_field(json_text: Sql, key: str) -> Sql:
    """Remove an existing top-level string field from a JSON object. ``key`` must be alphabetic.

    The field is removed by regex to preserve the rest of the text. The object is only reserialized
    if the key appears more than once, or might also appear in escaped form.
    """
    field_pattern = rf'"{key}"\s*:\s*"(?:[^"\\]++|\\.)*+"'
    non_last_pattern = rf"{field_pattern}\s*,"
    last_pattern = rf"(?:,\s*)?{field_pattern}"
    return f"""CASE
        WHEN regexp_count({json_text}, '{key}') != 1 OR {matches(json_text, _ESCAPED_LETTER_PATTERN)}
            THEN {_rebuild_without_key(json_text, key)}
        WHEN {matches(json_text, non_last_pattern)}
            THEN regexp_replace({json_text}, {literal(non_last_pattern)}, '')
        ELSE regexp_replace({json_text}, {literal(last_pattern)}, '') END"""


def set_json_field(json_text: Sql, key: str, value: Sql) -> Sql:
    """Add or replace a top-level field and return the JSON object on a single line."""
    has_key = f"array_contains(json_object_keys({json_text}), {literal(key)})"
    other_fields = f"IF({has_key}, {_rebuild_without_key(json_text, key)}, {to_single_line(json_text)})"
    comma = f"IF({matches('_others', _NON_EMPTY_OBJECT_PATTERN)}, ',', '')"
    merged = f"concat({_unclosed_object({key: value})}, {comma}, substring(_others, 2))"
    return let("_others", strip_blanks(other_fields), merged)
