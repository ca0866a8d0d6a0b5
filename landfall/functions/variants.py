"""Expressions for JSON values stored as variants, which preserve the original JSON type."""

from landfall.functions.sql import Sql, let, literal
from landfall.functions.text import matches

# Variants use a zero-scale decimal both for floats like 21.0 and for integers beyond 64 bits.
_WHOLE_FLOAT_TYPE_PATTERN = r"\ADECIMAL\((?:\d|1[0-8]),0\)"
_INTEGER_TYPE_PATTERN = r"\A(?:BIGINT|DECIMAL\((?:19|[23]\d),0\))"


def get_variant_field(value: Sql, path: str, data_type: str = "variant") -> Sql:
    """Extract the value at a dotted path, or null if it is missing or can't be cast."""
    return f"try_variant_get({value}, {literal(f'$.{path}')}, '{data_type}')"


def cast_variant(value: Sql, data_type: str) -> Sql:
    return f"try_variant_get({value}, '$', {literal(data_type)})"


def spelling(value: Sql) -> Sql:
    """Cast to string for further conversion. Non-string values become compact JSON."""
    return cast_variant(value, "string")


def is_sent(value: Sql) -> Sql:
    """Check whether the key is present, even if its value is JSON null."""
    return f"isnotnull({value})"


def is_object(value: Sql) -> Sql:
    return f"isnotnull({cast_variant(value, 'struct<>')})"


def only_string(value: Sql) -> Sql:
    """Return the value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({value}) = 'STRING', {spelling(value)}, NULL)"


def only_integer(value: Sql) -> Sql:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return f"IF(schema_of_variant({value}) = 'BIGINT', {cast_variant(value, 'bigint')}, NULL)"


def variant_to_text(value: Sql) -> Sql:
    """Convert to a string for storage. Unlike :func:`spelling`, keeps the ``.0`` in ``21.0``."""
    is_whole_float = matches(f"schema_of_variant({value})", _WHOLE_FLOAT_TYPE_PATTERN)
    return f"concat({spelling(value)}, IF({is_whole_float}, '.0', ''))"


def scalar_to_text(value: Sql) -> Sql:
    """Convert a string, number or boolean to text. Arrays and objects return null."""
    is_nested = matches(f"schema_of_variant({value})", r"\A(?:OBJECT|ARRAY)")
    return f"IF({is_nested}, NULL, {spelling(value)})"


def kind(value: Sql) -> Sql:
    """Return the type: ``str``, ``int``, ``float``, ``bool``, ``list``, ``dict`` or ``null``."""
    type_name = f"""CASE
        WHEN _type = 'STRING' THEN 'str'
        WHEN _type = 'BOOLEAN' THEN 'bool'
        WHEN _type = 'VOID' OR _type IS NULL THEN 'null'
        WHEN startswith(_type, 'ARRAY') THEN 'list'
        WHEN {matches("_type", _INTEGER_TYPE_PATTERN)} THEN 'int'
        ELSE 'float' END"""
    return f"IF({is_object(value)}, 'dict', {let('_type', f'schema_of_variant({value})', type_name)})"
