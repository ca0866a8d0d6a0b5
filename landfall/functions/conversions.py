"""Strict casts from strings. Spark's built-in casts also accept ``yes``, ``NaN`` or ``1d``."""

from pyspark.sql.types import DataType

from landfall.functions.sql import Sql, let
from landfall.functions.text import first_group
from landfall.functions.times import parse_iso_time

_INTEGER_PATTERN = r"\A\s*([+-]?\d+)(?:\.0*)?\s*\z"
_SCIENTIFIC_NOTATION_PATTERN = r"\A\s*([+-]?\d++\.?\d*[eE][+-]?\d{1,3})\s*\z"
_NUMBER_PATTERN = r"\A\s*([+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"


def to_bigint(text: Sql) -> Sql:
    """Parse a 64-bit integer in plain or scientific notation. Fractional values return null."""
    as_bigint = "try_cast(try_cast(_number AS decimal(38, 18)) AS bigint)"
    lossless_cast = (
        f"IF(double({as_bigint}) = try_cast(_number AS double), {as_bigint}, NULL)"
    )
    from_scientific = let(
        "_number",
        f"nullif({first_group(text, _SCIENTIFIC_NOTATION_PATTERN)}, '')",
        lossless_cast,
    )
    return f"coalesce(try_cast({first_group(text, _INTEGER_PATTERN)} AS bigint), {from_scientific})"


def to_double(text: Sql) -> Sql:
    return f"try_cast({first_group(text, _NUMBER_PATTERN)} AS double)"


def to_boolean(text: Sql) -> Sql:
    return f"try_element_at(map('true', true, 'false', false), {text})"


_CONVERSIONS = {
    "string": lambda text: text,
    "bigint": to_bigint,
    "double": to_double,
    "boolean": to_boolean,
    "timestamp_ntz": parse_iso_time,
}


def to_type(text: Sql, data_type: DataType) -> Sql:
    """Cast a string to ``data_type``, returning null if the conversion fails."""
    return _CONVERSIONS[data_type.simpleString()](text)
