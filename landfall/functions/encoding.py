"""Base64, charset and gzip helpers. Invalid input decodes to null instead of raising an error."""

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from landfall.functions.sql import Sql, let
from landfall.functions.text import remove_line_breaks


def from_base64(text: Sql) -> Sql:
    """Decode padded base64 to bytes, ignoring whitespace."""
    stripped = rf"regexp_replace({text}, r'\s', '')"
    decode_if_padded = (
        "IF(octet_length(_code) % 4 = 0, try_to_binary(_code, 'base64'), NULL)"
    )
    return let("_code", stripped, decode_if_padded)


def to_base64(text: Sql) -> Sql:
    """Encode UTF-8 text as base64 without line breaks."""
    return remove_line_breaks(f"base64(binary({text}))")


def decode_utf8(data: Sql) -> Sql:
    return f"try_validate_utf8(string({data}))"


def decode_with_fallback(data: Sql) -> Sql:
    """Decode bytes as UTF-8, falling back to ISO 8859-1, which accepts any byte sequence."""
    return f"coalesce({decode_utf8(data)}, decode({data}, 'ISO-8859-1'))"


def is_gzip(data: Sql) -> Sql:
    return f"startswith({data}, X'1F8B')"


def gunzip(data: Sql) -> Column:
    """Return a column of decompressed gzip data, with null for invalid or truncated input.

    Spark can decompress gzip files but not column values, so this uses a Python UDF. Only values
    that start with the gzip magic bytes are sent to Python.
    """

    def decompress(compressed: bytes | None) -> bytes | None:
        try:
            return compressed and gzip.decompress(compressed)
        except (OSError, EOFError, zlib.error):
            return None

    @F.arrow_udf(BinaryType())
    def decompress_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            [decompress(value) for value in values.to_pylist()], pa.binary()
        )

    return decompress_udf(F.expr(f"IF({is_gzip(data)}, {data}, NULL)"))
