"""Extract any number of typed columns from a JSON string in a single parse.

    extract_fields(
        "body", {"serial": text("deviceSerial"), "ts": typed_field("triggers[0].ts", DOUBLE)}
    )

A missing value or type mismatch produces null in that column without affecting the others.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import DataType, StringType, TimestampNTZType

from landfall.functions import variants
from landfall.functions.conversions import to_type
from landfall.functions.documents import parse_document
from landfall.functions.sql import Sql, let, quoted, struct
from landfall.functions.text import matches

_FIRST_ELEMENT = "[0]"
_PATH_SEGMENT_PATTERN = re.compile(r"[^.\[]+|\[0\]")

# When parsed as strings, arrays, objects and numbers in scientific notation are indistinguishable
# from strings that resemble them. Variants cost more, so only these values are reparsed that way.
_NESTED_OR_EXPONENT_PATTERN = r"\A(?:[\[{]|-?\d\.\d+E)"
_OBJECT_LIKE_STRING_PATTERN = r'"(?:\{|\\u007[bB])'


@dataclass(frozen=True)
class ParsedField:
    """A field's parsed ``value``, with its source document and path."""

    value: Sql
    document: Sql
    path: str

    def as_variant(self) -> Sql:
        return variants.get_variant_field(f"try_parse_json({self.document})", self.path)


@dataclass(frozen=True)
class Field:
    """A field to extract: its JSON path, the Spark type to parse it as, and its converter."""

    path: str
    parsed_as: str
    convert: Callable[[ParsedField], Sql]


def value(path: str, convert: Callable[[Sql], Sql]) -> Field:
    """Extract a variant and convert it with a function from :mod:`landfall.functions.variants`."""
    return Field(path, "variant", lambda parsed: convert(parsed.value))


def text(path: str) -> Field:
    """Extract a string, number or boolean as text. Arrays and objects return null."""

    def convert(parsed: ParsedField) -> Sql:
        fallback = variants.scalar_to_text(parsed.as_variant())
        return f"IF({matches(parsed.value, _NESTED_OR_EXPONENT_PATTERN)}, {fallback}, {parsed.value})"

    return Field(path, "string", convert)


def typed_field(path: str, data_type: DataType) -> Field:
    """Extract a value as ``data_type``, even if it is encoded as a JSON string."""
    if isinstance(data_type, StringType):
        return text(path)
    if isinstance(data_type, TimestampNTZType):
        return Field(path, "string", lambda parsed: to_type(parsed.value, data_type))
    return value(path, lambda variant: to_type(variants.spelling(variant), data_type))


def json(path: str) -> Field:
    """Extract a value of any type as compact JSON. Missing and null values return null."""

    def convert(parsed: ParsedField) -> Sql:
        may_be_string = matches(parsed.document, _OBJECT_LIKE_STRING_PATTERN)
        is_known_object = f"startswith({parsed.value}, '{{') AND NOT {may_be_string}"
        fallback = f"to_json({parsed.as_variant()})"
        return f"IF(isnull({parsed.value}) OR {is_known_object}, {parsed.value}, {fallback})"

    return Field(path, "string", convert)


def below(key: str, fields: Mapping[str, Field]) -> dict[str, Field]:
    """Prefix each field's path with ``key``, for documents that nest the object under that key."""
    return {
        name: replace(field, path=f"{key}.{field.path}")
        for name, field in fields.items()
    }


def _tree_to_schema(tree: dict | str) -> str:
    if isinstance(tree, str):
        return tree
    if _FIRST_ELEMENT in tree:
        return f"array<{_tree_to_schema(tree[_FIRST_ELEMENT])}>"
    return f"struct<{', '.join(f'{quoted(key)}: {_tree_to_schema(child)}' for key, child in tree.items())}>"


def _build_schema(fields: Mapping[str, Field]) -> str:
    """Build the minimal Spark schema that covers all field paths."""
    tree: dict = {}
    for field in fields.values():
        *parents, leaf = _PATH_SEGMENT_PATTERN.findall(field.path)
        node = tree
        for segment in parents:
            node = node.setdefault(segment, {}) if isinstance(node, dict) else node
        if (
            isinstance(node, str)
            or node.setdefault(leaf, field.parsed_as) != field.parsed_as
        ):
            raise ValueError(
                f"{field.path} is asked for in two ways that don't go together"
            )
    return _tree_to_schema(tree)


def _resolve_path(expr: Sql, path: str) -> Sql:
    for segment in _PATH_SEGMENT_PATTERN.findall(path):
        expr = (
            f"get({expr}, 0)"
            if segment == _FIRST_ELEMENT
            else f"{expr}.{quoted(segment)}"
        )
    return expr


def extract_fields(document: Sql, fields: Mapping[str, Field], within: str = "") -> Sql:
    """Extract fields into a struct, returning null unless the document is exactly one JSON object.

    Also returns null if there is no object at ``within``, which must be a prefix of a field path.
    """
    columns = {
        name: field.convert(
            ParsedField(_resolve_path("_parsed", field.path), document, field.path)
        )
        for name, field in fields.items()
    }
    extracted = (
        f"IF(isnull({_resolve_path('_parsed', within)}), NULL, {struct(**columns)})"
    )
    return let("_parsed", parse_document(document, _build_schema(fields)), extracted)
