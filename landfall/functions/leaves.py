"""Flatten JSON objects of arbitrary schema and depth into string key-value pairs.

Spark's JSON types sort object keys and normalize numbers. Flattening runs in Python because key
order is needed to resolve name collisions, and numbers must keep their original digits.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_MAP_TYPE = MapType(StringType(), StringType())
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?!\A)(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``homeZIPCode`` to ``home_zip_code``."""
    return _WORD_BOUNDARY_PATTERN.sub("_", name).lower()


def camel_case(name: str) -> str:
    """Convert a name to camel case, e.g. ``device_serial`` to ``deviceSerial``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _to_compact_json(value: object) -> str:
    """Serialize a parsed value to compact JSON, writing numbers (stored as raw bytes) verbatim."""
    tokens, stack = [], [value]
    while stack:
        match stack.pop():
            case bytes(token):
                tokens.append(token.decode())
            case list(items):
                inner = [part for item in items for part in (b",", item)]
                stack += reversed([b"[", *inner[1:], b"]"])
            case dict(fields):
                inner = [
                    part
                    for key, item in fields.items()
                    for part in (b",", key, b":", item)
                ]
                stack += reversed([b"{", *inner[1:], b"}"])
            case scalar:
                tokens.append(json.dumps(scalar, ensure_ascii=False))
    return "".join(tokens)


def _replace_unpaired_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 can't encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _iter_leaves(root: dict) -> Iterator[tuple[str, str | None]]:
    """Yield each leaf's path and text in source order, using a stack to avoid recursion limits."""
    stack = [("", iter(root.items()))]
    while stack:
        prefix, fields = stack[-1]
        for key, value in fields:
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}_", iter(value.items())))
                break
            text = (
                value
                if value is None or isinstance(value, str)
                else _to_compact_json(value)
            )
            yield prefix + key, text and _replace_unpaired_surrogates(text)
        else:
            stack.pop()


def _parsed(texts: pa.Array) -> Iterator[object]:
    """Parse each JSON string, keeping numbers as raw bytes. Null or invalid input yields None."""
    # int() rejects NaN and Infinity, which Python's JSON decoder accepts by default.
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=int
    )
    for text in texts.to_pylist():
        try:
            yield decoder.decode(text) if text else None
        except (ValueError, RecursionError):
            yield None


def _make_flattener(rename: Callable[[str], str]) -> Callable[[object], list | None]:
    """Build a function that flattens an object to key-value pairs. The last duplicate key wins."""
    path_to_key = cache(lambda path: _replace_unpaired_surrogates(rename(path)))

    def flatten(root: object) -> list[tuple[str, str | None]] | None:
        if not isinstance(root, dict):
            return None
        return list(
            {path_to_key(path): text for path, text in _iter_leaves(root)}.items()
        )

    return flatten


def json_leaves(column: str, snake_names: bool = True) -> Column:
    """Flatten JSON into a map of ``_``-joined leaf paths to strings. Non-objects return null.

    Arrays are kept as compact JSON. If two keys collide, the last value is kept.
    """

    @F.arrow_udf(_LEAF_MAP_TYPE)
    def flatten_udf(texts: pa.Array) -> pa.Array:
        flatten = _make_flattener(snake_case if snake_names else str)
        return pa.array(map(flatten, _parsed(texts)), pa.map_(pa.string(), pa.string()))

    return flatten_udf(column)


def flatten_json_array(column: str, key: str) -> Column:
    """Flatten each element of a JSON array into a map keyed by lowercase leaf path.

    The array is either the document itself or its ``key`` field.
    """

    @F.arrow_udf(ArrayType(_LEAF_MAP_TYPE))
    def flatten_udf(texts: pa.Array) -> pa.Array:
        flatten = _make_flattener(str.lower)
        arrays = (
            root.get(key) if isinstance(root, dict) else root for root in _parsed(texts)
        )
        flattened = [
            list(map(flatten, arr)) if isinstance(arr, list) else None for arr in arrays
        ]
        return pa.array(flattened, pa.list_(pa.map_(pa.string(), pa.string())))

    return flatten_udf(column)
