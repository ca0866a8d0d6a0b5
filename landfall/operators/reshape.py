"""Pivot a string map into a wide row with one column per key, and unpivot it again.

Base columns get a leading underscore, leaving the unprefixed names available for map keys. A key
that would still collide with another column in Spark gets a suffix: ``~2``, ``~3`` and so on.
"""

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from landfall.functions.sql import literal, literals
from landfall.schemas import TEXTS, build_schema

# Lists keys with explicit null values, which a pivoted column can't distinguish from missing keys.
_NULL_KEYS = "_null_keys"
_SUFFIX_PATTERN = re.compile(r"~\d+\Z")


def base_wide_schema(base_schema: StructType) -> StructType:
    """Return the schema of a wide table before any pivoted columns are added."""
    return build_schema(
        **{f"_{column.name}": column.dataType for column in base_schema},
        **{_NULL_KEYS: TEXTS},
    )


def get_pivoted_columns(wide_schema: StructType) -> list[str]:
    """Return the columns that :func:`pivot_map` created from map keys."""
    return wide_schema.names[wide_schema.names.index(_NULL_KEYS) + 1 :]


def _column_to_key(column: str) -> str:
    return _SUFFIX_PATTERN.sub("", column)


def _normalize_column_name(name: str) -> str:
    """Normalize case so that names Spark may resolve to the same column compare equal."""
    return name.lower().replace("i\u0307", "i").upper()


def evolve_columns(df: DataFrame, map_col: str, known: Sequence[str] = ()) -> list[str]:
    """Return the ``known`` column names, followed by one for each new key in ``map_col``."""
    keys = {
        key
        for (key,) in df.selectExpr(f"explode(map_keys({map_col}))")
        .distinct()
        .collect()
    }
    columns = list(known)
    used_names = set(
        map(
            _normalize_column_name,
            ["", *base_wide_schema(df.drop(map_col).schema).names, *known],
        )
    )
    for key in sorted(keys - set(map(_column_to_key, known))):
        column = key
        if _normalize_column_name(key) in used_names or _SUFFIX_PATTERN.search(key):
            column = next(
                f"{key}~{n}"
                for n in count(2)
                if _normalize_column_name(f"{key}~{n}") not in used_names
            )
        used_names.add(_normalize_column_name(column))
        columns.append(column)
    return columns


def pivot_map(df: DataFrame, map_col: str, columns: Sequence[str]) -> DataFrame:
    """Pivot a string map into the columns from :func:`evolve_columns`, without a shuffle."""
    base_schema = df.drop(map_col).schema
    return df.selectExpr(
        *base_schema.names,
        f"map_keys(map_filter({map_col}, (_key, _value) -> _value IS NULL))",
        *(
            f"try_element_at({map_col}, {literal(_column_to_key(name))})"
            for name in columns
        ),
    ).toDF(*base_wide_schema(base_schema).names, *columns)


def cells(wide_df: DataFrame) -> DataFrame:
    """Unpivot :func:`pivot_map` output into a ``column_name``/``value`` row per original entry."""
    base_cols = [
        name[1:] for name in wide_df.columns[: wide_df.columns.index(_NULL_KEYS)]
    ]
    keys = list(map(_column_to_key, get_pivoted_columns(wide_df.schema)))
    # The column names come from the data, so use positional aliases instead.
    aliases = [f"_column{index}" for index in range(len(keys))]
    entries_type = "array<struct<column_name: string, value: string>>"
    all_entries = f"CAST(arrays_zip(array({literals(keys)}), array({', '.join(aliases)})) AS {entries_type})"
    null_entries = f"CAST(arrays_zip({_NULL_KEYS}, array()) AS {entries_type})"
    return wide_df.toDF(*base_cols, _NULL_KEYS, *aliases).selectExpr(
        *base_cols,
        f"inline(filter({all_entries}, _cell -> _cell.value IS NOT NULL) || {null_entries})",
    )
