"""Write and read input tables without Spark, and compare results regardless of row order."""

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.schemas import INPUT_TABLES

Rows = list[dict]


def add_file(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Add a Parquet file to an input table. Columns missing from a row are null."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = folder / f"{table_name}.parquet" / "_writing"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, temp_path)
    temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))


def write_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> Path:
    """Write all input tables, creating an empty table for any that is not provided."""
    for table_name in INPUT_TABLES:
        add_file(folder, table_name, tables.get(table_name, []))
    return folder


def read_rows(folder: Path, table_name: str) -> Rows:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def rows_of(result: DataFrame) -> Rows:
    return [row.asDict(recursive=True) for row in result.collect()]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def _sort_key(row: dict) -> list[str]:
    values = (row[name] for name in sorted(row))
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in values
    ]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert rows match within floating-point tolerance, ignoring row but not column order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    unmatched = []
    for row in actual:
        for index, candidate in enumerate(expected):
            if list(row) == list(candidate) and all(
                _values_equal(row[col], candidate[col]) for col in row
            ):
                del expected[index]
                break
        else:
            unmatched.append(row)
            if len(unmatched) == 3:
                break
    assert (
        not unmatched and not expected
    ), f"unexpected: {unmatched}\nmissing: {expected[:3]}"
