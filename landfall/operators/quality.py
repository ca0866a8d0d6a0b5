"""Schema validation and data completeness checks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from landfall.functions.numbers import percent
from landfall.functions.sql import Sql, literal, aliased_columns, quoted
from landfall.operators.evaluation import collect_aggregates


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame doesn't conform to the target table's schema."""


def diff_schemas(actual: StructType, expected: StructType) -> dict[str, str]:
    """Map each mismatched column to ``missing``, ``extra`` or ``type_differs``."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return {
        name: (
            "missing"
            if name not in actual_types
            else "extra" if name not in expected_types else "type_differs"
        )
        for name in {**expected_types, **actual_types}
        if actual_types.get(name) != expected_types.get(name)
    }


def require_schema(df: DataFrame, expected: StructType) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    differences = diff_schemas(df.schema, expected)
    mismatches = {
        name: reason for name, reason in differences.items() if reason != "extra"
    }
    if mismatches:
        raise SchemaMismatchError(f"columns don't match the table: {mismatches}")


def require_non_null(df: DataFrame, *columns: str) -> None:
    """Raise if any of the columns contains a null."""
    null_counts = collect_aggregates(
        df, **{name: f"count_if({quoted(name)} IS NULL)" for name in columns}
    )
    violations = {name: count for name, count in null_counts.items() if count}
    if violations:
        raise SchemaMismatchError(f"required columns hold nulls: {violations}")


def fill_rates(df: DataFrame, /, **global_aggs: Sql) -> DataFrame:
    """Return one row per column with its non-null count and percentage, from a single scan.

    ``global_aggs`` are computed in the same scan and repeated on every row.
    """
    count_exprs = ", ".join(
        f"{literal(name)}, count({quoted(name)})" for name in df.columns
    )
    return (
        df.agg(
            *aliased_columns(
                filled=f"map({count_exprs})", total_records="count(*)", **global_aggs
            )
        )
        .selectExpr("explode(filled) AS (column_name, filled_count)", "*")
        .selectExpr(
            "column_name",
            "filled_count",
            f"{percent('filled_count', 'total_records')} AS filled_pct",
            "total_records",
            *global_aggs,
        )
    )


def labelled_union(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, adding a leading label column. Missing columns are null."""
    labelled_dfs = [
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
