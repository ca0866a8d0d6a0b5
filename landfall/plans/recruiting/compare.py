"""Compare all tables in the source and target schemas in a single pass.

The input is one DataFrame holding the rows of every table, with ``schema_name``, ``table_name``,
``id`` and the table's remaining columns in the JSON object ``fields``.
"""

from pyspark.sql import DataFrame

from landfall.functions.documents import VARIANT_MAP_TYPE, object_keys, parse_document
from landfall.functions.numbers import percent
from landfall.functions.sql import Sql, literals, aliased_columns
from landfall.functions.text import matches
from landfall.functions.times import interval_start
from landfall.operators.joins import flag_present
from landfall.operators.profile import variant_field_types
from landfall.sources.catalog import SYSTEM_SCHEMA

SOURCE_SCHEMA = "raw"
TARGET_SCHEMA = "stream"
ROW_KEY = ["table_name", "id"]

IS_SOURCE = f"schema_name = '{SOURCE_SCHEMA}'"
IS_TARGET = f"schema_name = '{TARGET_SCHEMA}'"

_COLUMN_TYPES = {
    "str": "string",
    "int": "number",
    "float": "number",
    "bool": "boolean",
    "list": "array",
    "dict": "object",
}


def filter_source_and_target(df: DataFrame) -> DataFrame:
    return df.filter(f"{IS_SOURCE} OR {IS_TARGET}")


def list_tables(df: DataFrame) -> DataFrame:
    """List the tables in non-system schemas, with their field columns and row counts."""
    tables = (
        df.filter(f"NOT {matches('schema_name', SYSTEM_SCHEMA)}")
        .selectExpr("*", f"posexplode_outer({object_keys('fields')}) AS (place, key)")
        .groupBy("schema_name", "table_name", "key")
        .agg(*aliased_columns(rows_begun="count_if(coalesce(place, 0) = 0)"))
        .groupBy("schema_name", "table_name")
        .agg(
            *aliased_columns(
                field_columns="sort_array(collect_list(key))",
                row_count="sum(rows_begun)",
            )
        )
    )
    table_number = (
        "row_number() OVER (PARTITION BY schema_name ORDER BY table_name) AS table_no"
    )
    return tables.selectExpr(
        "schema_name", "table_name", table_number, "field_columns", "row_count"
    )


def diff_schemas(df: DataFrame) -> DataFrame:
    """Compare each column's type between the source (expected) and the target (actual)."""
    type_map_args = literals(name for pair in _COLUMN_TYPES.items() for name in pair)
    field_types = variant_field_types(parse_document("fields", VARIANT_MAP_TYPE))
    observed_types = (
        filter_source_and_target(df)
        .selectExpr(
            "schema_name",
            "table_name",
            f"inline_outer({field_types}) AS (column_name, kind)",
        )
        .filter("column_name IS NOT NULL")
        .distinct()
        .selectExpr("*", f"try_element_at(map({type_map_args}), kind) AS type")
    )

    def infer_type(schema_filter: Sql) -> Sql:
        min_type, max_type = (
            f"{agg_func}(IF({schema_filter}, type, NULL))"
            for agg_func in ("min", "max")
        )
        type_name = (
            f"IF({min_type} != {max_type}, 'mixed', coalesce({min_type}, 'null'))"
        )
        return f"IF(bool_or({schema_filter}), {type_name}, NULL)"

    status = """CASE
        WHEN actual_type IS NULL THEN 'missing'
        WHEN expected_type IS NULL THEN 'extra'
        WHEN expected_type != actual_type THEN 'type_differs'
        ELSE 'same' END"""
    return (
        observed_types.groupBy("table_name", "column_name")
        .agg(
            *aliased_columns(
                expected_type=infer_type(IS_SOURCE), actual_type=infer_type(IS_TARGET)
            )
        )
        .selectExpr("*", f"{status} AS status")
    )


def find_unmatched_columns(df: DataFrame) -> DataFrame:
    """Return each table's field columns that exist only in the source or only in the target."""
    column_names = f"explode_outer({object_keys('fields')}) AS column_name"
    return (
        filter_source_and_target(df)
        .selectExpr("schema_name", "table_name", column_names)
        .groupBy("table_name", "column_name")
        .agg(
            *aliased_columns(is_shared=f"bool_or({IS_SOURCE}) AND bool_or({IS_TARGET})")
        )
        .filter("column_name IS NOT NULL AND NOT is_shared")
    )


def reconcile_tables(df: DataFrame) -> DataFrame:
    """Compare each table's row count and time range across schemas; count missing and extra rows.

    Source and target rows are counted per id in a single aggregation, avoiding two anti-joins.
    """
    return (
        filter_source_and_target(df)
        .groupBy(*ROW_KEY)
        .agg(
            *aliased_columns(
                raw=f"count_if({IS_SOURCE})",
                stream=f"count_if({IS_TARGET})",
                raw_first=f"min(created_at) FILTER (WHERE {IS_SOURCE})",
                raw_last=f"max(created_at) FILTER (WHERE {IS_SOURCE})",
                stream_first=f"min(created_at) FILTER (WHERE {IS_TARGET})",
                stream_last=f"max(created_at) FILTER (WHERE {IS_TARGET})",
            )
        )
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                raw_rows="sum(raw)",
                stream_rows="sum(stream)",
                raw_earliest="min(raw_first)",
                raw_latest="max(raw_last)",
                stream_earliest="min(stream_first)",
                stream_latest="max(stream_last)",
                missing_rows="sum(IF(stream = 0, raw, 0))",
                extra_rows="sum(IF(raw = 0, stream, 0))",
            )
        )
    )


def find_outage_windows(df: DataFrame, missing_threshold_pct: float) -> DataFrame:
    """Find consecutive hours where the share of rows missing from the target exceeds the threshold.

    Only tables present in both schemas count, and an hour with no rows created doesn't end an
    outage. The window function runs over one row per hour, regardless of table size.
    """
    source = df.filter(f"{IS_SOURCE} AND created_at IS NOT NULL")
    target = df.filter(IS_TARGET)
    hourly_table_stats = (
        flag_present(
            source.selectExpr(*ROW_KEY, "created_at"), target, ROW_KEY, "arrived"
        )
        .groupBy(
            "table_name", *aliased_columns(hour=interval_start("created_at", "1 hour"))
        )
        .agg(
            *aliased_columns(
                created="count(*)",
                lost="count_if(NOT arrived)",
                first_lost="min(created_at) FILTER (WHERE NOT arrived)",
                last_lost="max(created_at) FILTER (WHERE NOT arrived)",
            )
        )
    )
    aggregations = aliased_columns(
        first_lost="min(first_lost)",
        last_lost="max(last_lost)",
        created="sum(created)",
        lost="sum(lost)",
    )
    return (
        flag_present(hourly_table_stats, target, ["table_name"], "has_twin")
        .filter("has_twin")
        .groupBy("hour")
        .agg(*aggregations)
        .selectExpr("*", f"lost * 100 > created * {missing_threshold_pct:f} AS is_down")
        .selectExpr("*", "count_if(NOT is_down) OVER (ORDER BY hour) AS run")
        .filter("is_down")
        .groupBy("run")
        .agg(*aggregations, *aliased_columns(hours="count(*)"))
        .selectExpr(
            "first_lost",
            "last_lost",
            "hours",
            "created AS raw_rows",
            "lost AS missing_rows",
            f"{percent('lost', 'created')} AS missing_pct",
        )
    )
