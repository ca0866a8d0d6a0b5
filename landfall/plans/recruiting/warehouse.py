"""Recruiting comparisons and backfill for schemas backed by actual catalog tables."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from landfall.functions.documents import json_object
from landfall.functions.sql import literal, aliased_columns, quoted
from landfall.operators.evaluation import cached
from landfall.operators.joins import anti_join
from landfall.operators.quality import diff_schemas
from landfall.schemas import BIGINT, RECRUITING_ROWS, TEXT, build_schema
from landfall.sources.catalog import list_table_names, list_user_schemas
from landfall.sources.tables import empty_dataframe

log = logging.getLogger("landfall")

BACKFILL_RESULT_SCHEMA = build_schema(
    table_name=TEXT, status=TEXT, inserted_rows=BIGINT, error=TEXT
)
MAX_CONCURRENT_TABLES = 4

_TIMESTAMP_COLUMNS = ("created_at", "applied_at")


def read_catalog_rows(spark: SparkSession, schemas: Sequence[str] = ()) -> DataFrame:
    """Union all tables that have an ``id`` column, normalized to ``RECRUITING_ROWS``."""

    def normalize_table(df: DataFrame, schema: str, table_name: str) -> DataFrame:
        field_exprs = {
            c: quoted(c) for c in df.columns if c not in ("id", *_TIMESTAMP_COLUMNS)
        }
        timestamp_exprs = {
            c: c if c in df.columns else "NULL" for c in _TIMESTAMP_COLUMNS
        }
        columns = aliased_columns(
            id="bigint(id)",
            schema_name=literal(schema),
            table_name=literal(table_name),
            **{
                c: f"try_cast({expr} AS timestamp_ntz)"
                for c, expr in timestamp_exprs.items()
            },
            fields=json_object(field_exprs) if field_exprs else "'{}'",
        )
        return df.select(*columns)

    normalized_dfs = [
        normalize_table(df, schema, table_name)
        for schema in schemas or list_user_schemas(spark)
        for table_name in list_table_names(spark, schema)
        if "id" in (df := spark.table(quoted(schema, table_name))).columns
    ]
    return reduce(
        DataFrame.union, normalized_dfs, empty_dataframe(spark, RECRUITING_ROWS)
    )


def _backfill_table(
    spark: SparkSession, source: str, target: str
) -> tuple[str, int, str | None]:
    if not spark.catalog.tableExists(target):
        return "no_target", 0, None
    source_df = spark.table(source)
    target_df = spark.table(target)
    with cached(anti_join(source_df, target_df, ["id"])) as missing_df:
        if not (missing_count := missing_df.count()):
            return "complete", 0, None
        if schema_diff := diff_schemas(target_df.schema, source_df.schema):
            return "column_mismatch", 0, str(schema_diff)
        missing_df.select(*map(quoted, target_df.columns)).write.insertInto(target)
    return "backfilled", missing_count, None


def backfill_schema(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Backfill each target table with missing ids from the same-named table in the source schema.

    Returns one :data:`BACKFILL_RESULT_SCHEMA` row per source table. A failure in one table does
    not stop the others.
    """

    def try_backfill(name: str) -> tuple[str, str, int, str | None]:
        try:
            return name, *_backfill_table(
                spark, quoted(source, name), quoted(target, name)
            )
        except Exception as error:
            log.error("backfill of %s failed: %s", name, error)
            return name, "failed", 0, str(error)

    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(try_backfill), name)
            for name in list_table_names(spark, source)
        ]
    return spark.createDataFrame(
        [future.result() for future in futures], BACKFILL_RESULT_SCHEMA
    )
