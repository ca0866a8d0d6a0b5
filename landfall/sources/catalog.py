"""Register stored tables and views for SQL users, and list catalog contents."""

import re
from collections.abc import Sequence
from itertools import batched, chain

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from landfall.functions.sql import Sql, literal, quoted
from landfall.schemas import LOAD_COLUMN, build_schema
from landfall.sources.folders import Folder
from landfall.sources.tables import StoredTable

# Matches system schema names. The pattern behaves the same in Python and Spark.
SYSTEM_SCHEMA = r"(?s)\A(?:information_schema(?!.)|pg.)"
PARTITIONS_PER_STATEMENT = 500

_LATEST_LOAD = "newest_load"


def create_external_table(
    spark: SparkSession,
    name: Sql,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external Parquet table if it doesn't exist. Dropping it leaves the files intact."""
    column_defs = ", ".join(
        f"{quoted(c.name)} {c.dataType.simpleString()}" for c in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({column_defs}) USING parquet "
        f"{partition_clause} LOCATION {literal(location)}"
    )


def _add_partitions(spark: SparkSession, name: Sql, paths: Sequence[str]) -> int:
    def build_clause(path: str) -> Sql:
        pairs = (part.split("=", 1) for part in path.split("/"))
        spec = ", ".join(
            f"{quoted(column)} = {literal(value)}" for column, value in pairs
        )
        return f"PARTITION ({spec}) LOCATION {literal(path)}"

    for batch in batched(paths, PARTITIONS_PER_STATEMENT):
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(build_clause, batch))}"
        )
    return len(paths)


def _strip_zero_padding(partition: str) -> str:
    return re.sub(r"=0+(?=\d)", "=", partition)


def register_partitions(
    spark: SparkSession, name: Sql, schema: StructType, root: Folder, pattern: str
) -> int:
    """Register partitions matching ``column=value/...`` in place and return the number added."""
    partition_by = [part.split("=")[0] for part in pattern.split("/")]
    create_external_table(spark, name, schema, root.uri, partition_by)
    registered = {
        _strip_zero_padding(spec)
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    # Previously registered partitions may contain new files.
    spark.catalog.refreshTable(name)
    new_paths = [
        path
        for path in root.matching(pattern)
        if _strip_zero_padding(path) not in registered
    ]
    return _add_partitions(spark, name, new_paths)


def publish_table(table: StoredTable, name: Sql) -> int:
    """Register an append-only table and its new loads, and return the number of partitions added.

    Only completed loads are registered, so SQL users never see a partial write.
    """
    spark, loads = table.spark, table.loads()
    if any(load.kind != "append" or load.merges for load in loads[1:]):
        raise ValueError(
            f"{table.folder.path} has replaced rows, which SQL would still show"
        )
    schema = build_schema(table.schema, LOAD_COLUMN)
    create_external_table(
        spark, name, schema, table.folder.uri, ["load", *table.partition_by]
    )

    last_published = int(
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_LATEST_LOAD, 0)
    )
    partition_glob = "".join(f"/{column}=*" for column in table.partition_by)
    patterns = (
        f"load={load.name}{partition_glob}"
        for load in loads
        if load.number > last_published
    )
    added_count = _add_partitions(
        spark, name, list(chain.from_iterable(map(table.folder.matching, patterns)))
    )
    if added_count:
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ({_LATEST_LOAD} = {loads[-1].number})"
        )
    return added_count


def sync_live_loads(table: StoredTable, name: Sql) -> None:
    """Atomically point a catalog table at only the live loads of a stored table.

    SQL reads can't exclude rows superseded by an upsert, so tables with upserts are compacted first.
    """
    if any(load.kind == "upsert" for load in table.live_loads()):
        table.compact()
    if suffixes := [load.name.rpartition(".")[2] for load in table.live_loads()]:
        location = f"{table.folder.uri}/load=*.{{{','.join(suffixes)}}}"
        table.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")


def list_user_schemas(spark: SparkSession) -> list[str]:
    """Return the sorted schema names in the catalog, excluding system schemas."""
    names = (schema.name for schema in spark.catalog.listDatabases())
    return sorted(name for name in names if not re.match(SYSTEM_SCHEMA, name))


def list_table_names(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted table names in a schema, excluding views."""
    entries = spark.catalog.listTables(quoted(schema))
    return sorted(
        entry.name for entry in entries if entry.tableType in ("MANAGED", "EXTERNAL")
    )
