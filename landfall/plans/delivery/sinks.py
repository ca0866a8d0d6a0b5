"""Sinks for delivery records: lake tables and per-job dead-letter tables."""

from pyspark.sql import DataFrame

from landfall.operators.evaluation import run_concurrently
from landfall.plans.delivery.records import FAILED, LAKE_SCHEMA, filter_by_result
from landfall.schemas import BIGINT, DELIVERY_RECORDS, TEXT, TIME, build_schema
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace

RECORD_LINEAGE_SCHEMA = build_schema(record_id=TEXT, arrived_at=TIME)
TRANSFORMED_SCHEMA = build_schema(
    RECORD_LINEAGE_SCHEMA, batch_id=BIGINT, result=TEXT, data=TEXT
)


def lake_table(workspace: Workspace) -> StoredTable:
    return workspace.table("delivery_lake", LAKE_SCHEMA)


def transformed_records(workspace: Workspace) -> StoredTable:
    """Return a per-job output table, since the batch and streaming jobs track progress separately."""
    return workspace.table(f"transformed_records/{workspace.job}", TRANSFORMED_SCHEMA)


def dead_letter_table(workspace: Workspace) -> StoredTable:
    """Return the table that stores this job's failed records in their original form."""
    return workspace.table(f"delivery_errors/{workspace.job}", DELIVERY_RECORDS)


def failed_records(marked: DataFrame) -> DataFrame:
    return filter_by_result(marked, FAILED).selectExpr(*DELIVERY_RECORDS.names)


def count_by_result(marked: DataFrame) -> dict[str, int]:
    return dict(marked.groupBy("result").count().collect())


def deliver_records(
    marked: DataFrame, rows: DataFrame, table: StoredTable, workspace: Workspace
) -> None:
    """Append ``rows`` to ``table``, route failures to the dead-letter table, and report counts.

    ``marked`` holds the source records of ``rows``, each with its ``result``. Writes are
    idempotent: records stored by an earlier run are skipped.
    """
    key_columns = ["record_id"]
    *_, counts = run_concurrently(
        workspace.spark,
        lambda: table.append_missing(rows, workspace.label, key_columns),
        lambda: dead_letter_table(workspace).append_missing(
            failed_records(marked), workspace.label, key_columns
        ),
        lambda: count_by_result(marked),
    )
    workspace.report("results", **counts)
