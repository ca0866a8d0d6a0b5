"""Backfill rows missing from the webhook-fed tables, using the raw copy or backup files."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from landfall.functions.documents import json_object
from landfall.functions.sql import Sql, literal
from landfall.operators.evaluation import with_columns
from landfall.operators.joins import flag_present, anti_join, semi_join
from landfall.operators.ranking import descending, first_per_key
from landfall.plans.recruiting.compare import (
    IS_SOURCE,
    ROW_KEY,
    TARGET_SCHEMA,
    find_unmatched_columns,
    reconcile_tables,
)
from landfall.plans.recruiting.events import APPLICATION_FIELDS, SENT_AT
from landfall.schemas import BIGINT, RECRUITING_ROWS, TEXT, build_schema
from landfall.sources.objects import parse_json_lines
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace

APPLICATIONS_TABLE = "applications"
RECOVERED_FIELDS = build_schema(status=TEXT, candidate_id=BIGINT)


def target_tables(workspace: Workspace) -> StoredTable:
    """Return the webhook-fed tables. Sorting clusters rows by table for single-table scans."""
    return workspace.table("recruiting_stream", RECRUITING_ROWS, sort_by=ROW_KEY)


def filter_by_table(df: DataFrame, table_name: str) -> DataFrame:
    return df.filter(f"table_name = {literal(table_name)}")


def _find_missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    return with_columns(
        anti_join(source, target, ROW_KEY), schema_name=literal(TARGET_SCHEMA)
    )


def backfill_table(
    df: DataFrame, table_name: str, workspace: Workspace, dry_run: bool
) -> dict[str, Any]:
    """Report how a table differs from its source, then append the rows whose ids are missing."""
    tables = target_tables(workspace)
    source = filter_by_table(df.filter(IS_SOURCE), table_name)
    target = filter_by_table(tables.read(), table_name)
    reconciliation = reconcile_tables(source.union(target)).collect()
    summary = (
        reconciliation[0].asDict()
        if reconciliation
        else {"table_name": table_name, "missing_rows": 0}
    )
    workspace.report("before", dry_run=dry_run, **summary)
    if summary["missing_rows"] and not dry_run:
        tables.append(_find_missing_rows(source, target), workspace.label)
    return summary


def build_backfill_plan(df: DataFrame) -> DataFrame:
    """Return the backfill status and resulting target row count for each source table.

    A table can't be backfilled if it has no target table, or if source and target columns differ.
    """
    reconciliation = reconcile_tables(df).filter("raw_rows > 0")
    status = """CASE
        WHEN stream_rows = 0 THEN 'no_target'
        WHEN missing_rows = 0 THEN 'complete'
        WHEN columns_differ THEN 'column_mismatch'
        ELSE 'backfilled' END"""
    inserted_count = "IF(status = 'backfilled', missing_rows, 0)"
    return (
        flag_present(
            reconciliation, find_unmatched_columns(df), ["table_name"], "columns_differ"
        )
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "table_name",
            "status",
            "IF(stream_rows > 0, missing_rows, NULL) AS missing_rows",
            f"{inserted_count} AS inserted_rows",
            f"IF(stream_rows > 0, stream_rows + {inserted_count}, NULL) AS target_rows",
        )
    )


def backfill_all(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Save the backfill plan, then backfill all eligible tables in a single write."""
    tables = target_tables(workspace)
    source = df.filter(IS_SOURCE)
    initial_target = tables.read(before=workspace.run)
    plan = workspace.keep(
        "recruiting_backfill_plan", build_backfill_plan(source.union(initial_target))
    )
    eligible_tables = plan.filter("status = 'backfilled'")
    tables.append(
        semi_join(
            _find_missing_rows(source, tables.read()), eligible_tables, ["table_name"]
        ),
        workspace.label,
    )
    return plan


def get_latest_applications(backup_lines: DataFrame) -> DataFrame:
    """Return the latest backup event for each application, formatted as a target table row."""
    event_fields = APPLICATION_FIELDS | {"created_at": SENT_AT}
    events = parse_json_lines(backup_lines, event_fields).filter("id IS NOT NULL")
    latest_events = first_per_key(
        events, ["id"], descending(["created_at", "object_key", "line_no"])
    )
    return with_columns(
        latest_events,
        schema_name=literal(TARGET_SCHEMA),
        table_name=literal(APPLICATIONS_TABLE),
        fields=json_object({name: name for name in RECOVERED_FIELDS.names}),
    ).selectExpr(*RECRUITING_ROWS.names, *RECOVERED_FIELDS.names)


def recover_applications(backup_lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Append and return the backed-up applications that are missing from the target."""
    tables = target_tables(workspace)
    target = filter_by_table(tables.read(), APPLICATIONS_TABLE)
    tables.append(
        anti_join(get_latest_applications(backup_lines), target, ["id"]),
        workspace.label,
    )
    return tables.scan(tables.loads(workspace.run), RECOVERED_FIELDS)


def applied_between(start: datetime, end: datetime) -> Sql:
    return f"(applied_at >= {literal(start)} AND applied_at <= {literal(end)})"
