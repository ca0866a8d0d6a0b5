"""Entry points for recruiting data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.leaves import json_leaves
from landfall.operators.evaluation import cached, run_concurrently, with_columns
from landfall.operators.reshape import cells, evolve_columns, pivot_map
from landfall.plans.recruiting import backfill, compare
from landfall.plans.recruiting.backfill import APPLICATIONS_TABLE
from landfall.plans.webhooks.requests import RECRUITING_SOURCE, filter_by_source
from landfall.schemas import LOAD_COLUMN
from landfall.settings import DEFAULTS, Settings
from landfall.sources.datasets import Inputs
from landfall.sources.tables import StoredTable, is_loaded_by_run
from landfall.sources.workspace import Workspace

BACKUP_FOLDER = "recruiting-data"
ROWS = "recruiting_rows"


def _read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table(ROWS)


def _create_target_table(rows: DataFrame, workspace: Workspace) -> StoredTable:
    return backfill.target_tables(workspace).create_from(rows.filter(compare.IS_TARGET))


def recruiting_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse's user tables to help locate recruiting data."""
    return compare.list_tables(Inputs(spark, data_dir).spread_table(ROWS))


def recruiting_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each webhook-fed table's schema with its raw copy before a backfill."""
    return compare.diff_schemas(Inputs(spark, data_dir).spread_table(ROWS))


def recruiting_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each webhook-fed table against its raw copy to measure drift. Read-only."""
    return compare.reconcile_tables(_read_rows(spark, data_dir))


def recruiting_outage_windows(
    spark: SparkSession, data_dir: str, *, min_lost_pct: float = 50.0
) -> DataFrame:
    """Find the windows in which webhooks lost most rows, to identify the backups to restore."""
    return compare.find_outage_windows(_read_rows(spark, data_dir), min_lost_pct)


def recruiting_backfill_applications(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill applications missed by webhooks from the raw copy and return the full target.

    With ``dry_run``, missing rows are reported but not inserted.
    """
    workspace = Workspace(spark, "recruiting_backfill_applications", settings)
    rows = _read_rows(spark, data_dir)
    target = _create_target_table(rows, workspace)
    backfill.backfill_table(rows, APPLICATIONS_TABLE, workspace, dry_run)
    return backfill.filter_by_table(
        target.read(extra=LOAD_COLUMN), APPLICATIONS_TABLE
    ).selectExpr(
        "id",
        "created_at",
        "applied_at",
        "fields",
        f"{is_loaded_by_run(workspace.run)} AS inserted",
    )


def recruiting_backfill_all_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill missing rows from every raw table and warn about tables that can't be backfilled.

    Per-table results are saved to ``recruiting_backfill_plan``.
    """
    workspace = Workspace(spark, "recruiting_backfill_all_tables", settings)
    rows = _read_rows(spark, data_dir)
    _create_target_table(rows, workspace)
    results = backfill.backfill_all(rows, workspace)
    failed = results.filter("status IN ('no_target', 'column_mismatch')")
    workspace.warn_of_rows(
        "table_failed", failed.selectExpr("table_name", "status AS error")
    )
    return results


def recruiting_gap_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    gap_start: datetime = datetime(2025, 12, 5, 17, 13),
    gap_end: datetime = datetime(2025, 12, 8, 23, 59),
) -> DataFrame:
    """Restore applications lost during an outage from the event backups for those days.

    Returns the restored applications and reports the target's application count for the gap.
    """
    workspace = Workspace(spark, "recruiting_gap_backfill", settings)
    inputs = Inputs(spark, data_dir)
    files = inputs.objects(BACKUP_FOLDER, days=(gap_start.date(), gap_end.date()))
    target, staged = run_concurrently(
        spark,
        lambda: _create_target_table(inputs.table(ROWS), workspace),
        lambda: workspace.keep("recruiting_staged_lines", inputs.lines(files)),
    )
    recovered = backfill.recover_applications(staged, workspace)
    in_gap = backfill.applied_between(gap_start, gap_end)
    in_gap_count = (
        backfill.filter_by_table(target.read(), APPLICATIONS_TABLE)
        .filter(in_gap)
        .count()
    )
    workspace.report("verification", applications_in_gap=in_gap_count)
    return recovered.selectExpr(
        "id", "status", "applied_at", "candidate_id", f"{in_gap} IS TRUE AS in_gap"
    )


def recruiting_flatten_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    snake_names: bool = True,
) -> DataFrame:
    """Flatten recruiting webhooks into a stored table with one column per observed field.

    Returns the table unpivoted to one row per cell. If ``snake_names`` is false, keys keep their
    original names. Bodies that can't be parsed as a JSON object are saved to ``unreadable_events``.
    """
    workspace = Workspace(spark, "recruiting_flatten_events", settings)
    requests = filter_by_source(
        Inputs(spark, data_dir).table("webhook_requests"), RECRUITING_SOURCE
    )
    leaves = json_leaves("body", snake_names).alias("leaves")
    table_name = "recruiting_events" if snake_names else "recruiting_events_as_sent"
    parsed = requests.dropDuplicates(["request_id"]).select(
        "request_id", "body", leaves
    )
    with cached(with_columns(parsed, body="IF(leaves IS NULL, body, NULL)")) as parsed:
        events = parsed.filter("leaves IS NOT NULL").drop("body")
        malformed = parsed.filter("leaves IS NULL").drop("leaves")
        flattened, malformed_count = run_concurrently(
            spark,
            lambda: workspace.keep(
                table_name,
                pivot_map(events, "leaves", evolve_columns(events, "leaves")),
            ),
            lambda: workspace.keep("unreadable_events", malformed).count(),
        )
    workspace.report("events", unreadable=malformed_count)
    return cells(flattened)
