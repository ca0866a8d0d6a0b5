"""Incrementally load staged files into the alert table."""

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame

from landfall.functions.sql import literal
from landfall.operators.evaluation import cached, collect_aggregates
from landfall.operators.joins import anti_join
from landfall.plans.alerts import loads
from landfall.plans.alerts.staging import SYNC_INTERVAL_SECONDS
from landfall.plans.alerts.table import alert_table
from landfall.sources.datasets import Inputs
from landfall.sources.objects import LINE_METADATA, filter_by_folder
from landfall.sources.stages import STAGING_FOLDER
from landfall.sources.tables import Load
from landfall.sources.workspace import Workspace
from landfall.streaming.ingest import IS_STAGED_BY_INGEST
from landfall.streaming.runner import get_recent_runs, run_stream, stream_prefix

JOB = "alert_staging_autoload"


def load_new_files(inputs: Inputs, work: Workspace) -> None:
    """Load each staged file exactly once.

    The checkpoint tracks processed files. Each row also records its source file, so a file is not
    loaded again after a reload has ingested it or the checkpoint is lost. The table is checked
    for duplicates only if a batch has files no newer than those loaded outside this checkpoint.
    """
    table = alert_table(work)

    def scan_loaded_lines(other_loads: tuple[Load, ...]) -> DataFrame:
        return filter_by_folder(table.scan(other_loads, LINE_METADATA), STAGING_FOLDER)

    @cache
    def get_max_modified_time(other_loads: tuple[Load, ...]) -> datetime | None:
        return (
            collect_aggregates(
                scan_loaded_lines(other_loads), time="max(last_modified)"
            )["time"]
            if other_loads
            else None
        )

    def write_batch(batch_df: DataFrame, label: str) -> dict[str, int]:
        prefix = stream_prefix(label)
        other_loads = tuple(
            load for load in table.live_loads() if not load.label.startswith(prefix)
        )
        max_modified = get_max_modified_time(other_loads)
        if (
            not max_modified
            or batch_df.filter(f"last_modified <= {literal(max_modified)}").isEmpty()
        ):
            return loads.store(batch_df, work, label)
        with cached(
            anti_join(batch_df, scan_loaded_lines(other_loads), ["object_key"])
        ) as new_df:
            return loads.store(new_df, work, label)

    files_df = inputs.staging_stream(work.settings)
    if inputs.folder.uri == work.folder.uri:
        files_df = files_df.filter(f"NOT {IS_STAGED_BY_INGEST}")
    prepared_df = loads.prepare_staged_alerts(inputs.lines(files_df))
    run_stream(
        prepared_df,
        work,
        write_batch,
        SYNC_INTERVAL_SECONDS,
        [table, loads.error_table(work)],
    )


def get_run_history(work: Workspace, limit: int) -> DataFrame:
    """Return the most recent load runs. ``job_state`` is ``failing`` if the latest run failed."""
    trigger_seconds = work.settings.trigger_seconds or SYNC_INTERVAL_SECONDS
    return get_recent_runs(work, limit).selectExpr(
        f"'{JOB}' AS job_name",
        "IF(first(status) OVER (ORDER BY place) = 'failed', 'failing', 'healthy') AS job_state",
        f"max(started_at) OVER (ORDER BY place) + INTERVAL {trigger_seconds:d} SECONDS AS next_due_at",
        "place",
        "label AS batch",
        "attempt",
        "status",
        "started_at",
        "ended_at",
        "duration_seconds",
        "counts.files AS files_loaded",
        "counts.rows AS rows_loaded",
        "counts.errors AS load_errors",
        "error AS error_message",
    )
