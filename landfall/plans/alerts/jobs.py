"""Job entry points for the alert table."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.encoding import gunzip
from landfall.operators.evaluation import cached, with_row_count
from landfall.plans.alerts import loads, reports, staging, trends, warehouse
from landfall.plans.alerts.reports import RECENT_DAYS
from landfall.plans.alerts.table import (
    PUBLIC_PAYLOAD_COLUMNS,
    adopt_alerts,
    alert_table,
    overwrite_alerts,
)
from landfall.plans.archive.payloads import ARCHIVE_FOLDER, BACKUP_FOLDER
from landfall.schemas import LOAD_COLUMN
from landfall.settings import DEFAULTS, Settings
from landfall.sources.datasets import Inputs
from landfall.sources.objects import (
    filter_by_folder,
    filter_modified_since,
    filter_non_empty,
)
from landfall.sources.stages import STAGING_FOLDER
from landfall.sources.tables import is_loaded_by_run
from landfall.sources.workspace import Workspace


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("network_alerts")


def alert_warehouse_setup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    rolling: bool = False,
) -> DataFrame:
    """Register the alert table and its views in the catalog and return a summary of each.

    With ``rolling``, the recent alerts view is relative to query time instead of ``settings.now``.
    """
    work = Workspace(spark, "alert_warehouse_setup", settings)
    adopt_alerts(Inputs(spark, data_dir), work, in_order=True)
    return warehouse.describe_catalog_objects(
        spark,
        warehouse.register_table_and_views(work, None if rolling else settings.now),
    )


def alert_live_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the alert table in stages and return table and view metrics after each stage.

    The stages are: overwrite with the input table, append the archive, append the staged files,
    overwrite with the staged files, and append the archive again. The views are created once,
    before the first stage.
    """
    work = Workspace(spark, "alert_live_views", settings)
    inputs = Inputs(spark, data_dir)
    schema = warehouse.register_table_and_views(work, settings.now)
    snapshots = []

    def snapshot_metrics() -> None:
        metrics = warehouse.get_summary_metrics(spark, schema).selectExpr(
            f"{len(snapshots) + 1} AS stage", "*"
        )
        snapshots.append(
            work.keep(f"alert_stage_figures/{len(snapshots) + 1}", metrics)
        )

    overwrite_alerts(inputs, work)
    snapshot_metrics()
    archive_lines = inputs.lines(inputs.objects(ARCHIVE_FOLDER))
    with (
        cached(
            loads.prepare_historical_alerts(archive_lines, settings.environment)
        ) as historical,
        cached(
            loads.prepare_staged_alerts(
                inputs.lines(loads.all_staged_files(inputs, work))
            )
        ) as staged,
    ):
        for validated, replace in (
            (historical, False),
            (staged, False),
            (staged, True),
            (historical, False),
        ):
            work.report(
                "load",
                **loads.store(
                    validated, work, f"{work.label}-{len(snapshots)}", replace
                ),
            )
            snapshot_metrics()
    return reduce(DataFrame.union, snapshots)


def alert_history_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the alert table from the webhook archive so reports cover alerts that predate it.

    Each file is loaded only once. Returns the archived alerts with their source file and line.
    """
    work = Workspace(spark, "alert_history_load", settings)
    inputs = Inputs(spark, data_dir)
    new_files = loads.filter_unloaded_files(
        filter_non_empty(inputs.objects(ARCHIVE_FOLDER)), work
    )
    loads.load(
        loads.prepare_historical_alerts(inputs.lines(new_files), settings.environment),
        work,
    )
    return loads.get_loaded_rows(ARCHIVE_FOLDER, work).selectExpr(
        "object_key",
        "line_no",
        "source",
        "environment",
        *PUBLIC_PAYLOAD_COLUMNS,
        "payload_json",
    )


def alert_backup_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the delivery stream's gzip backups to the alert table, loading each file only once.

    A corrupt file yields no rows. Returns the main columns of the loaded alerts, with the table's
    new row count on each row.
    """
    work = Workspace(spark, "alert_backup_load", settings)
    inputs = Inputs(spark, data_dir)
    new_files = loads.filter_unloaded_files(inputs.objects(BACKUP_FOLDER), work)
    validated = staging.staged_alerts(
        inputs.lines(new_files.withColumn("content", gunzip("content")))
    )
    loads.load(validated, work, initial=inputs)
    loaded_alerts = loads.get_loaded_rows(BACKUP_FOLDER, work).selectExpr(
        "object_key",
        "line_no",
        "lambda_request_id",
        "network_name",
        "device_serial",
        "device_name",
        "alert_id",
        "alert_type",
        "occurred_at",
        "started_alerting",
        "trigger_type",
        "trigger_sensor_value",
    )
    return with_row_count(loaded_alerts, "total_rows", alert_table(work).read())


def alert_table_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fully reload the alert table from staging, e.g. after a bad load, and check completeness."""
    work = Workspace(spark, "alert_table_reload", settings)
    inputs = Inputs(spark, data_dir)
    validated = loads.prepare_staged_alerts(
        inputs.lines(loads.all_staged_files(inputs, work))
    )
    loads.load(validated, work, replace=True, initial=inputs)
    table = alert_table(work)
    completeness = reports.check_load_completeness(table.read())
    summary = with_row_count(completeness, "rows_removed", table.read(before=work.run))
    return summary.selectExpr("rows_removed", *completeness.columns)


def alert_field_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the fields of alerts stored with only a raw payload and return the full table."""
    work = Workspace(spark, "alert_field_backfill", settings)
    table = adopt_alerts(Inputs(spark, data_dir), work)
    work.report("repair", **loads.backfill_payload_fields(work))
    repaired_expr = f"{is_loaded_by_run(work.run)} AS repaired"
    return table.read(extra=LOAD_COLUMN).selectExpr(
        "id", repaired_expr, *PUBLIC_PAYLOAD_COLUMNS
    )


def staging_load_errors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    days: int = RECENT_DAYS,
    count: int = 20,
) -> DataFrame:
    """Record load errors for files staged in the last ``days`` days and return the latest ones."""
    work = Workspace(spark, "staging_load_errors", settings)
    inputs = Inputs(spark, data_dir)
    start = settings.midnight(days)
    lines = inputs.lines(filter_modified_since(inputs.objects(STAGING_FOLDER), start))
    loads.record_errors(staging.validate_staged_lines(lines), work, work.label)
    stored_errors = filter_by_folder(loads.error_table(work).read(), STAGING_FOLDER)
    return staging.get_latest_errors(filter_modified_since(stored_errors, start), count)


def staging_sync_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute what each five-minute sync loads from staging and the resulting table row count."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.lines(inputs.objects_with_empty(STAGING_FOLDER))
    return staging.summarize_sync_cycles(lines, inputs.table("network_alerts"))


def recent_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return alerts that occurred in the last ``days`` days, plus any future-dated alerts."""
    recent = reports.filter_occurred_since(
        _read_alerts(spark, data_dir), settings.now - timedelta(days=days)
    )
    return recent.selectExpr("id", *reports.RECENT_COLUMNS)


def temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings in Celsius and Fahrenheit, flagging those above 70 degrees F."""
    return reports.get_temperature_readings(_read_alerts(spark, data_dir))


def alert_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank alert types by count, with the first and last occurrence of each."""
    return reports.summarize_alert_types(_read_alerts(spark, data_dir))


def hourly_temperature_trends(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Aggregate temperatures by device and hour since midnight ``days`` days ago."""
    recent = reports.filter_occurred_since(
        _read_alerts(spark, data_dir), settings.midnight(days)
    )
    return reports.aggregate_hourly_temperatures(recent)


def device_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return each device's alert count and last alert time since midnight ``days`` days ago."""
    recent = reports.filter_occurred_since(
        _read_alerts(spark, data_dir), settings.midnight(days)
    )
    return reports.summarize_device_activity(recent)


def device_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time alert count per device name."""
    return reports.count_by_device(_read_alerts(spark, data_dir))


def alerts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alert counts by event date rather than load date."""
    return reports.count_by_day(_read_alerts(spark, data_dir))


def latest_alerts(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the most recent alerts as a quick freshness check."""
    return reports.get_latest_alerts(_read_alerts(spark, data_dir), count)


def alert_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each column to detect loads that dropped fields."""
    return reports.profile_column_completeness(_read_alerts(spark, data_dir))


def alerts_loaded_today(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the alerts received since midnight, with the earliest and latest receipt times."""
    return reports.summarize_received_since(
        _read_alerts(spark, data_dir), settings.midnight()
    )


def temperature_trends_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures and a seven-day rolling average per site, after deduplication."""
    return trends.aggregate_daily_temperatures(_read_alerts(spark, data_dir))


def alert_frequency_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and time between alerts per device and type to find noisy sources."""
    return trends.compute_alert_frequency(_read_alerts(spark, data_dir))


def alert_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of alert ingestion lag."""
    return trends.estimate_lag_percentiles(_read_alerts(spark, data_dir))
