"""Entry points for the monitoring jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.monitoring import logs, metrics
from landfall.settings import DEFAULTS, Settings
from landfall.sources.datasets import Inputs
from landfall.sources.workspace import Workspace


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("service_metrics")


def _read_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("service_logs")


def service_metric_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, hours: int = 1
) -> DataFrame:
    """Sum recent health metrics for functions and delivery streams; missing metrics total 0."""
    start = settings.now - timedelta(hours=hours)
    return metrics.compute_health_totals(
        _read_metric_samples(spark, data_dir), start, settings.now
    )


def delivery_metric_latest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, hours: int = 2
) -> DataFrame:
    """Return each delivery stream's latest lake metrics, to check that it is still delivering."""
    start = settings.now - timedelta(hours=hours)
    return metrics.get_latest_datapoints(
        _read_metric_samples(spark, data_dir), start, settings.now
    )


def maintenance_window_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, days: int = 7
) -> DataFrame:
    """Profile each warehouse's load by hour of day, and warn if it has no low-activity hour."""
    workspace = Workspace(spark, "maintenance_window_report", settings)
    start = settings.now - timedelta(days=days)
    hourly_load = metrics.rank_hours_by_load(
        _read_metric_samples(spark, data_dir), start, settings.now
    )
    hourly_load = workspace.keep("warehouse_load_by_hour", hourly_load)
    busy_warehouses = (
        metrics.recommend_maintenance_windows(hourly_load)
        .filter("NOT has_low_hour")
        .select("resource")
    )
    workspace.warn_of_rows("no_low_activity_hour", busy_warehouses)
    return hourly_load


def maintenance_window_advice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, days: int = 7
) -> DataFrame:
    """Recommend maintenance hours per warehouse, with a fallback and the peak hour to avoid."""
    start = settings.now - timedelta(days=days)
    hourly_load = metrics.rank_hours_by_load(
        _read_metric_samples(spark, data_dir), start, settings.now
    )
    return metrics.recommend_maintenance_windows(hourly_load)


def log_error_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known error markers per log group to diagnose webhook function failures."""
    return logs.count_function_errors(_read_log_events(spark, data_dir))


def delivery_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged errors by likely cause, with first-seen and last-seen timestamps."""
    return logs.classify_delivery_errors(_read_log_events(spark, data_dir))


def log_error_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    text: str = logs.ERROR_MARKER,
    hours: int = 24,
    count: int = 10,
) -> DataFrame:
    """Return the latest matches for ``text`` per log group (default: errors in the past day)."""
    start = settings.now - timedelta(hours=hours)
    return logs.search(_read_log_events(spark, data_dir), text, start, count)


def log_stream_tail(
    spark: SparkSession, data_dir: str, *, streams: int = 5, events: int = 5
) -> DataFrame:
    """Return the latest events from each log group's most recently active streams, for triage."""
    return logs.tail(_read_log_events(spark, data_dir), streams, events)
