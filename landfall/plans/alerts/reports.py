"""Standard reports on the alert table. Alerts loaded more than once are not deduplicated."""

from datetime import datetime

from pyspark.sql import DataFrame

from landfall.functions.numbers import fahrenheit
from landfall.functions.sql import literal, aliased_columns
from landfall.functions.times import interval_start, parse_iso_time
from landfall.operators.evaluation import evaluate_once
from landfall.operators.quality import fill_rates
from landfall.operators.ranking import top_rows

RECENT_DAYS = 7
HIGH_TEMP_THRESHOLD_F = 70
IS_TEMPERATURE = "trigger_type = 'temperature'"
RECENT_COLUMNS = (
    "device_name",
    "device_model",
    "network_name",
    "alert_type",
    "alert_level",
    "trigger_type",
    "trigger_sensor_value",
    "occurred_at",
    "ingestion_timestamp",
)
COMPLETENESS_CHECKS = {
    "with_device_name": "count(device_name)",
    "with_alert_type": "count(alert_type)",
    "with_sensor_value": "count(trigger_sensor_value)",
    "earliest": "min(occurred_at)",
    "latest": "max(occurred_at)",
}


def filter_occurred_since(alerts: DataFrame, start: datetime) -> DataFrame:
    return alerts.filter(f"occurred_at >= {literal(start)}")


def get_temperature_readings(alerts: DataFrame) -> DataFrame:
    """Return readings in Celsius and Fahrenheit, flagging those above the temperature threshold."""
    fahrenheit_expr = fahrenheit("trigger_sensor_value")
    return alerts.filter(IS_TEMPERATURE).selectExpr(
        "id",
        "device_name",
        "network_name",
        "trigger_sensor_value AS temperature_celsius",
        f"{fahrenheit_expr} AS temperature_fahrenheit",
        f"({fahrenheit_expr} > {HIGH_TEMP_THRESHOLD_F}) IS TRUE AS above_{HIGH_TEMP_THRESHOLD_F}",
        "occurred_at",
        "alert_config_name",
        "started_alerting",
    )


def aggregate_hourly_temperatures(alerts: DataFrame) -> DataFrame:
    """Compute the average, minimum and maximum temperature per device name and hour."""
    return (
        alerts.filter(IS_TEMPERATURE)
        .groupBy(
            "device_name",
            *aliased_columns(hour=interval_start("occurred_at", "1 hour")),
        )
        .agg(
            *aliased_columns(
                avg_temp_celsius="avg(trigger_sensor_value)",
                min_temp_celsius="min(trigger_sensor_value)",
                max_temp_celsius="max(trigger_sensor_value)",
            )
        )
    )


def summarize_alert_types(alerts: DataFrame) -> DataFrame:
    """Return the count, time range and rank of each alert type.

    The unpartitioned ranking window only processes the small aggregated result.
    """
    type_summary = alerts.groupBy("alert_type").agg(
        *aliased_columns(
            alert_count="count(*)",
            first_seen="min(occurred_at)",
            last_seen="max(occurred_at)",
        )
    )
    rank_expr = "row_number() OVER (ORDER BY alert_count DESC, alert_type NULLS LAST)"
    return type_summary.selectExpr("*", f"{rank_expr} AS count_rank")


def summarize_device_activity(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("device_name", "device_model", "network_name").agg(
        *aliased_columns(alert_count="count(*)", last_alert="max(occurred_at)")
    )


def count_by_device(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("device_name").agg(*aliased_columns(alert_count="count(*)"))


def count_by_day(alerts: DataFrame) -> DataFrame:
    grouped_by_day = alerts.groupBy(*aliased_columns(alert_date="date(occurred_at)"))
    return grouped_by_day.agg(*aliased_columns(record_count="count(*)"))


def get_latest_alerts(alerts: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` alerts, ranked from 1 with ties broken by descending id."""
    timestamped_alerts = alerts.filter("occurred_at IS NOT NULL")
    return top_rows(
        timestamped_alerts, ["occurred_at DESC", "id DESC"], count
    ).selectExpr(
        "id",
        "place",
        "occurred_at",
        "alert_type",
        "device_name",
        "device_model",
        "organization_name",
        "network_name",
    )


def profile_column_completeness(alerts: DataFrame) -> DataFrame:
    return fill_rates(alerts, earliest="min(occurred_at)", latest="max(occurred_at)")


def check_load_completeness(alerts: DataFrame) -> DataFrame:
    """Return one row of completeness metrics for the columns that reports depend on."""
    return alerts.select(
        *aliased_columns(total_records="count(*)", **COMPLETENESS_CHECKS)
    )


def summarize_received_since(alerts: DataFrame, start: datetime) -> DataFrame:
    """Return the count and time range of alerts received at or after ``start``."""
    # The receipt time is a string, so prefilter on it to let the scan skip older dates.
    # A one-day margin is enough because no time zone is a full day behind UTC.
    candidates = alerts.filter(
        f"timestamp >= string(date_sub({literal(start.date())}, 1))"
    )
    parsed = evaluate_once(candidates, received_at=parse_iso_time("timestamp"))
    return parsed.filter(f"received_at >= {literal(start)}").selectExpr(
        "count(*) AS total_records",
        "min(received_at) AS earliest_timestamp",
        "max(received_at) AS latest_timestamp",
    )
