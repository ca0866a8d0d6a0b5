"""Trend analysis over the full alert history."""

from pyspark.sql import DataFrame

from landfall.functions.sql import aliased_columns
from landfall.functions.times import interval_start, seconds_between
from landfall.operators.ranking import first_per_key
from landfall.operators.sequences import median_and_maximum, with_previous
from landfall.plans.alerts.reports import IS_TEMPERATURE

# Seconds from event time to ingestion time; negative if the sender's clock is ahead.
LOAD_LAG = seconds_between("occurred_at", "ingestion_timestamp")
LAG_PERCENTILES = (50, 95, 99)
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def estimate_lag_percentiles(alerts: DataFrame) -> DataFrame:
    """Estimate ingestion lag percentiles per source and alert type using mergeable sketches."""
    quantiles = ", ".join(str(percentile / 100) for percentile in LAG_PERCENTILES)
    percentiles_expr = f"percentile_approx(double({LOAD_LAG}), array({quantiles}), {PERCENTILE_ACCURACY})"
    return (
        alerts.filter("occurred_at IS NOT NULL")
        .groupBy("source", "alert_type")
        .agg(*aliased_columns(records="count(*)", lags=percentiles_expr))
        .selectExpr(
            "* EXCEPT (lags)",
            *(
                f"lags[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(LAG_PERCENTILES)
            ),
        )
    )


def aggregate_lag_by_interval(alerts: DataFrame, interval: str) -> DataFrame:
    """Compute average and maximum ingestion lag per tumbling window. Supports streaming input."""
    lags = alerts.select(
        *aliased_columns(
            window_start=interval_start("ingestion_timestamp", interval), lag=LOAD_LAG
        )
    )
    return lags.groupBy("window_start").agg(
        *aliased_columns(
            records="count(*)",
            timed_records="count(lag)",
            avg_lag_seconds="try_divide(double(sum(lag)), count(lag))",
            max_lag_seconds="double(max(lag))",
        )
    )


def aggregate_daily_temperatures(alerts: DataFrame) -> DataFrame:
    """Aggregate temperatures by network and day, with a trailing seven-day average.

    Readings are deduplicated by ``alert_id``, keeping the row with the lowest ``id``.
    """
    readings = alerts.filter(
        f"{IS_TEMPERATURE} AND trigger_sensor_value IS NOT NULL AND occurred_at IS NOT NULL"
    ).selectExpr(
        "alert_id",
        "IF(alert_id != '', NULL, id) AS own_id",
        "id",
        "network_id",
        "device_serial",
        "date(occurred_at) AS reading_date",
        "trigger_sensor_value AS celsius",
    )
    daily_stats = (
        first_per_key(readings, ["alert_id", "own_id"], ["id"])
        .groupBy("network_id", "reading_date")
        .agg(
            *aliased_columns(
                readings="count(*)",
                devices="count(DISTINCT device_serial)",
                avg_celsius="avg(celsius)",
                min_celsius="min(celsius)",
                max_celsius="max(celsius)",
                total="sum(celsius)",
            )
        )
    )
    rolling_window = "OVER (PARTITION BY network_id ORDER BY unix_date(reading_date) RANGE 6 PRECEDING)"
    return daily_stats.selectExpr(
        "* EXCEPT (total)",
        f"sum(total) {rolling_window} / sum(readings) {rolling_window} AS week_avg_celsius",
    )


def compute_alert_frequency(alerts: DataFrame) -> DataFrame:
    """Compute alert counts and the time between alerts for each device and alert type.

    A noisy device can heavily skew the data, so the gaps and their median are computed without
    moving all of a device's alerts into a single partition.
    """
    group_keys = ["device_serial", "alert_type"]
    dedup_keys = [*group_keys, "occurred_at"]
    valid_alerts = alerts.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in dedup_keys)
    )
    deduplicated = valid_alerts.selectExpr(*dedup_keys).distinct()
    activity = (
        deduplicated.groupBy(
            *group_keys,
            *aliased_columns(day="date(occurred_at)", hour="hour(occurred_at)"),
        )
        .agg(*aliased_columns(alerts="count(*)"))
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                alerts="sum(alerts)",
                active_days="count(DISTINCT day)",
                busiest_hour_alerts="max(alerts)",
            )
        )
    )
    gap_expr = (
        f"double({seconds_between('previous.occurred_at', 'occurred_at')}) AS gap"
    )
    gaps = with_previous(deduplicated, group_keys, "occurred_at").selectExpr(
        *group_keys, gap_expr
    )
    gap_stats = median_and_maximum(gaps, group_keys, "gap")
    return activity.join(gap_stats, group_keys, "left").withColumnsRenamed(
        {"median": "median_gap_seconds", "maximum": "max_gap_seconds"}
    )
