"""Aggregations over service metric samples."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from landfall.functions.numbers import round_float_noise
from landfall.functions.sql import Sql, literal, literals, aliased_columns
from landfall.functions.times import interval_start

SERIES_KEY = ["service", "resource", "metric"]
DATAPOINT_INTERVAL = "5 minutes"

# The metrics monitored by each report, keyed by the service that emits them.
HEALTH_METRICS = {
    "function": ("Invocations", "Errors", "Throttles", "Duration"),
    "delivery": (
        "IncomingRecords",
        "DeliveryToS3.Records",
        "DeliveryToS3Tables.Records",
        "DeliveryToIceberg.Records",
    ),
}
LAKE_METRICS = {
    "delivery": (
        "DeliveryToIceberg.Records",
        "DeliveryToIceberg.Success",
        "DeliveryToIceberg.DataFreshness",
        "IncomingRecords",
        "ProcessingErrors",
    )
}
LOAD_METRICS = {
    "warehouse": ("DatabaseConnections", "CPUUtilization", "NetworkReceiveThroughput")
}

# Warehouse activity counts as low when it is below both thresholds.
LOW_CONNECTIONS_THRESHOLD = 5
LOW_CPU_THRESHOLD_PCT = 20

MetricsByService = Mapping[str, Sequence[str]]


def _lookup_service_metrics(monitored_metrics: MetricsByService) -> Sql:
    map_entries = (
        f"{literal(service)}, array({literals(names)})"
        for service, names in monitored_metrics.items()
    )
    return f"try_element_at(map({', '.join(map_entries)}), service)"


def filter_monitored_samples(
    samples: DataFrame,
    monitored_metrics: MetricsByService,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return non-null samples of the monitored metrics in the interval ``[start, end)``."""
    is_monitored = " OR ".join(
        f"service = {literal(service)} AND metric IN ({literals(names)})"
        for service, names in monitored_metrics.items()
    )
    in_period = f"ts >= {literal(start)} AND ts < {literal(end)}"
    return samples.filter(f"({is_monitored}) AND {in_period} AND value IS NOT NULL")


def list_monitored_series(
    samples: DataFrame, monitored_metrics: MetricsByService
) -> DataFrame:
    """Return one row per resource and monitored metric, including metrics it never reported."""
    resources = samples.filter(
        f"service IN ({literals(monitored_metrics)})"
    ).selectExpr("service", "resource")
    return resources.distinct().selectExpr(
        "*", f"explode({_lookup_service_metrics(monitored_metrics)}) metric"
    )


def aggregate_datapoints(samples: DataFrame) -> DataFrame:
    """Compute the sample count, sum and mean for each series in five-minute windows."""
    return (
        samples.filter("value IS NOT NULL")
        .groupBy(
            *SERIES_KEY,
            *aliased_columns(window_start=interval_start("ts", DATAPOINT_INTERVAL)),
        )
        .agg(
            *aliased_columns(
                samples="count(*)", total="sum(value)", average="avg(value)"
            )
        )
    )


def compute_health_totals(
    samples: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute the total of each health metric, defaulting to 0 when there are no samples.

    ``Duration`` datapoints are window means, so their total is a sum of means; ``mean_value``
    is the mean of the underlying samples.
    """
    totals = (
        aggregate_datapoints(
            filter_monitored_samples(samples, HEALTH_METRICS, start, end)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *aliased_columns(
                buckets="count(*)",
                total="sum(IF(metric = 'Duration', average, total))",
                mean_value="sum(total) / sum(samples)",
            )
        )
    )
    expected_series = list_monitored_series(samples, HEALTH_METRICS)
    return expected_series.join(totals, SERIES_KEY, "left").fillna(
        0, ["buckets", "total"]
    )


def get_latest_datapoints(
    samples: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each lake metric's latest datapoint: a sum for record counts, otherwise a mean."""
    latest_value = (
        "max_by(IF(contains(metric, 'Records'), total, average), window_start)"
    )
    latest_datapoints = (
        aggregate_datapoints(
            filter_monitored_samples(samples, LAKE_METRICS, start, end)
        )
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(bucket_start="max(window_start)", value=latest_value))
    )
    return (
        list_monitored_series(samples, LAKE_METRICS)
        .join(latest_datapoints, SERIES_KEY, "left")
        .drop("service")
    )


def rank_hours_by_load(
    samples: DataFrame,
    start: datetime,
    end: datetime,
    connections_threshold: float = LOW_CONNECTIONS_THRESHOLD,
    cpu_threshold_pct: float = LOW_CPU_THRESHOLD_PCT,
) -> DataFrame:
    """Compute each warehouse's mean load by hour of day, ranked by fewest connections.

    Samples are averaged per date and hour first, so densely sampled days are not overweighted.
    """
    connections, cpu, network = (
        f"avg(IF(metric = '{name}', level, NULL))" for name in LOAD_METRICS["warehouse"]
    )
    avg_columns = aliased_columns(
        avg_connections=connections,
        avg_cpu=cpu,
        avg_network_mb=f"{network} / {1024**2}",
    )
    hourly_load = (
        filter_monitored_samples(samples, LOAD_METRICS, start, end)
        .groupBy(
            "resource",
            "metric",
            *aliased_columns(day="date(ts)", hour_of_day="hour(ts)"),
        )
        .agg(*aliased_columns(level="avg(value)"))
        .groupBy("resource", "hour_of_day")
        .agg(*avg_columns)
    )
    rounded_connections = round_float_noise("avg_connections")
    is_low = f"{rounded_connections} < {connections_threshold:f} AND {round_float_noise('avg_cpu')} < {cpu_threshold_pct:f}"
    rank = f"row_number() OVER (PARTITION BY resource ORDER BY {rounded_connections} NULLS LAST, hour_of_day)"
    return hourly_load.selectExpr(
        "*", f"({is_low}) IS TRUE AS is_low", f"{rank} AS quiet_rank"
    )


def recommend_maintenance_windows(hourly_load: DataFrame) -> DataFrame:
    """Summarize :func:`rank_hours_by_load` per warehouse: low-load, quietest and busiest hours."""
    rank = "IF(avg_connections IS NULL, NULL, quiet_rank)"
    return hourly_load.groupBy("resource").agg(
        *aliased_columns(
            has_low_hour="bool_or(is_low)",
            low_hours="sort_array(collect_list(IF(is_low, hour_of_day, NULL)))",
            quietest_hour=f"min_by(hour_of_day, {rank})",
            busiest_hour=f"max_by(hour_of_day, {rank})",
            peak_connections="max(avg_connections)",
        )
    )
