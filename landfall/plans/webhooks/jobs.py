"""Batch entry points for raw webhook requests. Streaming jobs are in ``landfall.streaming``."""

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.webhooks import requests, screening
from landfall.settings import DEFAULTS, Settings
from landfall.sources.datasets import Inputs
from landfall.sources.workspace import Workspace


def device_dashboard_from_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the device dashboard table from raw requests, bypassing the alert table."""
    raw_requests = Inputs(spark, data_dir).spread_table("webhook_requests")
    alerts = requests.filter_by_source(raw_requests, requests.ALERT_SOURCE)
    workspace = Workspace(spark, "device_dashboard_from_requests", settings)
    return workspace.keep(
        "device_dashboard",
        screening.aggregate_daily_device_alerts(alerts, settings.accepted_secrets),
    )


def webhook_validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by source and missing field, for follow-up with the sender."""
    validated = requests.validate_requests(
        Inputs(spark, data_dir).spread_table("webhook_requests")
    )
    deduplicated = validated.selectExpr(
        "request_id", "source", "status", "missing_fields"
    ).distinct()
    return requests.failure_counts(deduplicated)
