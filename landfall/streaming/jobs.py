"""Entry points for the streaming jobs.

Each job processes all available input and returns its stored output. With ``Settings.continuous``
it keeps running instead. Rerunning with the same ``Settings.work_dir`` resumes from the checkpoint.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.times import parse_iso_time
from landfall.operators.evaluation import Step, unchanged
from landfall.plans.alerts import loads
from landfall.plans.alerts.reconcile import count_requests_by_stage
from landfall.plans.alerts.reports import HIGH_TEMP_THRESHOLD_F
from landfall.plans.alerts.table import (
    LINEAGE_SCHEMA,
    PUBLIC_PAYLOAD_COLUMNS,
    alert_table,
)
from landfall.plans.delivery.records import LAKE_SCHEMA
from landfall.plans.delivery.sinks import (
    RECORD_LINEAGE_SCHEMA,
    lake_table,
    transformed_records,
)
from landfall.plans.webhooks import requests, screening
from landfall.plans.webhooks.requests import ALERT_SOURCE, RECRUITING_SOURCE
from landfall.schemas import ALERT_METADATA
from landfall.settings import DEFAULTS, Settings
from landfall.sources.datasets import Inputs, read_table_stream
from landfall.sources.stages import STAGING_FOLDER, raw_archive
from landfall.sources.workspace import Workspace
from landfall.streaming import autoload, ingest, lake, upserts
from landfall.streaming.routing import route_requests
from landfall.streaming.runner import run_concurrently

REQUESTS = "webhook_requests"


def _read_stream(work: Workspace, data_dir: str, table_name: str) -> DataFrame:
    return Inputs(work.spark, data_dir).stream(table_name, work.settings)


def _read_request_stream(
    work: Workspace, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read the request stream, repartitioned for parsing and optionally filtered by source."""
    requests_df = Inputs(work.spark, data_dir).spread(
        _read_stream(work, data_dir, REQUESTS), REQUESTS
    )
    return requests.filter_by_source(requests_df, source) if source else requests_df


def alert_webhook_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main alert pipeline: archive each request, stage it, and append it to the table."""
    work = Workspace(spark, ingest.ALERT_JOB, settings)
    requests_df = requests.filter_by_source(
        _read_stream(work, data_dir, REQUESTS), ALERT_SOURCE
    )
    ingest.ingest_alerts(requests_df, work)
    # After a reload, this job's rows are identified by their staged file instead of request_id.
    is_from_ingest = f"request_id IS NOT NULL OR {ingest.IS_STAGED_BY_INGEST}"
    loaded_df = alert_table(work).read(extra=LINEAGE_SCHEMA).filter(is_from_ingest)
    received_at = f"{parse_iso_time('timestamp')} AS received_at"
    metadata_columns = ["lambda_request_id", received_at, "source", "environment"]
    return loaded_df.selectExpr(
        *metadata_columns, *PUBLIC_PAYLOAD_COLUMNS, "payload_json"
    )


def alert_path_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Verify the alert pipeline end to end: stage, load, reload, and reconcile counts by hour.

    The table is populated only from staged files. The job always stops after processing the
    available input.
    """
    work = Workspace(
        spark, "alert_path_end_to_end", replace(settings, continuous=False)
    )
    requests_df = requests.filter_by_source(
        _read_stream(work, data_dir, REQUESTS), ALERT_SOURCE
    )
    ingest.ingest_alerts(requests_df, work, into_table=False)

    staged_inputs = Inputs(spark, work.folder.path)
    table = alert_table(work)
    autoload.load_new_files(staged_inputs, work.step("alert_path_load"))
    loaded_df = table.read()
    lines_df = staged_inputs.lines(staged_inputs.objects(STAGING_FOLDER))
    loads.load(loads.prepare_staged_alerts(lines_df), work, replace=True)
    return count_requests_by_stage(
        requests=requests.filter_by_source(
            Inputs(spark, data_dir).table(REQUESTS), ALERT_SOURCE
        ),
        rejected=ingest.rejected_requests(work).read(),
        archived=raw_archive(work.folder, work.job).read(),
        staged_lines=lines_df,
        loaded=loaded_df,
        reloaded=table.read(),
    )


def generic_webhook_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    hook: Step = unchanged,
) -> DataFrame:
    """Ingest raw webhooks from all sources, so adding a source requires no code changes.

    ``hook`` is a custom transformation applied between parsing and loading.
    """
    work = Workspace(spark, "generic_webhook_ingest", settings)
    ingest.ingest_webhooks(_read_stream(work, data_dir, REQUESTS), work, hook)
    metadata_columns = ["lambda_request_id", "id", "timestamp", "source", "environment"]
    loaded_df = ingest.webhook_table(work).read(extra=ingest.WEBHOOK_NOTIFICATIONS)
    return loaded_df.selectExpr(*metadata_columns, "raw_key", "label", "payload_json")


def recruiting_webhook_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write recruiting events to a durable queue and return each request with its HTTP status."""
    work = Workspace(spark, "recruiting_webhook_queue", settings)
    ingest.queue_recruiting_events(
        _read_request_stream(work, data_dir, RECRUITING_SOURCE), work
    )
    queue_table = ingest.recruiting_queue(work)
    rejected_table = ingest.rejected_requests(work)
    queued_df = queue_table.read().selectExpr(
        "request_id", "200 status_code", "action", "message"
    )
    rejected_df = rejected_table.read().selectExpr("request_id", "500 status_code")
    return queued_df.unionByName(rejected_df, allowMissingColumns=True)


def recruiting_queue_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enqueue recruiting events and upsert each application's latest state from the queue."""
    work = Workspace(spark, "recruiting_queue_load", settings)

    def enqueue_events(continuous: bool) -> None:
        step = work.step("recruiting_webhook_queue", continuous=continuous)
        ingest.queue_recruiting_events(
            _read_request_stream(step, data_dir, RECRUITING_SOURCE), step
        )

    # Processing the backlog first also completes any queue write interrupted by a shutdown.
    enqueue_events(continuous=False)
    queued_df = read_table_stream(ingest.recruiting_queue(work), settings)
    table = upserts.keep_applications(queued_df, work.step(work.job, continuous=False))
    if settings.continuous:
        consume_queue = partial(upserts.keep_applications, queued_df, work)
        run_concurrently(work, partial(enqueue_events, continuous=True), consume_queue)
    return table.read()


def alert_dedup_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a deduplicated alert table and return the request retained for each alert."""
    work = Workspace(spark, "alert_dedup_stream", settings)
    ingest.store_deduplicated_alerts(
        _read_request_stream(work, data_dir, ALERT_SOURCE), work
    )
    return (
        ingest.unique_alerts(work)
        .read()
        .selectExpr(*ingest.ALERT_REQUEST_METADATA.names)
    )


def alert_secret_check_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Authenticate alerts by their shared secret, which is removed before anything is stored."""
    work = Workspace(spark, "alert_secret_check_stream", settings)
    requests_df = _read_request_stream(work, data_dir, ALERT_SOURCE)
    auth_results_df = screening.validate_secrets(requests_df, settings.accepted_secrets)
    accepted_table = work.table("authenticated_alerts", auth_results_df.schema)
    rejected_table = work.table(
        "refused_alerts", auth_results_df.drop("payload_json").schema
    )
    routes = {
        accepted_table: "verdict = 'accepted'",
        rejected_table: "verdict != 'accepted'",
    }
    route_requests(auth_results_df, work, routes)
    return (
        accepted_table.read()
        .unionByName(rejected_table.read(), allowMissingColumns=True)
        .drop("received_at")
    )


def alert_threshold_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    above_fahrenheit: float = HIGH_TEMP_THRESHOLD_F,
) -> DataFrame:
    """Write a notification as soon as an alert is critical or exceeds the temperature threshold."""
    work = Workspace(spark, "alert_threshold_stream", settings)
    notifications_df = screening.notifications(
        _read_request_stream(work, data_dir, ALERT_SOURCE), above_fahrenheit
    )
    table = work.table("notifications", notifications_df.schema)
    route_requests(
        notifications_df,
        work,
        {table: "true"},
        key=["request_id", "reason"],
        every_seconds=2,
    )
    return table.read().drop("received_at")


def unknown_schema_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record alert requests with an unknown schema to detect upstream schema drift early."""
    work = Workspace(spark, "unknown_schema_stream", settings)
    table = ingest.shape_reports(work)
    reports_df = screening.filter_unknown_schema(
        _read_request_stream(work, data_dir, ALERT_SOURCE)
    )
    route_requests(reports_df, work, {table: "true"})
    return table.read()


def webhook_validation_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate requests against their source's required fields and quarantine the invalid ones.

    Each batch appends its failure counts per source and field to ``validation_failures``.
    """
    work = Workspace(spark, "webhook_validation_stream", settings)
    validated_df = requests.validate_requests(_read_request_stream(work, data_dir))
    valid_table = work.table("valid_requests", validated_df.schema)
    quarantine_table = work.table("quarantined_requests", validated_df.schema)
    failures_table = work.table(
        "validation_failures", requests.failure_counts(validated_df).schema
    )
    routes = {valid_table: "status = 'valid'", quarantine_table: "status != 'valid'"}
    summaries = {failures_table: requests.failure_counts}
    route_requests(validated_df, work, routes, summaries=summaries)
    stored_df = valid_table.read().unionByName(quarantine_table.read())
    return stored_df.selectExpr("request_id", "source", "status", "missing_fields")


def alert_staging_autoload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally load the staging folder into the alert table and return the loaded rows."""
    work = Workspace(spark, autoload.JOB, settings)
    autoload.load_new_files(Inputs(spark, data_dir), work)
    return loads.get_loaded_rows(STAGING_FOLDER, work).selectExpr(
        "object_key",
        "line_no",
        "id",
        *ALERT_METADATA.names,
        *PUBLIC_PAYLOAD_COLUMNS,
        "payload_json",
    )


def staging_load_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    count: int = 10,
) -> DataFrame:
    """Return the run history of the staging load, running the load first if it has never run."""
    work = Workspace(spark, autoload.JOB, settings)
    if not work.has_reported("runs"):
        autoload.load_new_files(Inputs(spark, data_dir), work)
    return autoload.get_run_history(work, count)


def delivery_transform_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert incoming delivery records to JSON lines, routing failures to a dead-letter table."""
    work = Workspace(spark, "delivery_transform_stream", settings)
    lake.transform_records(_read_stream(work, data_dir, "delivery_records"), work)
    return transformed_records(work).read().drop("arrived_at")


def delivery_lake_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write delivery records to the lake table, batched by ``max_batch_bytes`` or by the minute."""
    work = Workspace(spark, "delivery_lake_stream", settings)
    lake.deliver_to_lake(_read_stream(work, data_dir, "delivery_records"), work)
    return work.own_rows(lake_table(work), RECORD_LINEAGE_SCHEMA).selectExpr(
        "record_id", *LAKE_SCHEMA.names
    )


def lake_schema_evolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evolve a lake table's schema with a column per new alert field and return column usage."""
    work = Workspace(spark, "lake_schema_evolution", settings)
    lake.append_with_schema_evolution(
        _read_stream(work, data_dir, "delivery_records"), work
    )
    return lake.compute_column_usage(lake.evolving_table(work).read())


def attendance_upsert_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the latest state of each attendance record from the landing table."""
    work = Workspace(spark, "attendance_upsert_stream", settings)
    landing_df = _read_stream(work, data_dir, "attendance_landing")
    return upserts.upsert_latest_attendance(landing_df, work).read()


def metric_windows_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all metrics into five-minute windows, updating them when late samples arrive."""
    work = Workspace(spark, "metric_windows_stream", settings)
    return upserts.upsert_metric_datapoints(
        _read_stream(work, data_dir, "service_metrics"), work
    ).read()


def delivery_lag_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track data freshness as the alert ingestion lag per five-minute window."""
    job_settings = replace(settings, state_partitions=upserts.INTERVAL_STATE_PARTITIONS)
    work = Workspace(spark, "delivery_lag_stream", job_settings)
    return upserts.upsert_load_lag(
        _read_stream(work, data_dir, "network_alerts"), work
    ).read()
