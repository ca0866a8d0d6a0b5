"""Ingest webhook requests into tables, archiving raw bodies and quarantining rejected requests."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from landfall.functions.documents import json_object
from landfall.functions.sql import Sql, literal, aliased_columns
from landfall.operators.evaluation import (
    Step,
    run_concurrently,
    unchanged,
    with_columns,
)
from landfall.plans.alerts.payloads import normalize_text_columns, payload_fields
from landfall.plans.alerts.staging import STAGING_SCHEMA, serialize_staged_line
from landfall.plans.alerts.table import alert_table
from landfall.plans.webhooks import requests, screening
from landfall.plans.webhooks.requests import PAYLOAD_JSON, REQUEST_METADATA
from landfall.schemas import (
    ALERT_PAYLOAD,
    NETWORK_ALERTS,
    TEXT,
    TEXTS,
    WEBHOOK_REQUESTS,
    build_schema,
    select_fields,
)
from landfall.sources.identity import with_generated_ids
from landfall.sources.stages import STAGED_ALERTS, hourly_staging_table, raw_archive
from landfall.sources.tables import LINES, StoredTable
from landfall.sources.workspace import Workspace
from landfall.streaming.arrivals import deduplicate_stream
from landfall.streaming.routing import append_all, route_requests
from landfall.streaming.runner import run_stream

ALERT_JOB = "alert_webhook_ingest"
# Matches files staged by the ingest job, which loads their rows itself.
IS_STAGED_BY_INGEST = f"contains(object_key, '.append.{ALERT_JOB}-')"

METADATA_COLUMNS = ("timestamp", "source", "lambda_request_id", "environment")
WEBHOOKS = select_fields(
    NETWORK_ALERTS, "id", "ingestion_timestamp", *METADATA_COLUMNS, "payload_json"
)
WEBHOOK_NOTIFICATIONS = build_schema(REQUEST_METADATA, raw_key=TEXT, label=TEXT)
UNKNOWN_SCHEMA_REPORTS = build_schema(
    REQUEST_METADATA, kind=TEXT, missing_keys=TEXTS, body=TEXT
)
ALERT_REQUEST_METADATA = build_schema(build_schema(dedup_key=TEXT), REQUEST_METADATA)

# A payload can have an unknown schema only if one of these columns is null.
_MAY_HAVE_UNKNOWN_SCHEMA = (
    "isnull(concat(organization_id, network_id, device_serial, alert_type))"
)


def rejected_requests(work: Workspace) -> StoredTable:
    return work.table(f"rejected_requests/{work.job}", WEBHOOK_REQUESTS)


def shape_reports(work: Workspace) -> StoredTable:
    return work.table(f"shape_reports/{work.job}", UNKNOWN_SCHEMA_REPORTS)


def recruiting_queue(work: Workspace) -> StoredTable:
    return work.table(
        "recruiting_queue", build_schema(REQUEST_METADATA, action=TEXT, message=TEXT)
    )


def webhook_table(work: Workspace) -> StoredTable:
    return work.table("webhooks", WEBHOOKS)


def forwarded_envelopes(work: Workspace) -> StoredTable:
    return work.table("forwarded_envelopes", LINES, file_format="text")


def unique_alerts(work: Workspace) -> StoredTable:
    return work.table(
        "unique_alerts",
        build_schema(ALERT_REQUEST_METADATA, ALERT_PAYLOAD, payload_json=TEXT),
    )


def _get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("NOT is_accepted").selectExpr(*WEBHOOK_REQUESTS.names)


def _try_to_archive(accepted_df: DataFrame, work: Workspace, label: str) -> Sql:
    """Archive request bodies and return a SQL expression for each location (null on failure)."""
    try:
        load = raw_archive(work.folder, work.job).append(
            requests.to_raw_objects(accepted_df), label
        )
    except Exception as error:
        work.report("archive_failed", logging.ERROR, label=label, error=str(error))
        return "string(NULL)"
    return f"concat({literal(load.path)}, '#', {requests.raw_key()})"


def ingest_alerts(
    stream_df: DataFrame, work: Workspace, into_table: bool = True
) -> None:
    """Archive, stage and load alert requests. ``into_table=False`` defers to the staging load.

    Archive failures are non-fatal because the table also stores each payload. Staging failures
    fail the batch because the staged files are needed to rebuild the table.
    """
    table = alert_table(work)
    rejected_table = rejected_requests(work)
    staging_table = hourly_staging_table(work.folder)
    unknown_schema_table = shape_reports(work)
    if staging_table.loads() != staging_table.loads(f"{work.job}-"):
        raise ValueError(
            f"another job stages alerts in {work.folder.path}; both would double them"
        )
    # Create the folder up front, since the staging load may start before the first request arrives.
    work.folder.make_folder(STAGED_ALERTS)

    def write_accepted(accepted_df: DataFrame, label: str) -> None:
        alerts_df = with_columns(
            accepted_df,
            **requests.envelope_metadata(work.settings.environment),
            s3_raw_location=_try_to_archive(accepted_df, work, label),
            payload_json=PAYLOAD_JSON,
        )
        hour_expr = "lpad(hour(received_at), 2, '0')"
        lines_df = alerts_df.select(
            *aliased_columns(
                value=serialize_staged_line(), date="date(received_at)", hour=hour_expr
            )
        )
        staging_table.append(lines_df, label)
        if into_table:
            output_df = alerts_df.selectExpr(
                *STAGING_SCHEMA.names, "payload_json", "request_id"
            )
            table.append(
                with_generated_ids(normalize_text_columns(output_df), table), label
            )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        accepted_df = batch_df.filter("is_accepted")
        incomplete_df = accepted_df.filter(_MAY_HAVE_UNKNOWN_SCHEMA).selectExpr(
            *WEBHOOK_REQUESTS.names
        )
        side_outputs = {
            rejected_table: _get_rejected_requests(batch_df),
            unknown_schema_table: screening.filter_unknown_schema(incomplete_df),
        }
        run_concurrently(
            work.spark,
            partial(write_accepted, accepted_df, label),
            partial(append_all, side_outputs, label),
        )

    parsed_df = requests.parse_bodies(
        deduplicate_stream(stream_df, ["request_id"]), payload_fields()
    )
    flattened_df = parsed_df.selectExpr("* EXCEPT (payload)", "payload.*")
    run_stream(
        flattened_df,
        work,
        write_batch,
        merged=[table, rejected_table, unknown_schema_table],
    )


def ingest_webhooks(
    stream_df: DataFrame, work: Workspace, hook: Step = unchanged
) -> None:
    """Archive, load and forward requests from any source, regardless of payload schema.

    ``hook`` receives each batch's accepted requests, with ``payload_json`` and the metadata. It may
    filter rows or change values, and its output is loaded and forwarded.
    """
    table = webhook_table(work)
    rejected_table = rejected_requests(work)
    archive_table = raw_archive(work.folder, work.job)
    forwarded_table = forwarded_envelopes(work)
    envelope_expr = json_object(
        {name: name for name in METADATA_COLUMNS}, payload="payload_json"
    )
    derived_columns = aliased_columns(
        **requests.envelope_metadata(work.settings.environment),
        payload_json=PAYLOAD_JSON,
        raw_key=requests.raw_key(),
        label=requests.EVENT_LABEL,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        accepted_df = batch_df.filter("is_accepted")
        processed_df = accepted_df.select(
            *derived_columns, *REQUEST_METADATA.names
        ).transform(hook)
        outputs = {
            archive_table: requests.to_raw_objects(accepted_df),
            table: with_generated_ids(processed_df, table),
            forwarded_table: processed_df.selectExpr(f"{envelope_expr} AS value"),
            rejected_table: _get_rejected_requests(batch_df),
        }
        append_all(outputs, label)

    parsed_df = requests.parse_bodies(
        deduplicate_stream(stream_df, ["request_id"]), requests.LABEL_FIELDS
    )
    run_stream(
        parsed_df, work, write_batch, merged=[archive_table, table, rejected_table]
    )


def queue_recruiting_events(stream_df: DataFrame, work: Workspace) -> None:
    """Enqueue each request in a message envelope and quarantine those that cannot be parsed."""
    messages_df = requests.parse_bodies(stream_df, requests.LABEL_FIELDS).selectExpr(
        *REQUEST_METADATA.names,
        "source",
        "is_accepted",
        "payload.action",
        f"IF(is_accepted, {requests.build_envelope(work.settings.environment)}, NULL) AS message",
        "IF(is_accepted, NULL, body) AS body",
    )
    routes = {
        recruiting_queue(work): "is_accepted",
        rejected_requests(work): "NOT is_accepted",
    }
    route_requests(messages_df, work, routes)


def store_deduplicated_alerts(stream_df: DataFrame, work: Workspace) -> None:
    """Deduplicate, flatten and store alerts, dropping retries even if they arrive days later."""
    table = unique_alerts(work)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        alerts_df = screening.parse_alert_payloads(batch_df, payload_fields())
        flattened_df = alerts_df.selectExpr(
            *ALERT_REQUEST_METADATA.names, "payload.*", "body AS payload_json"
        )
        table.append(flattened_df, label)

    deduplicated_df = deduplicate_stream(
        screening.with_dedup_key(stream_df), ["dedup_key"]
    )
    run_stream(deduplicated_df, work, write_batch, merged=[table])
