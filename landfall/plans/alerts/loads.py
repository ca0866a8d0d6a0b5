"""Load files into the alert table and backfill incomplete rows."""

from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame

from landfall.functions.fields import extract_fields
from landfall.functions.sql import literal, aliased_columns
from landfall.functions.times import iso_text, utc_now
from landfall.operators.evaluation import (
    cached,
    evaluate_once,
    run_concurrently,
    collect_aggregates,
)
from landfall.plans.alerts.payloads import normalize_text_columns, payload_fields
from landfall.plans.alerts.staging import STAGING_SCHEMA, staged_alerts
from landfall.plans.alerts.table import LINEAGE_SCHEMA, adopt_alerts, alert_table
from landfall.plans.archive.payloads import extract_payload, with_payload_json
from landfall.schemas import ALERT_PAYLOAD
from landfall.sources.datasets import Inputs
from landfall.sources.identity import with_generated_ids
from landfall.sources.objects import (
    FILE_ERRORS,
    LINE_METADATA,
    IS_FIRST_LINE,
    filter_by_folder,
    line_errors,
)
from landfall.sources.stages import STAGING_FOLDER
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace

HISTORICAL_SOURCE = "alert_webhook_historical"

_COUNT_AGGREGATES = {
    "files": f"count_if({IS_FIRST_LINE})",
    "rows": "count_if(is_alert)",
    "errors": "coalesce(sum(size(errors)), 0)",
}


def error_table(work: Workspace) -> StoredTable:
    """Return the table of files, lines and values that failed to load into the alert table."""
    return work.table("alert_load_errors", FILE_ERRORS)


def record_errors(validated: DataFrame, work: Workspace, label: str) -> None:
    """Append the ``errors`` of validated lines, skipping files already in the error table."""
    errors = validated.selectExpr(*LINE_METADATA.names, "inline(errors)")
    error_table(work).append_missing(errors, label, ["object_key"])


def filter_unloaded_files(objects: DataFrame, work: Workspace) -> DataFrame:
    """Return the files from which no previous run has loaded rows into the alert table."""
    return alert_table(work).unseen(objects, ["object_key"])


def get_loaded_rows(folder: str, work: Workspace) -> DataFrame:
    """Return the rows loaded from an object store folder, with their source file and line."""
    return filter_by_folder(alert_table(work).read(extra=LINE_METADATA), folder)


def all_staged_files(inputs: Inputs, work: Workspace) -> DataFrame:
    """Return the input's staged files plus any that were ingested into this workspace."""
    work_inputs = Inputs(work.spark, work.folder.path)
    ingested = (
        []
        if work_inputs.folder.uri == inputs.folder.uri
        else work_inputs.ingested(STAGING_FOLDER)
    )
    if ingested and not inputs.has_objects(STAGING_FOLDER):
        return work_inputs.objects(STAGING_FOLDER)
    return reduce(DataFrame.unionByName, ingested, inputs.objects(STAGING_FOLDER))


def prepare_staged_alerts(lines: DataFrame) -> DataFrame:
    """Parse and validate staged lines for :func:`load`, normalizing text to fit the table."""
    return normalize_text_columns(staged_alerts(lines))


def store(
    validated: DataFrame, work: Workspace, label: str, replace: bool = False
) -> dict[str, int]:
    """Write alerts and errors from cached, validated lines and return file, row and error counts.

    With ``replace``, the alert table is overwritten atomically, so readers never see it empty
    mid-load.
    """
    table = alert_table(work)
    write = table.replace if replace else table.append
    alerts = validated.filter("is_alert").selectExpr(
        *STAGING_SCHEMA.names, "payload_json", *LINE_METADATA.names
    )
    alerts_with_ids, counts, _ = run_concurrently(
        work.spark,
        lambda: with_generated_ids(alerts, table),
        lambda: collect_aggregates(validated, **_COUNT_AGGREGATES),
        lambda: record_errors(validated, work, label),
    )
    # Write the alerts last, because their presence marks the source file as loaded.
    write(alerts_with_ids, label)
    return counts


def load(
    validated: DataFrame,
    work: Workspace,
    *,
    replace: bool = False,
    initial: Inputs | None = None,
) -> None:
    """Cache the validated lines, :func:`store` them as this run's load and report the counts.

    Caching avoids parsing the lines more than once. While the cache is being populated, alerts
    from the ``initial`` input are imported into the table.
    """
    with ExitStack() as stack:
        tasks = [partial(stack.enter_context, cached(validated))]
        if initial is not None:
            tasks.append(partial(adopt_alerts, initial, work))
        run_concurrently(work.spark, *tasks)
        work.report("load", **store(validated, work, work.label, replace))


def prepare_historical_alerts(lines: DataFrame, environment: str) -> DataFrame:
    """Parse and validate archived lines for :func:`load`.

    Metadata columns describe the current load rather than the archived envelope.
    """
    alert_expr = extract_payload("line", payload_fields())
    parsed = evaluate_once(with_payload_json(lines), alert=alert_expr)
    metadata_columns = aliased_columns(
        timestamp=iso_text(utc_now()),
        source=literal(HISTORICAL_SOURCE),
        lambda_request_id="string(NULL)",
        environment=literal(environment),
        s3_raw_location="string(NULL)",
        is_alert="alert IS NOT NULL",
        errors=line_errors("alert IS NOT NULL"),
    )
    return parsed.select(
        *LINE_METADATA.names, *metadata_columns, "alert.*", "payload_json"
    )


def get_backfill_candidates(alerts: DataFrame) -> DataFrame:
    """Return rows that have a raw payload but are missing a device name or alert type."""
    return alerts.filter(
        "(device_name IS NULL OR alert_type IS NULL) AND payload_json IS NOT NULL"
    )


def reparse_payloads(alerts: DataFrame) -> DataFrame:
    """Re-extract all payload columns from the raw payload, dropping rows that fail to parse."""
    parsed = evaluate_once(
        alerts, alert=extract_fields("payload_json", payload_fields())
    )
    columns = (
        f"alert.{name}" if name in ALERT_PAYLOAD.names else name
        for name in alerts.columns
    )
    return parsed.filter("alert IS NOT NULL").selectExpr(*columns)


def backfill_payload_fields(work: Workspace) -> dict[str, int]:
    """Backfill incomplete rows in the alert table, upserting only the affected rows."""
    table = alert_table(work)
    candidates = get_backfill_candidates(table.read(extra=LINEAGE_SCHEMA))

    def upsert_reparsed_rows() -> int:
        return table.scan(
            [table.upsert(reparse_payloads(candidates), work.label)]
        ).count()

    candidate_count, updated_count = run_concurrently(
        work.spark, candidates.count, upsert_reparsed_rows
    )
    return {
        "found": candidate_count,
        "updated": updated_count,
        "unreadable": candidate_count - updated_count,
    }
