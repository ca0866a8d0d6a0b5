"""Entry points for the delivery jobs."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.evaluation import cached, run_concurrently
from landfall.operators.quality import require_schema, require_non_null
from landfall.plans.alerts.payloads import TAG_COLUMNS
from landfall.plans.delivery import records, sinks, triggers
from landfall.plans.delivery.records import (
    COMPACT_SCHEMA,
    LAKE_SCHEMA,
    OK,
    filter_by_result,
)
from landfall.plans.delivery.sinks import RECORD_LINEAGE_SCHEMA
from landfall.schemas import DELIVERY_RECORDS, TEXT, build_schema
from landfall.settings import DEFAULTS, Settings
from landfall.sources.datasets import Inputs
from landfall.sources.workspace import Workspace


def _read_deduplicated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir).table("delivery_records").dropDuplicates(["record_id"])
    )


def _classify_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify records without deduplicating, for jobs that filter or project before they do so."""
    return records.to_json_lines(
        Inputs(spark, data_dir).spread_table("delivery_records")
    )


def delivery_transform_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert records to JSON Lines and route failures to the dead-letter table.

    Per-batch Ok and failed counts are saved to ``delivery_batch_results``. The job
    ``delivery_transform_stream`` applies the same transformation to a stream.
    """
    workspace = Workspace(spark, "delivery_transform_records", settings)
    table = sinks.transformed_records(workspace)
    with cached(
        records.to_json_lines(_read_deduplicated_records(spark, data_dir))
    ) as classified:
        run_concurrently(
            spark,
            lambda: sinks.deliver_records(classified, classified, table, workspace),
            lambda: workspace.keep(
                "delivery_batch_results", records.count_results_by_batch(classified)
            ),
        )
    return table.read().drop("arrived_at")


def delivery_batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Ok and failed records per transformer invocation to identify failing batches."""
    classified = _classify_with_duplicates(spark, data_dir)
    return records.count_results_by_batch(
        classified.selectExpr("record_id", "batch_id", "result").distinct()
    )


def delivery_decode_any(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write records of any encoding as JSON Lines to avoid losing data from nonstandard producers."""
    workspace = Workspace(spark, "delivery_decode_any", settings)
    decoded = records.decode_leniently(_read_deduplicated_records(spark, data_dir))
    table = workspace.table("decoded_records", decoded.schema)
    table.append_missing(decoded, workspace.label, ["record_id"])
    return table.read().selectExpr(
        "record_id", "result", "encoding", "wrapped", "decoded_text", "output_json"
    )


def delivery_explode_triggers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the sensor trigger lake table from every trigger in each alert, not just the first."""
    workspace = Workspace(spark, "delivery_explode_triggers", settings)
    with cached(
        triggers.parse_envelopes(_read_deduplicated_records(spark, data_dir))
    ) as parsed:
        trigger_rows = triggers.explode_triggers(parsed)
        table = workspace.table("sensor_triggers", trigger_rows.schema)
        sinks.deliver_records(parsed, trigger_rows, table, workspace)
    return table.read().drop(*TAG_COLUMNS, "processed_at")


def delivery_compact_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the compact lake table, validating that its seven string columns are non-null."""
    workspace = Workspace(spark, "delivery_compact_records", settings)
    table = workspace.table("compact_alerts", COMPACT_SCHEMA)
    columns = ["record_id", *COMPACT_SCHEMA.names]
    with cached(
        records.to_compact_rows(_read_deduplicated_records(spark, data_dir))
    ) as classified:
        valid_rows = filter_by_result(classified, OK).selectExpr(*columns)
        require_schema(valid_rows, COMPACT_SCHEMA)
        require_non_null(valid_rows, *COMPACT_SCHEMA.names)
        sinks.deliver_records(classified, valid_rows, table, workspace)
    return table.read(extra=RECORD_LINEAGE_SCHEMA).selectExpr(*columns)


def dead_letter_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reprocess dead-letter records and append the recovered rows to the lake table.

    Records that remain fully or partially unparseable are written to ``unresolved_records``.
    """
    workspace = Workspace(spark, "dead_letter_replay", settings)
    key_columns = ["record_id"]
    dead_letters = sinks.dead_letter_table(workspace)
    failed = sinks.failed_records(_classify_with_duplicates(spark, data_dir))
    dead_letters.append_missing(
        failed.dropDuplicates(key_columns), workspace.label, key_columns
    )

    replayed = workspace.keep(
        "replayed_records", records.diagnose_failures(dead_letters.read())
    )
    lines = replayed.selectExpr(
        *RECORD_LINEAGE_SCHEMA.names, "NULL AS data", "explode(recovered) AS text"
    )
    recovered_rows = records.to_lake_rows(lines).selectExpr(
        *LAKE_SCHEMA.names, *RECORD_LINEAGE_SCHEMA.names
    )
    unresolved_table = workspace.table(
        "unresolved_records", build_schema(DELIVERY_RECORDS, reason=TEXT)
    )
    unresolved_rows = replayed.filter("NOT resolved").selectExpr(
        *unresolved_table.schema.names
    )
    run_concurrently(
        spark,
        lambda: sinks.lake_table(workspace).append_missing(
            recovered_rows, workspace.label, key_columns
        ),
        lambda: unresolved_table.append_missing(
            unresolved_rows, workspace.label, key_columns
        ),
    )
    return replayed.selectExpr(
        "record_id", "reason", "recovered_lines", "bad_lines", "resolved"
    )
