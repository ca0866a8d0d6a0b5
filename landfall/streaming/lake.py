"""Stream delivery records into lake tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.documents import VARIANT_MAP_TYPE, to_single_line
from landfall.functions.sql import Sql, let, aliased_columns, struct
from landfall.functions.variants import variant_to_text, cast_variant
from landfall.operators.evaluation import (
    Step,
    evaluate_once,
    run_concurrently,
    unchanged,
    with_row_count,
)
from landfall.operators.reshape import (
    cells,
    evolve_columns,
    get_pivoted_columns,
    base_wide_schema,
    pivot_map,
)
from landfall.plans.delivery import records, sinks
from landfall.plans.delivery.records import LAKE_SCHEMA, OK, filter_by_result
from landfall.plans.delivery.sinks import RECORD_LINEAGE_SCHEMA
from landfall.sources.tables import LINES, StoredTable
from landfall.sources.workspace import Workspace
from landfall.streaming.arrivals import deduplicate_stream
from landfall.streaming.routing import append_all
from landfall.streaming.runner import run_stream

BUFFER_SECONDS = 60


def lake_backup(work: Workspace) -> StoredTable:
    return work.table(
        "lake_backup", LINES, file_format="text", options={"compression": "gzip"}
    )


def _run_delivery_stream(
    stream_df: DataFrame,
    work: Workspace,
    decode: Step,
    outputs: Mapping[StoredTable, Step],
) -> None:
    """Deduplicate and decode records, write outputs, dead-letter failures and count the results."""
    transforms = {**outputs, sinks.dead_letter_table(work): sinks.failed_records}

    def write_batch(batch_df: DataFrame, label: str) -> dict[str, int]:
        output_dfs = {
            table: transform(batch_df) for table, transform in transforms.items()
        }
        counts, _ = run_concurrently(
            work.spark,
            lambda: sinks.count_by_result(batch_df),
            lambda: append_all(output_dfs, label),
        )
        return counts

    run_stream(
        decode(deduplicate_stream(stream_df, ["record_id"])),
        work,
        write_batch,
        BUFFER_SECONDS,
        transforms,
    )


def transform_records(stream_df: DataFrame, work: Workspace) -> None:
    """Store each record with its result status, converting Ok records to JSON lines."""
    _run_delivery_stream(
        stream_df,
        work,
        records.to_json_lines,
        {sinks.transformed_records(work): unchanged},
    )


def deliver_to_lake(stream_df: DataFrame, work: Workspace) -> None:
    """Write Ok records to the lake table and its backup, and failures to the dead-letter table."""

    def select_successful(*columns: Sql) -> Step:
        return lambda df: filter_by_result(df, OK).selectExpr(*columns)

    outputs = {
        sinks.lake_table(work): select_successful(
            *LAKE_SCHEMA.names, *RECORD_LINEAGE_SCHEMA.names
        ),
        lake_backup(work): select_successful(f"{to_single_line('data')} AS value"),
    }
    _run_delivery_stream(
        stream_df,
        work,
        lambda df: records.to_lake_rows(records.with_decoded_text(df)),
        outputs,
    )


def evolving_table(work: Workspace) -> StoredTable:
    """Return the alert fields table, using the schema of its latest load, which has all columns."""
    table = work.table("alert_fields", base_wide_schema(RECORD_LINEAGE_SCHEMA))
    if loads := table.loads():
        table.schema = work.spark.read.parquet(loads[-1].path).schema
    return table


def _to_lowercase_key_map(details: Sql) -> Sql:
    """Convert a JSON object to a string map with lowercase keys.

    Keys that differ only in case are merged, keeping the maximum non-null value.
    """
    entry_expr = struct(key="lower(_member.key)", text=variant_to_text("_member.value"))
    entries_expr = f"transform(map_entries({cast_variant(details, VARIANT_MAP_TYPE)}), _member -> {entry_expr})"
    keys_expr = "array_distinct(_members.key)"
    value_expr = "array_max(filter(_members, _member -> _member.key = _key).text)"
    merged_expr = (
        f"map_from_arrays({keys_expr}, transform({keys_expr}, _key -> {value_expr}))"
    )
    map_expr = f"IF(size({keys_expr}) = size(_members), map_from_entries(_members), {merged_expr})"
    return let("_members", f"coalesce({entries_expr}, array())", map_expr)


def with_alert_fields(records_df: DataFrame) -> DataFrame:
    """Add ``result`` and ``fields`` (``alertData`` as a map). Only failed records keep ``data``."""
    field_specs = {"fields": fields.value("payload.alertData", _to_lowercase_key_map)}
    parsed_df = evaluate_once(
        records.with_decoded_text(records_df),
        sent=fields.extract_fields("text", field_specs),
    )
    return parsed_df.selectExpr(
        "* EXCEPT (data, text, sent)",
        "IF(sent IS NULL, data, NULL) AS data",
        f"{records.result_expr('sent IS NOT NULL')} AS result",
        "sent.fields",
    )


def append_with_schema_evolution(stream_df: DataFrame, work: Workspace) -> None:
    """Append records with a column for each alert field. Earlier loads are not rewritten."""
    table = evolving_table(work)
    error_table = sinks.dead_letter_table(work)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = filter_by_result(batch_df, OK).selectExpr(
            *RECORD_LINEAGE_SCHEMA.names, "fields"
        )
        wide_df = pivot_map(
            valid_df,
            "fields",
            evolve_columns(valid_df, "fields", get_pivoted_columns(table.schema)),
        )
        append_all({table: wide_df, error_table: sinks.failed_records(batch_df)}, label)
        table.schema = wide_df.schema

    parsed_df = with_alert_fields(deduplicate_stream(stream_df, ["record_id"]))
    run_stream(parsed_df, work, write_batch, BUFFER_SECONDS, [table, error_table])


def compute_column_usage(wide_df: DataFrame) -> DataFrame:
    """Return the first-seen time and non-null count per field column of :func:`evolving_table`."""
    usage = cells(wide_df).groupBy("column_name")
    usage = usage.agg(
        *aliased_columns(filled_rows="count(value)", first_seen="min(arrived_at)")
    )
    return with_row_count(usage, "table_rows", wide_df)
