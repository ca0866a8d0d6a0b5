"""The typed attendance table, its incremental loads, and the view that unions it with history."""

import hashlib
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame

from landfall.functions.sql import Sql, literal, aliased_columns
from landfall.operators.joins import lookup_join, anti_join, semi_join
from landfall.operators.ranking import first_per_key
from landfall.plans.attendance.records import (
    history_to_typed,
    landed_to_typed,
    build_history_to_typed_exprs,
)
from landfall.schemas import (
    ATTENDANCE_LANDING,
    DAY_PARTITION,
    PERIOD_ATTENDANCE,
    TEXT,
    build_schema,
)
from landfall.sources.catalog import publish_table, register_partitions
from landfall.sources.datasets import LANDING, Inputs
from landfall.sources.folders import Folder
from landfall.sources.stages import (
    LANDED_RECORDS,
    cast_to_landing_schema,
    landed_records,
)
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace

COMPLETE_VIEW_COLUMNS = (
    "id",
    "attendance_date",
    "student_id",
    "meeting_time_id",
    "section_id",
    "room_number",
    "attendance_status",
    "excused_status",
    "minutes_late",
    "minutes_missed",
    "created_on",
    "modified_on",
)


def typed_table(workspace: Workspace) -> StoredTable:
    """Return the typed attendance table.

    Monthly partitions avoid small files, and sorting by date within them enables data skipping.
    """
    return workspace.table(
        "period_attendance",
        PERIOD_ATTENDANCE,
        partition_by=["year", "month"],
        sort_by=["attendance_date", "student_id"],
    )


def filter_partition(landed: DataFrame, day: date | None) -> DataFrame:
    if day is None:
        return landed
    return landed.filter(
        f"year = {day.year} AND month = {day.month} AND day = {day.day}"
    )


def _catalog_name(location: Folder, workspace: Workspace) -> Sql:
    """Return a unique table name per landing location, since a table's partitions share one root."""
    return f"{workspace.create_schema()}.landing_{hashlib.sha256(location.uri.encode()).hexdigest()[:8]}"


def registered(table: StoredTable, workspace: Workspace) -> DataFrame:
    """Register a stored table's new daily partitions and read it through the catalog."""
    table_name = _catalog_name(table.folder, workspace)
    workspace.report(
        "partitions", table=table_name, registered=publish_table(table, table_name)
    )
    return workspace.spark.table(table_name)


def _register_external_table(
    location: Folder, workspace: Workspace, day: date | None
) -> DataFrame:
    value_globs = (
        [f"{{{n},{n:02d}}}" for n in day.timetuple()[:3]] if day else ["*"] * 3
    )
    pattern = "/".join(map("{}={}".format, DAY_PARTITION.names, value_globs))
    table_name = _catalog_name(location, workspace)
    added = register_partitions(
        workspace.spark, table_name, ATTENDANCE_LANDING, location, pattern
    )
    workspace.report("partitions", table=table_name, registered=added)
    return workspace.spark.table(table_name)


def _copy_to_daily_partitions(source: DataFrame, workspace: Workspace) -> DataFrame:
    """Copy rows from unpartitioned files into daily partitions, once per file version."""
    schema = build_schema(ATTENDANCE_LANDING, source_file=TEXT)
    table = workspace.table("landing_folders", schema, partition_by=DAY_PARTITION.names)
    file_version = "_metadata.file_size, unix_micros(_metadata.file_modification_time)"
    source = source.selectExpr(
        "*", f"concat_ws(' ', _metadata.file_path, {file_version}) AS source_file"
    )
    has_prior_loads = bool(table.loads())
    table.append_missing(source, workspace.label, ["source_file", *DAY_PARTITION.names])
    partitioned = registered(table, workspace)
    return (
        semi_join(partitioned, source, ["source_file"])
        if has_prior_loads
        else partitioned
    )


def landing_folders(
    inputs: Inputs, workspace: Workspace, day: date | None = None
) -> DataFrame:
    """Read all ``year=/month=/day=`` landing partitions, or one ``day``, through the catalog.

    Existing partitions are registered and read in place. Only unpartitioned files are copied.
    """
    entry = inputs.entry(LANDING)
    location = Folder(workspace.spark, inputs.folder.child(entry))
    if entry == LANDED_RECORDS:
        landed = cast_to_landing_schema(
            registered(landed_records(inputs.folder), workspace)
        )
    elif location.matching("year=*"):
        landed = _register_external_table(location, workspace, day)
    else:
        landed = _copy_to_daily_partitions(
            filter_partition(inputs.table(LANDING), day), workspace
        )
    return filter_partition(landed, day).selectExpr(*ATTENDANCE_LANDING.names)


def get_new_rows_from_earliest_partition(
    landed: DataFrame, target: DataFrame
) -> DataFrame:
    """Return typed rows for each ID not in ``target``, taken from that ID's earliest partition.

    This is equivalent to loading partitions sequentially, oldest first, and skipping IDs that
    are already loaded, but takes only two joins. All of an ID's rows in that partition are kept.
    """
    join_keys = ["id", *DAY_PARTITION.names]
    earliest_partitions = (
        anti_join(landed.selectExpr(*join_keys).distinct(), target, ["id"])
        .groupBy("id")
        .agg(*aliased_columns(earliest="min(struct(year, month, day))"))
        .selectExpr("id", "earliest.*")
    )
    return landed_to_typed(
        lookup_join(landed, earliest_partitions, join_keys, "left_semi")
    )


def get_new_rows_from_earliest_fetch(
    records: DataFrame, target: DataFrame
) -> DataFrame:
    """Cast landed string records to typed rows, keeping the earliest fetch per ID not in ``target``."""
    order_by = ["run_at", "school_id", "page", "record_no"]
    earliest_rows = first_per_key(
        landed_to_typed(records, keep=order_by), ["id"], order_by
    )
    return anti_join(earliest_rows.drop(*order_by), target, ["id"])


def load_new_landings(landing_table: StoredTable, workspace: Workspace) -> None:
    """Append new IDs to the typed table, scanning only landing loads after the last one processed."""
    target = typed_table(workspace)
    loaded_labels = {load.label for load in target.live_loads()}
    pending = list(
        takewhile(
            lambda load: load.label not in loaded_labels,
            reversed(landing_table.loads()),
        )
    )
    records = landing_table.scan(pending).filter("record_id IS NOT NULL")
    target.append(
        get_new_rows_from_earliest_fetch(records, target.read()), workspace.label
    )


def find_uncopied_history(history: DataFrame, copied: DataFrame) -> DataFrame:
    """Return uncopied rows, in the typed schema, for IDs with more rows in ``history`` than ``copied``.

    Comparing counts per ID picks up duplicates without recopying rows that were only updated.
    """
    missing_ids = history.select("id").exceptAll(copied.select("id"))
    candidate_rows, existing_rows = (
        semi_join(df, missing_ids, ["id"]) for df in (history, copied)
    )
    return history_to_typed(candidate_rows).exceptAll(existing_rows)


def build_complete_view_query(history_name: Sql, typed_name: Sql, cutover: date) -> Sql:
    """Build a query that unions history rows before ``cutover`` with the entire typed table."""
    meeting_expr, typed_exprs = build_history_to_typed_exprs(COMPLETE_VIEW_COLUMNS)
    return f"""
        SELECT 'history' AS origin, {", ".join(typed_exprs)}
        FROM (SELECT *, {meeting_expr} AS meeting FROM {history_name} WHERE date < {literal(cutover)})
        UNION ALL
        SELECT 'api', {", ".join(COMPLETE_VIEW_COLUMNS)} FROM {typed_name}
    """
