"""Attendance version history. Most records are edited after their date, so versions matter."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import VariantType

from landfall.functions.documents import parse_variant
from landfall.functions.sql import literal, aliased_columns
from landfall.functions.variants import get_variant_field, only_integer
from landfall.operators.evaluation import (
    cached,
    evaluate_once,
    run_concurrently,
    collect_aggregates,
    with_columns,
)
from landfall.operators.joins import semi_join
from landfall.operators.ranking import descending, first_per_key
from landfall.operators.sequences import with_previous
from landfall.operators.versions import (
    get_effective_upserts,
    merged_rows,
    state_as_of,
    validity_periods,
)
from landfall.plans.attendance.records import landed_to_history, with_parsed_times
from landfall.schemas import (
    ATTENDANCE_HISTORY,
    BOOLEAN,
    INT,
    LOAD_COLUMN,
    TEXT,
    TIME,
    build_schema,
    select_fields,
)
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace

TRACKED_COLUMNS = (
    "date",
    "studentid",
    "attendancestatus",
    "excusedstatus",
    "minuteslate",
    "minutesmissed",
)
# When deduplicating by id, keep the row that sorts highest on these columns.
PRECEDENCE_COLUMNS = ("modifiedon", "landed_at", *TRACKED_COLUMNS)

STATE_SCHEMA = build_schema(
    select_fields(ATTENDANCE_HISTORY, "id", *TRACKED_COLUMNS, "modifiedon"),
    landed_at=TIME,
)
VERSION_SCHEMA = build_schema(
    select_fields(STATE_SCHEMA, "id", *TRACKED_COLUMNS),
    valid_from=TIME,
    landed_at=TIME,
    valid_to=TIME,
    is_current=BOOLEAN,
)
LAKE_SCHEMA = build_schema(
    ATTENDANCE_HISTORY, meeting=VariantType(), year=INT, month=INT
)
MERGE_ACTION_SCHEMA = build_schema(action=TEXT)


def history_table(workspace: Workspace) -> StoredTable:
    return workspace.table("attendance_history", ATTENDANCE_HISTORY, key=["id"])


def version_table(workspace: Workspace) -> StoredTable:
    return workspace.table("attendance_versions", VERSION_SCHEMA, key=["id"])


def lake_table(workspace: Workspace) -> StoredTable:
    """Return the lake table, with raw ``meetingtime`` and a queryable ``meeting`` variant."""
    return workspace.table(
        "attendance_lake",
        LAKE_SCHEMA,
        key=["id"],
        partition_by=["year", "month"],
        generated={"meeting": parse_variant("meetingtime")},
    )


def feed_bookmark_table(workspace: Workspace) -> StoredTable:
    return workspace.table(
        "attendance_feed_bookmarks", build_schema(processed_until=TIME)
    )


def landed_to_states(landed_df: DataFrame) -> DataFrame:
    """Project landed records with a non-null id onto :data:`STATE_SCHEMA`."""
    return with_parsed_times(landed_df.filter("id IS NOT NULL")).selectExpr(
        *STATE_SCHEMA.names
    )


def history_to_states(history_df: DataFrame) -> DataFrame:
    """Convert history rows to states. ``landed_at`` is null, so landed records win ties."""
    return history_df.selectExpr(
        "id", *TRACKED_COLUMNS, "modifiedon", "CAST(NULL AS timestamp_ntz) landed_at"
    )


def get_latest_states(states_df: DataFrame) -> DataFrame:
    return first_per_key(states_df, ["id"], descending(PRECEDENCE_COLUMNS))


def _with_partition_columns(history_df: DataFrame) -> DataFrame:
    return with_columns(history_df, year="year(date)", month="month(date)")


def upsert_landed_records(
    landed_df: DataFrame, table: StoredTable, label: str
) -> dict[str, int]:
    """Upsert the latest landed record for each id into the history table or the lake table.

    Only changed ids are written. Returns the updated and inserted row counts.
    """
    target_df = table.read().selectExpr(*ATTENDANCE_HISTORY.names)
    latest_df = get_latest_states(with_parsed_times(landed_df.filter("id IS NOT NULL")))
    upserts_df = get_effective_upserts(latest_df, target_df, "id", "modifiedon")
    with (
        cached(
            landed_to_history(upserts_df, keep=["is_known", "is_partial"])
        ) as changes_df,
        merged_rows(
            changes_df, target_df, "id", "modifiedon", table.look_up
        ) as merged_df,
    ):
        load = table.upsert(
            _with_partition_columns(merged_df) if table.partition_by else merged_df,
            label,
        )
    count_exprs = {
        action: f"count_if(action = '{action}')" for action in ("updated", "inserted")
    }
    return collect_aggregates(table.scan([load], MERGE_ACTION_SCHEMA), **count_exprs)


def build_validity_periods(states_df: DataFrame) -> DataFrame:
    """Return one :data:`VERSION_SCHEMA` row per distinct id and modification time."""
    versions_df = states_df.withColumnRenamed("modifiedon", "valid_from")
    return validity_periods(versions_df, "id", PRECEDENCE_COLUMNS[1:])


def upsert_versions(landed_df: DataFrame, workspace: Workspace) -> None:
    """Upsert landed versions, recomputing validity periods only for the affected ids."""
    table = version_table(workspace)
    existing_df = table.read().withColumnRenamed("valid_from", "modifiedon")
    affected_df = semi_join(
        existing_df.selectExpr(*STATE_SCHEMA.names), landed_df, ["id"]
    )
    table.upsert(
        build_validity_periods(affected_df.union(landed_to_states(landed_df))),
        workspace.label,
    )


def get_snapshot_as_of(states_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each record's latest version at ``as_of``, flagging records that changed later."""
    snapshot_df = state_as_of(states_df, "id", PRECEDENCE_COLUMNS, as_of)
    return snapshot_df.selectExpr("id", *TRACKED_COLUMNS, "modifiedon", "changed_later")


def get_changes_after(landed_df: DataFrame, processed_until: datetime) -> DataFrame:
    """Return the versions that first landed after ``processed_until`` as inserts and updates.

    Only ids that have landed since then are processed.
    """
    changed_df = semi_join(
        landed_df, landed_df.filter(f"landed_at > {literal(processed_until)}"), ["id"]
    )
    states_df = landed_to_states(changed_df).filter("modifiedon IS NOT NULL")
    versions_df = first_per_key(
        states_df, ["id", "modifiedon"], ["landed_at", "attendancestatus DESC"]
    )
    return (
        with_previous(versions_df, ["id"], "modifiedon", ["attendancestatus"])
        .filter(f"landed_at > {literal(processed_until)}")
        .selectExpr(
            "id",
            "modifiedon",
            "landed_at AS committed_at",
            "IF(previous IS NULL, 'insert', 'update') AS change_type",
            "attendancestatus",
            "previous.attendancestatus AS previous_status",
        )
    )


def publish_changes(
    landed_df: DataFrame, workspace: Workspace, start: datetime
) -> DataFrame:
    """Write the changes since the last run (or since ``start``), then advance the bookmark."""
    bookmark_table = feed_bookmark_table(workspace)
    previous_loads = bookmark_table.live_loads(before=workspace.run)
    bookmark = (
        bookmark_table.scan(previous_loads[-1:]).first().processed_until
        if previous_loads
        else start
    )
    changes_df = get_changes_after(landed_df, bookmark)
    feed_table = workspace.table("attendance_changes", changes_df.schema)
    feed_table.append_missing(changes_df, workspace.label, ["id", "modifiedon"])
    published_df = feed_table.scan(feed_table.loads(workspace.run))
    bookmark_expr = (
        f"greatest(max(committed_at), {literal(bookmark)}) AS processed_until"
    )
    bookmark_table.append(published_df.selectExpr(bookmark_expr), workspace.label)
    return published_df


def convert_to_lake(
    history_df: DataFrame, workspace: Workspace, label: str
) -> DataFrame:
    """Overwrite the lake table with the full history, validate the row count and return its rows."""
    table = lake_table(workspace)
    source_df = _with_partition_columns(history_df)
    _, expected_count = run_concurrently(
        workspace.spark, lambda: table.replace(source_df, label), history_df.count
    )
    lake_df = table.read()
    actual_count = lake_df.count()
    workspace.report("conversion", history_rows=expected_count, lake_rows=actual_count)
    if actual_count != expected_count:
        raise RuntimeError(
            f"the lake table has {actual_count} rows, but history has {expected_count}"
        )
    return lake_df


def build_lake_versions(
    history_df: DataFrame, batches: Sequence[DataFrame], workspace: Workspace
) -> list[str]:
    """Convert history to the lake table, merge each batch and return the version labels.

    Labels are stable until the last version is written, so an interrupted run can be resumed.
    """
    table = lake_table(workspace)
    completed_runs = sum(
        load.label.endswith(f"-v{len(batches)}") for load in table.loads(workspace.job)
    )
    labels = [
        f"{workspace.job}-{completed_runs}-v{version}"
        for version in range(len(batches) + 1)
    ]
    if not table.loads(labels[0]):
        convert_to_lake(history_df, workspace, labels[0])
    for batch_df, label in zip(batches, labels[1:], strict=True):
        if not table.loads(label):
            workspace.report("merge", **upsert_landed_records(batch_df, table, label))
    return labels


def summarize_lake_versions(table: StoredTable, labels: Sequence[str]) -> DataFrame:
    """Return per-date metrics as of each labelled load, with its insert and update counts."""

    def summarize_version(
        version: int, label: str, next_label: str | None
    ) -> DataFrame:
        snapshot_df = table.read(
            before=next_label, extra=build_schema(MERGE_ACTION_SCHEMA, LOAD_COLUMN)
        )
        is_from_load = f"contains(load, {literal(f'.{label}.')})"
        metrics = aliased_columns(
            row_count="count(*)",
            absences="count_if(attendancestatus = 'Absent')",
            last_modified="max(modifiedon)",
            inserted=f"count_if({is_from_load} AND action = 'inserted')",
            updated=f"count_if({is_from_load} AND action = 'updated')",
        )
        return (
            snapshot_df.groupBy("date")
            .agg(*metrics)
            .selectExpr(f"{version} AS version", "*")
        )

    return reduce(
        DataFrame.union, map(summarize_version, count(), labels, [*labels[1:], None])
    )


def summarize_lake_by_month(lake_df: DataFrame) -> DataFrame:
    """Return each month's row count, distinct id and section counts, and last modification time."""
    return (
        evaluate_once(
            lake_df, section=only_integer(get_variant_field("meeting", "sectionId"))
        )
        .groupBy("year", "month")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                distinct_ids="count(DISTINCT id)",
                sections="count(DISTINCT section)",
                last_modified="max(modifiedon)",
            )
        )
    )
