"""Entry points for attendance jobs."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.sql import literal, quoted
from landfall.operators.evaluation import run_concurrently, with_row_count
from landfall.operators.versions import valid_between
from landfall.plans.attendance import checks, history, landing, nights, pulls, warehouse
from landfall.plans.attendance.records import history_to_typed
from landfall.schemas import DAY_PARTITION, INPUT_TABLES, LOAD_COLUMN, build_schema
from landfall.session import create_sort_session
from landfall.settings import DEFAULTS, Settings
from landfall.sources.catalog import create_external_table
from landfall.sources.datasets import Inputs
from landfall.sources.stages import landed_records
from landfall.sources.tables import INITIAL, StoredTable, is_loaded_by_run
from landfall.sources.workspace import Workspace

PAGES_TABLE = "attendance_pages"
LANDING_TABLE = "attendance_landing"
TYPED_TABLE = "period_attendance"
HISTORY_TABLE = "attendance_history"
PROFILED_TABLES = (HISTORY_TABLE, LANDING_TABLE, TYPED_TABLE, "attendance_archive")


def _read_all_states(inputs: Inputs) -> DataFrame:
    history_states_df = history.history_to_states(inputs.table(HISTORY_TABLE))
    return history_states_df.union(
        history.landed_to_states(inputs.spread_table(LANDING_TABLE))
    )


def _read_with_is_new_flag(table: StoredTable, workspace: Workspace) -> DataFrame:
    df = table.read(extra=LOAD_COLUMN)
    return df.selectExpr(
        "* EXCEPT (load)", f"{is_loaded_by_run(workspace.run)} AS is_new"
    )


def _prepare_merge_inputs(
    inputs: Inputs, job: str, settings: Settings
) -> tuple[Workspace, DataFrame]:
    """Return the workspace and landed records, with input partitions sized for per-task sorting."""
    session = create_sort_session(
        inputs.spark, inputs.size(HISTORY_TABLE, LANDING_TABLE)
    )
    return Workspace(session, job, settings), Inputs(session, inputs.folder.path).table(
        LANDING_TABLE
    )


def attendance_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each pull's pagination to find its last page and stop reason."""
    return pulls.simulate_pagination(Inputs(spark, data_dir).spread_table(PAGES_TABLE))


def attendance_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pull's fetched count with the reported total to detect missing records."""
    return pulls.check_completeness(Inputs(spark, data_dir).spread_table(PAGES_TABLE))


def attendance_fetched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's records by date to show the API's effective lookback window."""
    return pulls.count_records_by_date(
        Inputs(spark, data_dir).spread_table(PAGES_TABLE)
    )


def attendance_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school days that the next landing will skip, and how often each has landed."""
    return checks.summarize_landed_days(Inputs(spark, data_dir).table(LANDING_TABLE))


def attendance_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the school outcomes and new record count of each fetch run."""
    inputs = Inputs(spark, data_dir)
    records_df = pulls.extract_record_dates(inputs.spread_table(PAGES_TABLE))
    return pulls.summarize_run_outcomes(
        pulls.count_by_pull_and_date(records_df, inputs.table(LANDING_TABLE))
    )


def attendance_land_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land fetched records for new school days as Parquet and JSON, partitioned by date.

    Returns the landed records, with their fields as strings.
    """
    workspace = Workspace(spark, "attendance_land_pages", settings)
    inputs = Inputs(spark, data_dir)
    metrics = landing.land_new_days(
        inputs.spread_table(PAGES_TABLE), inputs.table(LANDING_TABLE), workspace
    )
    workspace.report("landing", **metrics)
    return workspace.own_rows(landed_records(workspace.folder)).drop(
        "record_id", "extra_fields"
    )


def attendance_resume_landing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resume an interrupted fetch from its ledger and return the updated ledger."""
    workspace = Workspace(spark, "attendance_resume_landing", settings)
    inputs = Inputs(spark, data_dir)
    ledger = landing.ledger_table(workspace).create_from(inputs.table("fetch_ledger"))
    workspace.report(
        "schools",
        **landing.land_pending_schools(inputs.spread_table(PAGES_TABLE), workspace),
    )
    return _read_with_is_new_flag(ledger, workspace)


def attendance_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    day: date | None = None,
) -> DataFrame:
    """Append new ids from all landing partitions, or from one ``day``, to the typed table.

    Returns the full table, with the inserted rows flagged.
    """
    workspace = Workspace(spark, "attendance_warehouse_load", settings)
    inputs = Inputs(spark, data_dir)
    table, landed_df = run_concurrently(
        spark,
        lambda: warehouse.typed_table(workspace).create_from(inputs.table(TYPED_TABLE)),
        lambda: warehouse.landing_folders(inputs, workspace, day),
    )
    new_df = warehouse.get_new_rows_from_earliest_partition(landed_df, table.read())
    inserted_df = table.scan([table.append(new_df, workspace.label)])
    daily_counts = sorted(inserted_df.groupBy(*DAY_PARTITION.names).count().collect())
    rows_by_partition = {
        f"{year}-{month:02d}-{day_of_month:02d}": count
        for year, month, day_of_month, count in daily_counts
    }
    workspace.report(
        "load",
        rows_loaded=sum(rows_by_partition.values()),
        rows_by_partition=rows_by_partition,
    )
    return _read_with_is_new_flag(table, workspace)


def attendance_daily_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full nightly pipeline: land the pages, load the new ids and summarize each day.

    Returns one row per day since the cutover, and warns about each day without records.
    """
    workspace = Workspace(spark, "attendance_daily_end_to_end", settings)
    inputs = Inputs(spark, data_dir)
    table, failed_pull_count = run_concurrently(
        spark,
        lambda: warehouse.typed_table(workspace).create_from(inputs.table(TYPED_TABLE)),
        lambda: landing.land_identified_records(
            inputs.spread_table(PAGES_TABLE), workspace
        ),
    )
    workspace.report("landing", failed_pulls=failed_pull_count)
    warehouse.load_new_landings(landed_records(workspace.folder), workspace)

    typed_df = table.read(extra=LOAD_COLUMN)
    is_new = is_loaded_by_run(workspace.run)
    summary_df = checks.build_daily_summary(
        typed_df, settings.cutover, settings.today, is_new
    )
    summary_df = workspace.keep("attendance_days", summary_df)
    missing_days = summary_df.filter("is_missing").collect()
    workspace.warn(
        "missing_day", ({"day": row.attendance_date} for row in missing_days)
    )
    return summary_df


def attendance_nightly_loads(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    night: date | None = None,
) -> DataFrame:
    """Land and load all pending nightly batches in chronological order, or a single ``night``.

    Each batch skips school days that have already landed. Returns the full nightly log: the
    landed, skipped and loaded counts per date, and the resulting partition and table row counts.
    """
    workspace = Workspace(spark, "attendance_nightly_loads", settings)
    inputs = Inputs(spark, data_dir)
    warehouse.typed_table(workspace).create_from(inputs.table(TYPED_TABLE))
    pages_df = inputs.spread_table(PAGES_TABLE)
    nights.run_pending_nightly_loads(
        pages_df.filter(nights.fetched_on(night)) if night else pages_df, workspace
    )
    return nights.nightly_log_table(workspace).read()


def attendance_history_copy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Idempotently backfill the typed table; return all copied rows with the table's row count."""
    workspace = Workspace(spark, "attendance_history_copy", settings)
    inputs = Inputs(spark, data_dir)
    table = warehouse.typed_table(workspace).create_from(inputs.table(TYPED_TABLE))
    history_df = inputs.spread_table(HISTORY_TABLE).filter(
        f"date < {literal(settings.today)}"
    )
    if table.loads(f"{workspace.job}-"):
        table.append(
            warehouse.find_uncopied_history(history_df, workspace.own_rows(table)),
            workspace.label,
        )
    else:
        table.append(history_to_typed(history_df), workspace.label)
    return with_row_count(workspace.own_rows(table), "total_rows", table.read())


def attendance_complete_view(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    view: str = "attendance_complete",
) -> DataFrame:
    """Register a view that combines the history and typed tables across the cutover.

    The view is persisted in ``Settings.catalog_schema`` if set, and is temporary otherwise.
    """
    inputs = Inputs(spark, data_dir)
    if settings.catalog_schema:
        schema = Workspace(spark, "attendance_complete_view", settings).create_schema()
        view_type = "VIEW"
        view_name = f"{schema}.{quoted(view)}"
        sources = {table: f"{schema}.{table}" for table in (HISTORY_TABLE, TYPED_TABLE)}
        for table, source in sources.items():
            location = f"{inputs.folder.uri}/{table}.parquet"
            create_external_table(spark, source, INPUT_TABLES[table], location)
    else:
        view_type = "TEMPORARY VIEW"
        view_name = quoted(view)
        sources = {
            table: quoted(f"{view}_{table}") for table in (HISTORY_TABLE, TYPED_TABLE)
        }
        inputs.spread_table(HISTORY_TABLE).createOrReplaceTempView(
            sources[HISTORY_TABLE]
        )
        inputs.table(TYPED_TABLE).createOrReplaceTempView(sources[TYPED_TABLE])
    query = warehouse.build_complete_view_query(
        sources[HISTORY_TABLE], sources[TYPED_TABLE], settings.cutover
    )
    spark.sql(f"CREATE OR REPLACE {view_type} {view_name} AS {query}")
    return spark.table(view_name)


def attendance_merge_latest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    lake: bool = False,
) -> DataFrame:
    """Upsert the latest landed records into the history table, or the lake table if ``lake``.

    Returns the full table, with the merge action for each row.
    """
    inputs = Inputs(spark, data_dir)
    workspace, landed_df = _prepare_merge_inputs(
        inputs, "attendance_merge_latest", settings
    )
    if not lake:
        table = history.history_table(workspace).create_from(
            inputs.spread_table(HISTORY_TABLE)
        )
    elif not (table := history.lake_table(workspace)).loads():
        history.convert_to_lake(inputs.table(HISTORY_TABLE), workspace, INITIAL)
    workspace.report(
        "merge", **history.upsert_landed_records(landed_df, table, workspace.label)
    )
    action_expr = f"IF({is_loaded_by_run(workspace.run)}, action, 'kept') AS action"
    merged_df = table.read(extra=build_schema(history.MERGE_ACTION_SCHEMA, LOAD_COLUMN))
    return merged_df.selectExpr(
        "id", *history.TRACKED_COLUMNS, "modifiedon", action_expr
    )


def attendance_history_to_lake(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the history table to a versioned lake table and return monthly validation metrics."""
    workspace = Workspace(spark, "attendance_history_to_lake", settings)
    lake_df = history.convert_to_lake(
        Inputs(spark, data_dir).table(HISTORY_TABLE), workspace, workspace.label
    )
    return history.summarize_lake_by_month(lake_df)


def attendance_lake_time_travel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert history to the lake table, merge two batches and summarize each version by date.

    Version 1 merges the records landed before the cutover; version 2 merges the rest.
    """
    inputs = Inputs(spark, data_dir)
    is_before_cutover = f"landed_at < {literal(settings.cutover)}"
    workspace, landed_df = _prepare_merge_inputs(
        inputs, "attendance_lake_time_travel", settings
    )
    batches = [
        landed_df.filter(predicate)
        for predicate in (is_before_cutover, f"NOT {is_before_cutover}")
    ]
    labels = history.build_lake_versions(
        inputs.table(HISTORY_TABLE), batches, workspace
    )
    return history.summarize_lake_versions(history.lake_table(workspace), labels)


def attendance_version_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain an SCD Type 2 audit table with the validity period of each record version."""
    workspace = Workspace(spark, "attendance_version_history", settings)
    inputs = Inputs(spark, data_dir)
    initial_versions_df = history.build_validity_periods(
        history.history_to_states(inputs.table(HISTORY_TABLE))
    )
    table = history.version_table(workspace).create_from(initial_versions_df)
    history.upsert_versions(inputs.table(LANDING_TABLE), workspace)
    return table.read().drop("landed_at")


def attendance_versions_between(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, days: int = 7
) -> DataFrame:
    """Return an audit trail of all versions valid at any point in the last ``days`` days."""
    versions_df = history.build_validity_periods(
        _read_all_states(Inputs(spark, data_dir))
    ).drop("landed_at")
    return valid_between(versions_df, settings.now - timedelta(days=days), settings.now)


def attendance_as_of(
    spark: SparkSession, data_dir: str, *, at: datetime = datetime(2025, 12, 10)
) -> DataFrame:
    """Return a point-in-time snapshot of the records as of ``at``."""
    return history.get_snapshot_as_of(_read_all_states(Inputs(spark, data_dir)), at)


def attendance_change_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish inserts and updates landed since the last run, or the cutover on the first run."""
    workspace = Workspace(spark, "attendance_change_feed", settings)
    start = datetime.combine(settings.cutover, time.min)
    return history.publish_changes(
        Inputs(spark, data_dir).table(LANDING_TABLE), workspace, start
    )


def attendance_changed_last_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    hours: int = 24,
) -> DataFrame:
    """Return history records modified in the last ``hours`` hours, for any attendance date."""
    start = settings.now - timedelta(hours=hours)
    return checks.filter_modified_since(
        Inputs(spark, data_dir).table(HISTORY_TABLE), start
    )


def attendance_modified_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    examples: int = 5,
) -> DataFrame:
    """Measure how often edits fall outside the attendance date, which a fetch by date would miss."""
    history_df = Inputs(spark, data_dir).table(HISTORY_TABLE)
    sample_rows = [
        row.asDict() for row in checks.find_drifted_records(history_df).take(examples)
    ]
    Workspace(spark, "attendance_modified_drift", settings).report(
        "examples", rows=sample_rows
    )
    return checks.summarize_modified_drift(history_df)


def attendance_edit_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days until a record's last edit, to size the lookback window."""
    return checks.compute_edit_delay_distribution(
        Inputs(spark, data_dir).table(HISTORY_TABLE)
    )


def attendance_daily_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    first: date | None = None,
) -> DataFrame:
    """Count records, students and absences per day, from ``first`` or the start of the month."""
    typed_df = Inputs(spark, data_dir).table(TYPED_TABLE)
    return checks.compute_daily_totals(typed_df, first or settings.today.replace(day=1))


def attendance_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the typed table, which would inflate its counts."""
    return checks.find_duplicate_ids(Inputs(spark, data_dir).table(TYPED_TABLE))


def attendance_missing_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find calendar dates between the cutover and today that are missing from the typed table."""
    typed_df = Inputs(spark, data_dir).table(TYPED_TABLE)
    return checks.find_missing_dates(typed_df, settings.cutover, settings.today)


def attendance_daily_run_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily landing and load status since the cutover, and warn on missing partitions."""
    workspace = Workspace(spark, "attendance_daily_run_check", settings)
    tables = map(
        Inputs(spark, data_dir).table, (LANDING_TABLE, TYPED_TABLE, HISTORY_TABLE)
    )
    status_df = checks.get_daily_load_status(*tables, settings.cutover, settings.today)
    status_df = workspace.keep("attendance_day_status", status_df)
    missing_days = status_df.filter("status = 'no_partition'").collect()
    workspace.warn("no_partition", ({"day": row.check_date} for row in missing_days))
    return status_df


def attendance_load_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the size and freshness of each attendance table to detect stale data."""
    tables = map(
        Inputs(spark, data_dir).table, (LANDING_TABLE, TYPED_TABLE, HISTORY_TABLE)
    )
    return checks.check_freshness(*tables, settings.today)


def attendance_table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current and legacy attendance tables to compare their date coverage."""
    inputs = Inputs(spark, data_dir)
    return checks.profile_tables(
        spark, {name: inputs.find(name) for name in PROFILED_TABLES}
    )


def attendance_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student and record counts per month without shuffling their ids."""
    inputs = Inputs(spark, data_dir)
    return checks.estimate_distinct_counts(
        inputs.table(HISTORY_TABLE), inputs.table(TYPED_TABLE)
    )


def landing_partition_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the daily landing partitions, newest first, with their record and school counts."""
    workspace = Workspace(spark, "landing_partition_counts", settings)
    return checks.count_by_partition(
        warehouse.landing_folders(Inputs(spark, data_dir), workspace)
    )
