"""Jobs that write tables must be idempotent and produce the same output after restarts."""

import random
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from landfall import Settings
from landfall.registry import discover_jobs
from landfall.sources.tables import StoredTable
from tests.support import awkward
from tests.support.expectations import assert_expected_rows
from tests.support.stored import table_row_counts
from tests.support.tables import add_file, rows_of, write_tables

JOBS = discover_jobs()
STREAMING_JOBS = [
    name
    for name in JOBS
    if "streaming" in JOBS[name].__module__ and "history" not in name
]
LOAD_JOBS = [
    "alert_history_load",
    "alert_backup_load",
    "alert_table_reload",
    "alert_live_views",
    "staging_load_errors",
    "history_archive_copy",
    "delivery_transform_records",
    "delivery_decode_any",
    "delivery_explode_triggers",
    "delivery_compact_records",
    "dead_letter_replay",
    "attendance_land_pages",
    "attendance_resume_landing",
    "attendance_warehouse_load",
    "attendance_daily_end_to_end",
    "attendance_nightly_loads",
    "attendance_history_copy",
    "attendance_merge_latest",
    "attendance_history_to_lake",
    "attendance_lake_time_travel",
    "landing_partition_counts",
    "recruiting_backfill_applications",
    "recruiting_backfill_all_tables",
    "recruiting_gap_backfill",
]
# Load jobs whose output is independent of row arrival time, mapped to their incremental input.
INCREMENTAL_INPUT_BY_JOB = {
    "alert_warehouse_setup": "network_alerts",
    "alert_history_load": "bucket_objects",
    "alert_backup_load": "bucket_objects",
    "history_archive_copy": "bucket_objects",
    "delivery_transform_records": "delivery_records",
    "dead_letter_replay": "delivery_records",
    "attendance_history_copy": "attendance_history",
    "attendance_lake_time_travel": "attendance_landing",
    "landing_partition_counts": "attendance_landing",
}


@pytest.fixture(scope="module")
def fragile(tmp_path_factory):
    """Yield a directory in which a job crashes right after its first write to each table.

    Each crash also leaves uncommitted load files behind. Streams merge every two loads.
    """
    root = tmp_path_factory.mktemp("fragile")
    original_write = StoredTable._write
    crashed_paths = set()

    def write_and_crash(table, *args):
        load = original_write(table, *args)
        if (
            Path(load.path).is_relative_to(root)
            and table.folder.path not in crashed_paths
        ):
            crashed_paths.add(table.folder.path)
            shutil.copytree(
                load.path, f"{load.path}0", ignore=shutil.ignore_patterns("*_SUCCESS*")
            )
            raise ConnectionError("staged crash")
        return load

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_and_crash)
        patch.setattr("landfall.sources.tables.LOADS_PER_MERGE", 2)
        yield root


def run_with_restarts(job, spark, input_dir, settings):
    crash_count = 0
    while True:
        try:
            return rows_of(job(spark, str(input_dir), settings)), crash_count
        except Exception as error:
            if "staged crash" not in str(error):
                raise
            crash_count += 1


@pytest.fixture(scope="module")
def whole_input(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), awkward.build_all_tables())


@pytest.fixture(scope="module")
def load_runs(spark, whole_input, fragile, start_ahead):
    def run(name):
        baseline_dir = whole_input.with_name("steady-loads") / name
        JOBS[name](spark, str(whole_input), Settings(work_dir=str(baseline_dir)))
        settings = Settings(work_dir=str(fragile / name))
        rows, crash_count = run_with_restarts(JOBS[name], spark, whole_input, settings)
        recovered_counts = table_row_counts(fragile / name)
        rerun_settings = replace(settings, now=settings.now + timedelta(minutes=1))
        run_with_restarts(JOBS[name], spark, whole_input, rerun_settings)
        return (
            rows,
            crash_count,
            [
                table_row_counts(baseline_dir),
                recovered_counts,
                table_row_counts(fragile / name),
            ],
        )

    return start_ahead(
        test_load_finishes_after_crashes_and_a_later_run_adds_nothing, run
    )


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_load_finishes_after_crashes_and_a_later_run_adds_nothing(
    name, load_runs, whole_input
):
    rows, crash_count, (baseline_counts, recovered_counts, rerun_counts) = load_runs[
        name
    ].result()
    assert crash_count
    assert_expected_rows(name, rows, whole_input)
    assert baseline_counts == recovered_counts == rerun_counts


@pytest.fixture(scope="module")
def grown_runs(spark, whole_input, start_ahead):
    def run(name):
        tables = awkward.build_all_tables()
        incremental_table = INCREMENTAL_INPUT_BY_JOB[name]
        input_dir = whole_input.with_name("grown") / name
        settings = Settings(work_dir=str(input_dir / "work"))
        write_tables(
            input_dir, tables | {incremental_table: tables[incremental_table][::2]}
        )
        JOBS[name](spark, str(input_dir), settings)
        add_file(input_dir, incremental_table, tables[incremental_table][1::2])
        return rows_of(JOBS[name](spark, str(input_dir), settings))

    return start_ahead(
        test_a_run_after_the_input_has_grown_gives_the_rows_of_a_fresh_one, run
    )


@pytest.mark.parametrize("name", INCREMENTAL_INPUT_BY_JOB)
def test_a_run_after_the_input_has_grown_gives_the_rows_of_a_fresh_one(
    name, grown_runs, whole_input
):
    assert_expected_rows(name, grown_runs[name].result(), whole_input)


@pytest.fixture(scope="module")
def stream_runs(spark, whole_input, fragile, start_ahead):
    chunked_input_dir = whole_input.with_name("pieces")
    for table, rows in awkward.build_all_tables().items():
        random.Random(1).shuffle(rows)
        for chunk_index in range(3):
            add_file(chunked_input_dir, table, rows[chunk_index::3])

    def run(name):
        baseline_dir = whole_input.with_name("steady-streams") / name
        JOBS[name](spark, str(whole_input), Settings(work_dir=str(baseline_dir)))
        file_per_batch_settings = Settings(
            work_dir=str(fragile / name), max_batch_bytes=1, write_attempts=1
        )
        rows, crash_count = run_with_restarts(
            JOBS[name], spark, chunked_input_dir, file_per_batch_settings
        )
        return rows, crash_count, table_row_counts(baseline_dir)

    return start_ahead(test_stream_is_unaffected_by_order_batches_and_crashes, run)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_is_unaffected_by_order_batches_and_crashes(
    name, stream_runs, whole_input, fragile
):
    rows, crash_count, baseline_counts = stream_runs[name].result()
    assert crash_count
    assert (
        max(
            commit.name
            for commit in fragile.glob(f"{name}/checkpoints/*/commits/[0-9]")
        )
        >= "2"
    )
    assert_expected_rows(name, rows, whole_input)
    # These tables store one row per key per micro-batch; the others store each row exactly once.
    per_batch_tables = {
        "current_attendance",
        "metric_datapoints",
        "load_lag",
        "validation_failures",
    }
    per_batch_tables.add("recruiting_applications")
    recovered_counts = table_row_counts(fragile / name)
    assert all(
        recovered_counts[table] == count
        for table, count in baseline_counts.items()
        if table not in per_batch_tables
    )
