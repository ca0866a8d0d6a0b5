"""Tests for chained jobs that share a work directory or read an upstream job's output.

All requests, files and records are synthetic test data.
"""

import re
import shutil
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.plans.alerts import jobs as alerts
from landfall.plans.archive import jobs as archive
from landfall.plans.attendance import history, landing, warehouse
from landfall.plans.attendance import jobs as attendance
from landfall.sources.datasets import Inputs
from landfall.sources.workspace import Workspace
from landfall.streaming import jobs as streams
from tests.support import awkward
from tests.support.expectations import assert_expected_rows
from tests.support.models import respelt
from tests.support.plans import explain_plan, get_final_plan
from tests.support.rows import (
    alert,
    to_json_lines,
    at,
    landed,
    page,
    make_attendance_history_row,
    record,
    make_request,
    staged,
    make_bucket_object,
)
from tests.support.stored import reports, read_stored_values, table_row_counts
from tests.support.tables import add_file, assert_same_rows, rows_of, write_tables
from tests.support.tasks import measure_writes

REQUESTS = [make_request(1, alert()), make_request(2, alert("2"), day=16)]


@pytest.fixture
def given(data):
    return lambda **tables: str(write_tables(data, tables))


@pytest.fixture
def put(data):
    """Return a function that writes a bucket object as a file on disk."""

    def write_object(key, content):
        (data / "bucket_objects" / key).parent.mkdir(parents=True, exist_ok=True)
        (data / "bucket_objects" / key).write_bytes(content)

    return write_object


def run_attendance_upsert(spark, input_dir):
    return streams.attendance_upsert_stream(spark, str(input_dir)).collect()


def test_downstream_jobs_read_ingest_output(spark, given, settings, work):
    streams.alert_webhook_ingest(spark, given(webhook_requests=REQUESTS), settings)
    loaded_df = streams.alert_staging_autoload(spark, str(work))
    assert sorted(row.lambda_request_id for row in loaded_df.collect()) == ["r1", "r2"]
    assert alerts.alert_table_reload(spark, str(work)).first()[:2] == (2, 2)
    assert archive.raw_payload_profile(spark, str(work)).count() == len(alert())
    assert streams.delivery_lag_stream(spark, str(work)).count() == 1
    # In the ingest job's work directory, these files are already loaded into the table.
    streams.alert_staging_autoload(spark, str(work), settings)
    assert table_row_counts(work)["network_alerts"] == 2


def test_loads_return_same_rows_before_and_after_reload(spark, given, settings, work):
    input_dir = given(
        webhook_requests=REQUESTS, bucket_objects=awkward.bucket_objects()
    )
    load_jobs = (
        streams.alert_webhook_ingest,
        alerts.alert_history_load,
        alerts.alert_backup_load,
    )

    def run_all():
        results = (
            job(spark, input_dir, settings).drop("total_rows") for job in load_jobs
        )
        ingested_rows, *other_results = map(rows_of, results)
        return [respelt(ingested_rows, "payload_json"), *other_results]

    initial_results = run_all()
    alerts.alert_table_reload(spark, input_dir, settings)
    reloaded_count = table_row_counts(work)["network_alerts"]
    assert (
        streams.alert_staging_autoload(spark, input_dir, settings).count()
        == reloaded_count
    )
    for expected_rows, actual_rows in zip(initial_results, run_all()):
        assert_same_rows(actual_rows, expected_rows)


def test_input_alerts_are_added_to_non_empty_table_and_views_refresh(
    spark, given, settings, data, work
):
    def count_view_rows():
        return spark.table("live.temperature_alerts").count()

    raw_fields = {
        "ingestion_timestamp": at(1),
        "payload_json": to_json_lines(alert()).decode(),
    }
    rows_to_backfill = [{"id": row_id} | raw_fields for row_id in range(9)]
    input_dir = given(webhook_requests=REQUESTS, network_alerts=rows_to_backfill)
    settings = replace(settings, catalog_schema="live")
    streams.alert_webhook_ingest(spark, input_dir, settings)
    alerts.alert_warehouse_setup(spark, input_dir, settings)
    assert count_view_rows() == 2
    add_file(data, "webhook_requests", [make_request(3, alert())])
    streams.alert_webhook_ingest(spark, input_dir, settings)
    assert count_view_rows() == 3
    alerts.alert_field_backfill(spark, input_dir, settings)
    assert (
        count_view_rows()
        == len(set(read_stored_values(work / "network_alerts", "id")))
        == 12
    )


def test_alert_pipeline_processes_new_requests_incrementally(
    spark, given, settings, data
):
    input_dir = given(webhook_requests=REQUESTS)
    streams.alert_path_end_to_end(spark, input_dir, settings)
    add_file(
        data,
        "webhook_requests",
        [REQUESTS[0], make_request(3, alert()), make_request(4, "{cut")],
    )
    rows = rows_of(streams.alert_path_end_to_end(spark, input_dir, settings))
    assert_expected_rows("alert_path_end_to_end", rows, data)
    with pytest.raises(ValueError, match="another job stages"):
        streams.alert_webhook_ingest(spark, input_dir, settings)


def test_stream_fails_on_uncommitted_load_and_skips_abandoned_load(
    spark, given, settings, work
):
    input_dir = given(
        bucket_objects=[make_bucket_object("webhook-data/a", to_json_lines(alert()))]
    )
    alerts.alert_history_load(spark, input_dir, settings)
    (load_dir,) = (work / "network_alerts").glob("load=*")
    uncommitted_dir = load_dir.with_name("load=000000002.append.stopped.0")
    shutil.copytree(
        load_dir, uncommitted_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    with pytest.raises(RuntimeError, match="finish or repeat"):
        streams.delivery_lag_stream(spark, str(work))
    alerts.alert_history_load(spark, input_dir, settings)
    assert streams.delivery_lag_stream(spark, str(work)).first()[1] == 1


def test_lists_files_on_disk_by_prefix_including_empty_files(
    spark, put, data, settings, work
):
    sizes = {
        "raw/a b+%41é:.json": 2,
        "raw/_x/.y": 1,
        "raw/empty": 0,
        "rawer/c": 3,
        "copy-job/e": 0,
    }
    sizes |= {f"raw/deep/{n}/{n}": 1 for n in range(100)}
    for key, size in [*sizes.items(), ("raw/_SUCCESS", 0), ("raw/.empty.crc", 8)]:
        put(key, b"x" * size)
    listing_df = archive.bucket_prefix_listing(
        spark, data, settings, prefixes=("raw/", "rawe", "no/")
    )
    assert (
        sorted(listing_df.select("object_key", "size_bytes").collect())
        == sorted(sizes.items())[1:]
    )
    assert reports(work, "empty_prefix") == [{"prefix": "no/"}]
    inventory_df = archive.bucket_inventory(spark, data).select(
        "folder", "files", "empty_files"
    )
    assert sorted(inventory_df.collect()) == [
        ("copy-job", 0, 1),
        ("raw", 102, 1),
        ("rawer", 1, 0),
    ]
    assert "content" not in explain_plan(inventory_df)
    add_file(data, "network_alerts", [])
    assert alerts.staging_sync_cycles(spark, data).first().files == 1


def test_only_matching_files_on_disk_are_listed_and_opened(spark, put, data):
    keys = ["x/2025/12/04/a", "x/2025/12/05/b +", "x/2025/12/05/c", "y/2025/12/05/d"]
    for key in keys:
        put(key, to_json_lines(staged()))
    objects_df = Inputs(spark, data).objects(
        "x", days=(date(2025, 12, 5), date(2025, 12, 8))
    )
    assert len(objects_df.inputFiles()) == 2
    (data / "bucket_objects" / keys[2]).unlink()
    assert [
        row.object_key for row in objects_df.filter("object_key LIKE '%b%'").collect()
    ] == keys[1:2]


def test_downstream_jobs_read_landing_output(spark, given, settings, work, tmp_path):
    pages = [page(1, 1, [record(1, "01-05-2026"), record(2), record("no id")])]
    attendance.attendance_land_pages(spark, given(attendance_pages=pages), settings)
    add_file(work, "period_attendance", [])
    downstream_settings = replace(settings, work_dir=str(tmp_path / "second"))
    counts_df = attendance.landing_partition_counts(spark, work, downstream_settings)
    assert sorted(counts_df.select("month", "record_count").collect()) == [
        (1, 1),
        (12, 2),
    ]
    loaded_df = attendance.attendance_warehouse_load(
        spark, work, downstream_settings, day=date(2026, 1, 5)
    )
    assert loaded_df.select("id", "section_id", "minutes_late").collect() == [
        (1, 50, 0)
    ]
    assert list(table_row_counts(tmp_path / "second")) == ["period_attendance"]
    assert sorted(row.id for row in run_attendance_upsert(spark, work)) == [1, 2]


def test_day_partitions_are_read_in_place_and_pruned(spark, data, settings, work):
    def write_landing_file(day, record_id):
        partition_dir = (
            data / f"attendance_landing.parquet/year=2025/month=12/day={day:02d}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"id": [record_id]}), partition_dir / f"{record_id}.parquet"
        )

    write_landing_file(9, 1)
    write_landing_file(10, 2)
    workspace = Workspace(spark, "test", settings)
    day_df = warehouse.landing_folders(
        Inputs(spark, data), workspace, date(2025, 12, 9)
    )
    assert re.search(r"PartitionFilters: .*day#\d+ = 9", explain_plan(day_df))
    assert [row.id for row in day_df.collect()] == [1]
    write_landing_file(9, 3)
    counts_df = attendance.landing_partition_counts(spark, data, settings)
    assert sorted(counts_df.select("day", "record_count").collect()) == [
        (9, 2),
        (10, 1),
    ]
    assert table_row_counts(work) == {}
    assert [report["registered"] for report in reports(work, "partitions")] == [1, 1]
    assert len(run_attendance_upsert(spark, data)) == 3


def test_late_arriving_landing_file_is_loaded(spark, given, settings, data):
    input_dir = given(attendance_landing=[landed(1)])
    attendance.attendance_warehouse_load(spark, input_dir, settings)
    add_file(data, "attendance_landing", [landed(2)])
    loaded_df = attendance.attendance_warehouse_load(spark, input_dir, settings)
    assert sorted(row.id for row in loaded_df.collect()) == [1, 2]


def test_history_rows_are_copied_once_their_date_has_passed(spark, given, settings):
    input_dir = given(
        attendance_history=[
            make_attendance_history_row(1),
            make_attendance_history_row(2, on=19),
            make_attendance_history_row(2, on=19),
        ]
    )
    assert attendance.attendance_history_copy(spark, input_dir, settings).count() == 1
    second_run_df = attendance.attendance_history_copy(
        spark, input_dir, replace(settings, now=at(20))
    )
    assert sorted(second_run_df.select("id", "total_rows").collect()) == [
        (1, 3),
        (2, 3),
        (2, 3),
    ]


def test_only_pulls_with_new_pages_are_parsed(
    spark, given, settings, data, work, monkeypatch
):
    parsed_pages = []
    plans = []
    original_parse = landing.parse_records

    def parse_records_spy(pages_df):
        parsed_pages.append(sorted(pages_df.select("school_id", "page").collect()))
        plans.append(get_final_plan(pages_df))
        return original_parse(pages_df)

    monkeypatch.setattr(landing, "parse_records", parse_records_spy)
    input_dir = given(
        attendance_pages=[page(1, 1, [record(1)]), page(2, 1, [record(2)])]
    )
    for late_pages in ([], [], [page(2, 2, [record(3)])] * 2):
        add_file(data, "attendance_pages", late_pages)
        attendance.attendance_land_pages(spark, input_dir, settings)
    assert parsed_pages == [[(1, 1), (2, 1)], [(2, 1), (2, 2)]]
    assert ["first(body" in plan for plan in plans] == [False, True]
    assert read_stored_values(work / "landed_records", "record_id") == [1, 2, 3]


def test_nightly_loads_can_run_individually(spark, given, settings, data):
    input_dir = given(**awkward.build_all_tables())
    attendance.attendance_nightly_loads(
        spark, input_dir, settings, night=date(2025, 12, 15)
    )
    rows = rows_of(attendance.attendance_nightly_loads(spark, input_dir, settings))
    assert_expected_rows("attendance_nightly_loads", rows, data)


def test_lake_table_merge_preserves_previous_snapshot(spark, given, settings):
    updates = [
        landed(1, attendancestatus="Absent", meetingtime_sectionid=51),
        landed(2),
    ]
    input_dir = given(
        attendance_history=[make_attendance_history_row(1)], attendance_landing=updates
    )
    attendance.attendance_history_to_lake(spark, input_dir, settings)
    attendance.attendance_merge_latest(spark, input_dir, settings, lake=True)
    lake_table = history.lake_table(Workspace(spark, "test", settings))
    select_exprs = "id", "attendancestatus", "meeting:sectionId::int"
    merged_df = lake_table.read().selectExpr(*select_exprs)
    assert sorted(merged_df.collect()) == [(1, "Absent", 51), (2, "Present", 50)]
    pre_merge_df = lake_table.read(before="attendance_merge_latest")
    assert pre_merge_df.selectExpr(*select_exprs).collect() == [(1, "Present", 50)]


def test_lake_conversion_does_not_buffer_partitions_in_memory(
    spark, given, settings, tmp_path
):
    days = [date(2025, 11, 3), date(2025, 12, 1), None]
    input_dir = given(
        attendance_history=[
            make_attendance_history_row(n, date=days[n % 3]) for n in range(30)
        ]
    )
    run_conversion = partial(
        attendance.attendance_history_to_lake, spark, input_dir, settings
    )
    write_metrics = measure_writes(spark, tmp_path / "log", run_conversion)
    assert write_metrics.rows == 30 and write_metrics.held_bytes == 0


def test_lake_merge_does_not_buffer_partitions_in_memory(
    spark, given, settings, tmp_path
):
    updates = [
        landed(1, landed_at=datetime(2025, 12, 8)),
        landed(3, landed_at=datetime(2025, 12, 9)),
    ]
    input_dir = given(
        attendance_history=[
            make_attendance_history_row(1),
            make_attendance_history_row(2),
        ],
        attendance_landing=updates,
    )
    run_time_travel = partial(
        attendance.attendance_lake_time_travel, spark, input_dir, settings
    )
    write_metrics = measure_writes(spark, tmp_path / "log", run_time_travel)
    assert write_metrics.rows == 4 and write_metrics.held_bytes == 0
    lake_table = history.lake_table(Workspace(spark, "test", settings))
    assert [lake_table.scan([load]).count() for load in lake_table.loads()] == [2, 1, 1]
