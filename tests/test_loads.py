"""Tests for the tables and reports that batch jobs write in addition to their result.

All rows, including the corrupt ones, are synthetic test data.
"""

import base64
import gzip
import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from landfall.plans.alerts import jobs as alerts
from landfall.plans.archive import jobs as archive
from landfall.plans.attendance import jobs as attendance
from landfall.plans.delivery import jobs as deliveries
from landfall.plans.monitoring.jobs import maintenance_window_report
from landfall.plans.recruiting import compare, warehouse
from landfall.plans.recruiting import jobs as recruiting
from landfall.sources import stages
from landfall.sources.catalog import list_user_schemas
from tests.support import awkward, models
from tests.support.expectations import assert_expected_rows
from tests.support.rows import (
    alert,
    answer,
    to_json_lines,
    at,
    delivery,
    landed,
    page,
    make_attendance_history_row,
    record,
    make_request,
    staged,
    make_bucket_object,
    make_recruiting_row,
    make_period_attendance_row,
)
from tests.support.stored import (
    list_live_files,
    reports,
    read_stored_rows,
    read_stored_values,
    table_row_counts,
)
from tests.support.tables import add_file, assert_same_rows, rows_of, write_tables


@pytest.fixture
def given(data):
    """Return a function that writes input tables and returns their directory."""
    return lambda **tables: str(write_tables(data, tables))


@pytest.fixture
def next_day(settings):
    return replace(settings, now=at(20, 18))


def test_warehouse_setup_is_idempotent(spark, given, settings, work):
    input_dir = given(network_alerts=awkward.network_alerts())
    first_run = rows_of(alerts.alert_warehouse_setup(spark, input_dir, settings))
    assert_same_rows(
        rows_of(alerts.alert_warehouse_setup(spark, input_dir, settings)), first_run
    )
    files = list_live_files(work / "network_alerts")
    stored_rows = [
        row for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    sort_keys = [
        (row.ingestion_timestamp, row.occurred_at or datetime.min)
        for row in stored_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_history_load_counts_errors_and_ignores_blank_lines(
    spark, given, settings, work
):
    contents = [to_json_lines(alert(), "", "{cut", alert()), b"\xff", b"", b"\n"]
    files = [
        make_bucket_object(f"webhook-data/{n}", content)
        for n, content in enumerate(contents)
    ]
    alerts.alert_history_load(spark, given(bucket_objects=files), settings)
    assert reports(work, "load") == [{"files": 3, "rows": 2, "errors": 2}]


def test_backup_load_records_errors_and_keeps_ids_unique(spark, given, settings, work):
    gzipped = gzip.compress(to_json_lines(staged(), "[]"))
    files = [
        make_bucket_object("backup/whole", gzipped),
        make_bucket_object("backup/cut", gzipped[:-1]),
    ]
    existing = [{"id": 1, "ingestion_timestamp": at(1)}]
    alerts.alert_backup_load(
        spark, given(bucket_objects=files, network_alerts=existing), settings
    )
    errors = read_stored_rows(work / "alert_load_errors")
    assert sorted(
        (row["object_key"], row["line_no"], row["reason"]) for row in errors
    ) == [
        ("backup/cut", 0, "bad_file"),
        ("backup/whole", 2, "bad_line"),
    ]
    assert len(set(read_stored_values(work / "network_alerts", "id"))) == 2


def test_field_backfill_is_idempotent(spark, given, settings, next_day, work):
    payloads = [json.dumps(alert()), "{}", "{cut", None]
    rows = [
        dict(id=n, ingestion_timestamp=at(1), payload_json=p)
        for n, p in enumerate(payloads)
    ]
    input_dir = given(network_alerts=rows)
    first_run = rows_of(
        alerts.alert_field_backfill(spark, input_dir, settings).drop("repaired")
    )
    second_run = rows_of(
        alerts.alert_field_backfill(spark, input_dir, next_day).drop("repaired")
    )
    assert_same_rows(second_run, first_run)
    assert reports(work, "repair")[0] == {"found": 3, "updated": 2, "unreadable": 1}


def test_copy_completes_partial_files_and_skips_conflicts(
    spark, given, settings, work, tmp_path
):
    target_dir = tmp_path / "other store" / "historical"
    target_dir.mkdir(parents=True)
    (target_dir / "cut").write_bytes(b"\xff\r")
    (target_dir / "taken").write_bytes(b"not ours")
    keys = ["cut", "taken", "taken/below", "../../out", "new/file.gz"]
    input_dir = given(
        bucket_objects=[
            make_bucket_object(f"webhook-data/{key}", b"\xff\r\n") for key in keys
        ]
    )
    archive.history_archive_copy(
        spark, input_dir, settings, destination=str(target_dir.parent)
    )
    assert reports(work, "copy") == [{"copied": 3, "errors": 2}]
    files = [file for file in target_dir.rglob("*") if file.is_file()]
    assert {str(file.relative_to(target_dir)): file.read_bytes() for file in files} == {
        "cut": b"\xff\r\n",
        "taken": b"not ours",
        "%../%../out": b"\xff\r\n",
        "new/file.gz": b"\xff\r\n",
    }


def test_copy_writes_packed_archive_to_second_destination(
    spark, given, settings, data, tmp_path
):
    input_dir = given(bucket_objects=awkward.bucket_objects())
    archive.history_archive_copy(spark, input_dir, settings)
    target = str(tmp_path / "packed")
    df = archive.history_archive_copy(
        spark, input_dir, settings, packed=True, destination=target
    )
    assert_expected_rows("history_archive_copy", rows_of(df), data)
    assert len(read_stored_rows(tmp_path / "packed")) == df.count()


def test_copy_does_not_fall_back_to_packed_mode(spark, given, settings, data, tmp_path):
    mount_key = "fs.viewfs.mounttable.remote.link./store"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        mount_key, (tmp_path / "mounted").as_uri()
    )
    input_dir = given(bucket_objects=awkward.bucket_objects())
    target = "viewfs://remote/store/copies"
    with pytest.raises(OSError, match="can't reach the single files of viewfs"):
        archive.history_archive_copy(spark, input_dir, settings, destination=target)
    df = archive.history_archive_copy(
        spark, input_dir, settings, destination=target, packed=True
    )
    assert_expected_rows("history_archive_copy", rows_of(df), data)


def test_sampled_profile_is_accurate_with_skewed_file_sizes(
    spark, given, settings, data, work
):
    def make_payload(index):
        return {"always": 1} | {f"every{n}": 1 for n in (2, 3, 10) if index % n == 0}

    files = [
        make_bucket_object(f"webhook-data/{n}", to_json_lines(make_payload(n)))
        for n in range(20000)
    ]
    files.append(
        make_bucket_object("webhook-data/long", to_json_lines(*[{"rare": 1}] * 10000))
    )
    estimates_df = archive.history_sampled_profile(
        spark, given(bucket_objects=files), settings
    )
    models.history_sampled_profile(rows_of(estimates_df), data)
    (sample_report,) = reports(work, "sample")
    assert (
        sample_report["files_in_all"] == 20001 and sample_report["files_sampled"] < 5000
    )


def test_raw_profile_stores_examples_and_unreadable_files(spark, given, settings, work):
    files = [
        make_bucket_object(f"raw/{n}", b'{\n"n": %d\n}' % n if n else b"[")
        for n in range(5)
    ]
    archive.raw_payload_profile(spark, given(bucket_objects=files), settings)
    assert [
        row["document"]["n"] for row in read_stored_rows(work / "raw_examples")
    ] == [1, 2, 3]
    assert read_stored_values(work / "unreadable_raw_files", "object_key") == ["raw/0"]


def test_delivery_records_are_accepted_dropped_or_quarantined(
    spark, given, settings, work
):
    records = [delivery(1, b"{}"), delivery(2, b" \n"), delivery(3, b"{}\ntext")]
    input_dir = given(delivery_records=records)
    deliveries.delivery_explode_triggers(spark, input_dir, settings)
    assert reports(work, "results") == [{"Ok": 1, "Dropped": 1, "ProcessingFailed": 1}]
    assert (
        read_stored_rows(work / "delivery_errors/delivery_explode_triggers")
        == records[2:]
    )

    deliveries.delivery_decode_any(spark, input_dir, settings)
    for row in read_stored_rows(work / "decoded_records"):
        assert base64.b64decode(row["data"]).decode() == row["output_json"] + "\n"

    deliveries.dead_letter_replay(spark, input_dir, settings)
    assert read_stored_values(work / "delivery_lake", "data") == ["{}"]
    assert read_stored_values(work / "unresolved_records", "data") == [
        row["data"] for row in records[1:]
    ]


def test_dead_letter_replay_handles_record_with_many_lines(
    spark, given, settings, work
):
    input_dir = given(delivery_records=[delivery(1, to_json_lines(*[alert()] * 20000))])
    assert (
        deliveries.dead_letter_replay(spark, input_dir, settings)
        .first()
        .recovered_lines
        == 20000
    )
    assert table_row_counts(work)["delivery_lake"] == 20000


def test_landing_partitions_records_by_day(spark, given, settings, work, monkeypatch):
    monkeypatch.setattr(stages, "RECORDS_PER_FILE", 2)
    new_records = [record(n, "01-05-2026") for n in range(2)] + [
        record(2, "01-05-2026", checkIn={"at": 1})
    ]
    pages = [
        page(1, 1, [*new_records, record(3, "12-10-2025"), record(4, "someday")]),
        page(2, 1, [record(5)]),
        page(2, 2, None, status=500),
        page(3, 1, []),
    ]
    input_dir = given(attendance_pages=pages, attendance_landing=[landed(3)])
    attendance.attendance_land_pages(spark, input_dir, settings)

    for root in (work / "landed_records", work / "landed_records_json"):
        partitions = [file.parts[-4:-1] for file in list_live_files(root)]
        assert partitions == [("year=2026", "month=01", "day=05")] * 2
        assert read_stored_values(root, "school_id") == [1, 1, 1]
    assert read_stored_rows(work / "landed_records_json")[2]["extra_fields"] == {
        "checkin_at": "1"
    }
    assert read_stored_values(work / "rejected_records", "date") == ["someday"]
    assert read_stored_values(work / "failed_pulls", "page") == [1, 2]
    school_counts = {
        "schools": 3,
        "with_data": 1,
        "without_data": 1,
        "all_skipped": 0,
        "failed": 1,
    }
    assert reports(work, "landing") == [
        school_counts | {"new_records": 4, "skipped_records": 1}
    ]


def test_resume_retries_failed_school(spark, given, settings, next_day, data, work):
    input_dir = given(attendance_pages=[page(1, 1, [record(1)]), page(2, 1, "{cut")])
    attendance.attendance_resume_landing(spark, input_dir, settings)
    add_file(
        data,
        "attendance_pages",
        [page(school, 1, [record(9)], day=16) for school in (1, 2)],
    )
    ledger_df = attendance.attendance_resume_landing(spark, input_dir, next_day)
    assert sorted(ledger_df.select("school_id", "is_new").collect()) == [
        (1, False),
        (2, True),
    ]
    assert read_stored_values(work / "landed_records", "school_id") == [1, 2]


def test_resume_lands_pages_added_after_failed_run(
    spark, data, work, settings, break_table
):
    write_tables(data, {"attendance_pages": [page(1, 1, [record(1)])]})
    attendance.attendance_resume_landing(spark, str(data), settings)
    add_file(data, "attendance_pages", [page(2, 1, [record(2)])])
    break_table("fetch_ledger", times=1)
    with pytest.raises(ConnectionError):
        attendance.attendance_resume_landing(spark, str(data), settings)
    add_file(data, "attendance_pages", [page(3, 1, [record(3)])])
    attendance.attendance_resume_landing(spark, str(data), settings)
    assert read_stored_values(work / "landed_records", "school_id") == [1, 2, 3]
    assert read_stored_values(work / "fetch_ledger", "school_id") == [1, 2, 3]


def test_warehouse_load_handles_one_day_or_all_days(
    spark, given, settings, next_day, data, work
):
    input_dir = given(attendance_landing=[landed(1, on=10), landed(2, on=11)])
    day_df = attendance.attendance_warehouse_load(
        spark, input_dir, settings, day=date(2025, 12, 11)
    )
    assert [row.id for row in day_df.collect()] == [2]
    add_file(
        data,
        "attendance_landing",
        [landed(row_id, on=12, arrival=12) for row_id in (2, 3)],
    )
    attendance.attendance_warehouse_load(spark, input_dir, next_day)
    assert read_stored_values(work / "period_attendance", "id") == [1, 2, 3]
    partition_counts = {"2025-12-10": 1, "2025-12-12": 1}
    assert reports(work, "load")[-1] == {
        "rows_loaded": 2,
        "rows_by_partition": partition_counts,
    }


def test_warns_for_each_missing_day(spark, given, settings, work):
    days = range(9, 18)
    input_dir = given(
        period_attendance=[make_period_attendance_row(day, on=day) for day in days],
        attendance_landing=[landed(day, on=day) for day in days],
    )
    attendance.attendance_daily_end_to_end(spark, input_dir, settings)
    attendance.attendance_daily_run_check(spark, input_dir, settings)
    missing_days = [{"day": "2025-12-18"}, {"day": "2025-12-19"}]
    assert_same_rows(reports(work, "missing_day"), missing_days)
    assert_same_rows(reports(work, "no_partition"), missing_days)


def test_merge_rebuilds_nested_meeting_time(spark, given, settings, work):
    input_dir = given(
        attendance_history=[
            make_attendance_history_row(1),
            make_attendance_history_row(2),
        ],
        attendance_landing=[landed(1), landed(3)],
    )
    attendance.attendance_merge_latest(spark, input_dir, settings)
    assert reports(work, "merge") == [{"updated": 1, "inserted": 1}]
    inserted = next(
        row for row in read_stored_rows(work / "attendance_history") if row["id"] == 3
    )
    meeting_time = json.loads(inserted["meetingtime"])
    assert (meeting_time["sectionId"], meeting_time["teachers"]) == (50, ["Ada", "Bo"])
    assert inserted["createdon"] == at(1, 3)


def test_version_history_orders_late_arriving_version(
    spark, given, settings, next_day, data
):
    input_dir = given(
        attendance_history=[make_attendance_history_row(1)],
        attendance_landing=[landed(1, arrival=14)],
    )
    attendance.attendance_version_history(spark, input_dir, settings)
    add_file(
        data,
        "attendance_landing",
        [landed(1, arrival=19, modifiedon="2025-12-11T00:00:00Z")],
    )
    versions = rows_of(
        attendance.attendance_version_history(spark, input_dir, next_day)
    )
    assert len(versions) == 3
    assert_expected_rows("attendance_version_history", versions, data)


def test_change_feed_resumes_from_bookmark(
    spark, given, settings, next_day, data, work
):
    input_dir = given(attendance_landing=[landed(1), landed(2)])
    assert attendance.attendance_change_feed(spark, input_dir, settings).count() == 2
    next_batch = [
        landed(1, landed_at=at(19)),
        landed(2, arrival=19, attendancestatus="Absent"),
    ]
    add_file(data, "attendance_landing", next_batch)
    (change,) = attendance.attendance_change_feed(spark, input_dir, next_day).collect()
    assert (change.id, change.change_type, change.previous_status) == (
        2,
        "update",
        "Present",
    )
    bookmarks = read_stored_values(
        work / "attendance_feed_bookmarks", "processed_until"
    )
    assert bookmarks == [at(10, 17), at(19, 17)]


def test_complete_view_can_be_published_to_catalog(spark, given, settings):
    input_dir = given(
        attendance_history=[
            make_attendance_history_row(1),
            make_attendance_history_row(2, on=9),
        ],
        period_attendance=[make_period_attendance_row(3)],
    )
    attendance.attendance_complete_view(
        spark, input_dir, replace(settings, catalog_schema="school")
    )
    rows = (
        spark.newSession().table("school.attendance_complete").orderBy("id").collect()
    )
    assert [(row.origin, row.section_id) for row in rows] == [
        ("history", 50),
        ("api", None),
    ]


def test_distinct_estimates_are_accurate_beyond_sketch_capacity(spark, given, data):
    history = [
        make_attendance_history_row(n // 2, on=1 + n % 8, studentid=n % 40000)
        for n in range(120000)
    ]
    estimates_df = attendance.attendance_distinct_estimates(
        spark, given(attendance_history=history)
    )
    baseline = rows_of(estimates_df)
    models.attendance_distinct_estimates(baseline, data)
    add_file(data, "attendance_history", history[::-3])
    with_duplicates = rows_of(
        attendance.attendance_distinct_estimates(spark, str(data))
    )
    assert_same_rows([row | {"records": 120000} for row in with_duplicates], baseline)


def test_backfill_dry_run_reports_counts_without_inserting(
    spark, given, settings, work
):
    rows = [
        make_recruiting_row("raw", "applications", 1),
        make_recruiting_row("stream", "applications", 2),
    ]
    input_dir = given(recruiting_rows=rows)
    recruiting.recruiting_backfill_applications(
        spark, input_dir, settings, dry_run=True
    )
    (report,) = reports(work, "before")
    assert (report["raw_rows"], report["missing_rows"]) == (1, 1)
    assert report["stream_latest"] == "2025-12-06T02:00:00"
    assert read_stored_values(work / "recruiting_stream", "id") == [2]


def test_backfill_skips_table_with_column_mismatch(spark, given, settings, work):
    rows = [
        make_recruiting_row("raw", name, n, {"a": 1})
        for name in ("fits", "differs")
        for n in (1, 2)
    ]
    rows += [
        make_recruiting_row("stream", "fits", 1, {"a": 1}),
        make_recruiting_row("stream", "differs", 1, {"b": 1}),
    ]
    recruiting.recruiting_backfill_all_tables(
        spark, given(recruiting_rows=rows), settings
    )
    assert read_stored_values(work / "recruiting_stream", "table_name") == [
        "differs",
        "fits",
        "fits",
    ]
    assert reports(work, "table_failed") == [
        {"table_name": "differs", "error": "column_mismatch"}
    ]


def test_catalog_schemas_are_compared_and_backfilled(spark, work):
    table_queries = {
        "whole.jobs": "SELECT id, 'x' AS title FROM range(3)",
        "whole.offers": "SELECT id, 1 AS amount FROM range(2)",
        "whole.notes": "SELECT id FROM range(1)",
        "whole.keyless": "SELECT 1 AS number",
        "fed.jobs": "SELECT 'y' AS title, id FROM range(1)",
        "fed.offers": "SELECT id, '1' AS amount FROM range(1)",
        "fed.keyless": "SELECT 1 AS number",
    }
    for schema in ("whole", "fed", "pg_temp"):
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{work / schema}'")
    for name, query in table_queries.items():
        spark.sql(f"CREATE TABLE {name} USING parquet AS {query}")
    assert {"whole", "fed", "pg_temp"} & set(list_user_schemas(spark)) == {
        "whole",
        "fed",
    }
    tables_df = compare.list_tables(
        warehouse.read_catalog_rows(spark, ["fed"])
    ).orderBy("table_no")
    assert [row.field_columns for row in tables_df.collect()] == [["title"], ["amount"]]

    outcomes = warehouse.backfill_schema(spark, "whole", "fed").collect()
    assert [(row.table_name, row.status, row.inserted_rows) for row in outcomes] == [
        ("jobs", "backfilled", 2),
        ("keyless", "failed", 0),
        ("notes", "no_target", 0),
        ("offers", "column_mismatch", 0),
    ]
    assert [row.title for row in spark.table("fed.jobs").orderBy("id").collect()] == [
        "y",
        "x",
        "x",
    ]


def test_flattened_events_use_snake_case_or_original_names(
    spark, given, settings, work
):
    input_dir = given(webhook_requests=awkward.webhook_requests())
    recruiting.recruiting_flatten_events(spark, input_dir, settings)
    recruiting.recruiting_flatten_events(spark, input_dir, settings, snake_names=False)
    assert "payload_home_zip_code" in read_stored_rows(work / "recruiting_events")[0]
    assert (
        "payload_homeZIPCode" in read_stored_rows(work / "recruiting_events_as_sent")[0]
    )


def test_reports_warehouse_without_low_activity_hour(spark, given, settings, work):
    maintenance_window_report(
        spark, given(service_metrics=awkward.service_metrics()), settings
    )
    assert reports(work, "no_low_activity_hour") == [{"resource": "busy"}]


def test_flattens_all_keys_of_wide_and_deeply_nested_events(
    spark, given, settings, work
):
    def make_nested_json(depth):
        return (
            '{"top": 1, "a":'
            + '{"a":' * depth
            + "[" * depth
            + "]" * depth
            + "}" * (depth + 1)
        )

    wide_fields = dict.fromkeys(
        [*(f"k{n}" for n in range(1005)), "load", "request_id"], "x"
    )
    bodies = [wide_fields, make_nested_json(1100), make_nested_json(200_000)]
    requests = [
        make_request(n, body, "recruiting_webhook") for n, body in enumerate(bodies)
    ]
    cells_df = recruiting.recruiting_flatten_events(
        spark, given(webhook_requests=requests), settings
    )
    deep_fields = {"top": "1", "_".join("a" * 1101): "[" * 1100 + "]" * 1100}
    assert {
        row.column_name: row.value for row in cells_df.collect()
    } == wide_fields | deep_fields
    assert set(wide_fields | deep_fields) < set(
        read_stored_rows(work / "recruiting_events")[0]
    )
    assert read_stored_values(work / "unreadable_events", "body") == bodies[2:]


def test_landing_flattens_nested_fields_and_preserves_raw_values(
    spark, given, settings, work
):
    raw_record = """{"id": 1, "date": "12-15-2025", "minutesLate": 1.0, "a": {"b": {"c": {"D": true}}},
        "meetingTime": {"teacher": {"name": "Ada"}, "teachers": [{"z": 2.50, "a": 1}]}}"""
    nested_response = answer([record(2, meetingTime={"x": {"y": 1}})])
    pages = [page(1, 1, f"[7, {raw_record}]"), page(1, 2, nested_response)]
    attendance.attendance_land_pages(spark, given(attendance_pages=pages), settings)
    first, second = read_stored_rows(work / "landed_records")
    assert dict(first["extra_fields"]) == {
        "a_b_c_d": "true",
        "meetingtime_teacher_name": "Ada",
    }
    assert (first["record_no"], first["minuteslate"]) == (2, "1.0")
    assert first["meetingtime_teachers"] == '[{"z":2.50,"a":1}]'
    assert second["extra_fields"] == [("meetingtime_x_y", "1")]
