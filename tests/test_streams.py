"""Tests for the side outputs and failure handling of streaming jobs.

All requests, including their secrets and malformed bodies, are synthetic test data.
"""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from landfall.plans.alerts.jobs import alert_table_reload
from landfall.plans.alerts.staging import STAGING_SCHEMA
from landfall.schemas import NETWORK_ALERTS
from landfall.sources import tables
from landfall.sources.workspace import Workspace
from landfall.streaming import jobs, lake
from landfall.streaming.runner import get_active_streams
from tests.support.rows import (
    alert,
    to_json_lines,
    at,
    delivery,
    envelope,
    landed,
    make_request,
    sample,
    staged,
    make_bucket_object,
)
from tests.support.stored import (
    list_live_files,
    reports,
    read_stored_rows,
    read_stored_values,
)
from tests.support.tables import add_file

REQUESTS = [
    make_request(1, alert()),
    make_request(2, {"hello": 1}, day=16),
    make_request(3, "{cut"),
]


def test_alert_is_archived_staged_and_loaded(spark, data, work, settings):
    add_file(data, "webhook_requests", REQUESTS)
    jobs.alert_webhook_ingest(spark, str(data), settings)

    alerts = read_stored_rows(work / "network_alerts")
    assert list(alerts[0])[:37] == NETWORK_ALERTS.names
    assert len({row["id"] for row in alerts}) == 2
    for row in alerts:
        load_path, key = row["s3_raw_location"].split("#")
        archived_row = (
            spark.read.parquet(load_path).filter(f"object_key = '{key}'").first()
        )
        assert archived_row.content.decode() == row["payload_json"]
    assert read_stored_values(
        work / "rejected_requests/alert_webhook_ingest", "body"
    ) == ["{cut"]
    assert read_stored_values(
        work / "shape_reports/alert_webhook_ingest", "request_id"
    ) == ["r2"]

    files = list_live_files(work / "staged_alerts")
    assert [file.parts[-3:-1] for file in files] == [
        ("date=2025-12-15", "hour=12"),
        ("date=2025-12-16", "hour=12"),
    ]
    alert_table_reload(spark, str(work), settings)
    reloaded_alerts = read_stored_rows(work / "network_alerts")
    assert {
        tuple(row[name] for name in STAGING_SCHEMA.names) for row in reloaded_alerts
    } == {tuple(row[name] for name in STAGING_SCHEMA.names) for row in alerts}


def test_load_continues_when_archive_write_fails(
    spark, data, work, settings, break_table
):
    add_file(data, "webhook_requests", REQUESTS)
    break_table("raw_archive", times=9)
    assert jobs.alert_webhook_ingest(spark, str(data), settings).count() == 2
    assert [
        row["s3_raw_location"] for row in read_stored_rows(work / "network_alerts")
    ] == [None, None]
    assert reports(work, "archive_failed") == [{"error": "raw_archive is down"}]


def test_load_aborts_when_staging_write_fails(spark, data, work, settings, break_table):
    add_file(data, "webhook_requests", REQUESTS)
    break_table("staged_alerts", times=9)
    with pytest.raises(StreamingQueryException, match="staged_alerts is down"):
        jobs.alert_webhook_ingest(spark, str(data), replace(settings, write_attempts=1))
    assert read_stored_rows(work / "network_alerts") == []


def test_hook_controls_loaded_and_forwarded_rows(spark, data, work, settings):
    def filter_and_mark_reviewed(df):
        return df.filter("label IS NOT NULL").replace(
            "staging", "reviewed", "environment"
        )

    for _ in range(2):
        add_file(data, "webhook_requests", REQUESTS)
        staging_settings = replace(settings, environment="staging")
        loaded_df = jobs.generic_webhook_ingest(
            spark, str(data), staging_settings, hook=filter_and_mark_reviewed
        )
    assert [row.lambda_request_id for row in loaded_df.collect()] == ["r1"]
    (forwarded_row,) = read_stored_rows(work / "forwarded_envelopes")
    assert (forwarded_row["environment"], forwarded_row["payload"]) == (
        "reviewed",
        alert(),
    )
    assert read_stored_values(
        work / "raw_archive/generic_webhook_ingest", "object_key"
    ) == [
        "raw/2025-12-15-12-01-00-r1.json",
        "raw/2025-12-16-12-02-00-r2.json",
    ]


def test_failed_queue_write_is_retried(spark, data, work, settings, break_table):
    requests = [
        make_request(1, None, "recruiting_webhook"),
        make_request(2, " ", "recruiting_webhook"),
    ]
    add_file(data, "webhook_requests", requests)
    break_table("recruiting_queue", times=2)
    jobs.recruiting_webhook_queue(spark, str(data), settings)
    assert [run["status"] for run in reports(work, "runs")] == [
        "failed",
        "failed",
        "succeeded",
    ]
    assert read_stored_values(work / "recruiting_queue", "request_id") == ["r1"]
    assert read_stored_values(
        work / "rejected_requests/recruiting_webhook_queue", "body"
    ) == [" "]


def test_secrets_are_not_persisted(spark, data, work, settings):
    # These secrets are dummy test values.
    bodies = [
        alert(sharedSecret="hush-right"),
        alert(sharedSecret="hush-wrong"),
        '{"s":"hush-',
    ]
    add_file(
        data,
        "webhook_requests",
        [make_request(n, body) for n, body in enumerate(bodies)],
    )
    auth_settings = replace(settings, accepted_secrets=("hush-right",))
    jobs.alert_secret_check_stream(spark, str(data), auth_settings)
    accepted_rows = read_stored_rows(work / "authenticated_alerts")
    rejected_rows = read_stored_rows(work / "refused_alerts")
    assert (len(accepted_rows), len(rejected_rows)) == (1, 2)
    assert "hush" not in repr(
        [accepted_rows, rejected_rows, reports(work, "runs"), auth_settings]
    )


def test_staging_load_logs_runs_and_errors(spark, data, work, settings, break_table):
    first_object = make_bucket_object(
        "copy-job/a", to_json_lines(staged(), "{cut", staged(condition_id="x"))
    )
    add_file(data, "bucket_objects", [first_object])
    jobs.alert_staging_autoload(spark, str(data), settings)
    errors = read_stored_rows(work / "alert_load_errors")
    assert sorted(
        (row["line_no"], row["column_name"], row["reason"]) for row in errors
    ) == [
        (2, "", "bad_line"),
        (3, "condition_id", "bad_value"),
    ]

    add_file(
        data,
        "bucket_objects",
        [first_object, make_bucket_object("copy-job/b", to_json_lines(staged()))],
    )
    break_table("network_alerts", times=1)
    assert jobs.alert_staging_autoload(spark, str(data), settings).count() == 3
    runs = (
        jobs.staging_load_history(spark, str(data), settings).orderBy("place").collect()
    )
    assert [
        (run.status, run.files_loaded, run.rows_loaded, run.error_message)
        for run in runs
    ] == [
        ("succeeded", 1, 1, None),
        ("failed", None, None, "network_alerts is down"),
        ("succeeded", 1, 2, None),
    ]


def test_new_file_is_read_regardless_of_modification_time(spark, data, settings):
    add_file(data, "webhook_requests", [make_request(1, "[]")])
    jobs.unknown_schema_stream(spark, str(data), settings)
    existing_paths = set(data.rglob("*"))
    add_file(data, "webhook_requests", [make_request(2, "[]")])
    (late_file,) = set(data.rglob("*")) - existing_paths
    os.utime(late_file, (0, 0))
    assert jobs.unknown_schema_stream(spark, str(data), settings).count() == 2


def test_lake_stream_writes_gzip_backup_and_error_records(spark, data, work, settings):
    indented_json = json.dumps(envelope(alert()), indent=2).encode()
    add_file(data, "delivery_records", [delivery(1, indented_json), delivery(2, "!")])
    jobs.delivery_lake_stream(spark, str(data), settings)
    assert {file.suffix for file in list_live_files(work / "lake_backup")} == {".gz"}
    assert read_stored_rows(work / "lake_backup") == [envelope(alert())]
    assert read_stored_rows(work / "delivery_errors/delivery_lake_stream") == [
        delivery(2, "!")
    ]
    assert reports(work, "runs")[0]["counts"] == {"Ok": 1, "ProcessingFailed": 1}


def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, data, work, settings
):
    files_per_run = []
    for index, alert_data in enumerate(
        [{"Speed": 1}, {"load": "red", "record_id": "own"}]
    ):
        payload = to_json_lines(envelope(alert(alertData=alert_data)))
        add_file(data, "delivery_records", [delivery(index, payload)])
        jobs.lake_schema_evolution(spark, str(data), settings)
        files_per_run.append(set(list_live_files(work / "alert_fields")))
    assert files_per_run[0] < files_per_run[1]
    evolved_df = lake.evolving_table(Workspace(spark, "test", settings)).read()
    rows = (
        evolved_df.select("_record_id", "speed", "load", "record_id")
        .orderBy("_record_id")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ("d0", "1", None, None),
        ("d1", None, "red", "own"),
    ]


def test_late_samples_are_aggregated_after_compaction(
    spark, data, work, settings, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    for value in (1.0, None, 2.0, 6.0):
        add_file(data, "service_metrics", [sample("function", "Errors", at(1), value)])
    datapoints_df = jobs.metric_windows_stream(
        spark, str(data), replace(settings, max_batch_bytes=1)
    )
    assert [
        (row.samples, row.total, row.average) for row in datapoints_df.collect()
    ] == [(3, 9.0, 3.0)]
    assert len(read_stored_rows(work / "metric_datapoints")) == 1


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        (jobs.alert_threshold_stream, "alert_webhook", "notifications"),
        (jobs.recruiting_queue_load, "recruiting_webhook", "recruiting_applications"),
    ],
)
def test_continuous_stream_picks_up_new_files(
    spark, data, work, settings, job, source, table
):
    def send_request(number):
        body = alert(alertLevel="critical", payload={"application": {"id": number}})
        add_file(data, "webhook_requests", [make_request(number, body, source)])

    def wait_for(request_ids):
        deadline = time.monotonic() + 120
        while read_stored_values(work / table, "request_id") != request_ids:
            assert not job_future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    send_request(1)
    continuous_settings = replace(settings, continuous=True, trigger_seconds=1)
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job, spark, str(data), continuous_settings)
        try:
            wait_for(["r1"])
            send_request(2)
            wait_for(["r1", "r2"])
        finally:
            for stream in get_active_streams()[:1]:
                stream.stop()
    assert get_active_streams() == []


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            jobs.alert_dedup_stream,
            "webhook_requests",
            lambda n: make_request(n, alert(str(n))),
        ),
        (jobs.attendance_upsert_stream, "attendance_landing", landed),
    ],
)
def test_micro_batch_does_not_scan_stored_tables_or_change_spark_conf(
    spark, data, settings, monkeypatch, job, table, row
):
    def guarded_scan(*args, original_scan=tables.StoredTable.scan):
        assert not get_active_streams()
        return original_scan(*args)

    monkeypatch.setattr(tables.StoredTable, "scan", guarded_scan)
    monkeypatch.setattr(spark.conf, "set", pytest.fail)
    for batch_index in range(4):
        add_file(data, table, [row(0), row(batch_index)])
    assert job(spark, str(data), replace(settings, max_batch_bytes=1)).count() == 4
