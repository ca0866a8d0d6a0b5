"""Small input tables of edge-case rows.

All data is synthetic, and the malformed JSON, gzip and base64 values are intentional.
"""

import base64
import gzip
import json
from datetime import date, datetime, timedelta

from tests.support.rows import (
    ABSENT,
    alert,
    answer,
    to_json_lines,
    as_text,
    at,
    delivery,
    envelope,
    landed,
    page,
    make_attendance_history_row,
    record,
    make_request,
    sample,
    staged,
    make_bucket_object,
    make_recruiting_row,
    trigger,
    make_period_attendance_row,
)

# Local times that are nonexistent or ambiguous in the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
DST_OVERLAP_TIME = datetime(2025, 11, 2, 1, 30)

NON_OBJECT_BODIES = [
    "[1]",
    "17",
    '"ping"',
    "null",
    "true",
    '{"a":',
    "{} {}",
    "{}]",
    "{'a': 1}",
    "<html>",
]

PAYLOADS = [
    alert("1"),
    alert("1", sentAt="2025-12-15T12:05:00Z", alertLevel="critical"),
    alert("2", [trigger(21.12), trigger(40, "humidity")], alertLevel="critical"),
    alert("3", [trigger("21.125")], sharedSecret="example-secret-b"),
    alert("4", [trigger(21.111)], occurredAt="2025-12-15T23:30:00-05:00"),
    alert(
        "5",
        [trigger("n/a", nodeId="node-x", ts="soon")],
        occurredAt="2025-02-30T00:00:00Z",
    ),
    alert("6", [trigger(30, "Temperature", nodeId=2**63, ts=1e30)]),
    alert(
        "7",
        [None, trigger(30)],
        sharedSecret=None,
        networkTags=None,
        deviceTags="lobby",
    ),
    alert("8", ["text", trigger(30)], sharedSecret=ABSENT, deviceTags=["😀", 'q"\\']),
    alert(
        "9", [{"conditionId": "12", "trigger": None}], sharedSecret=5, organizationId=81
    ),
    alert(
        "10",
        [{"conditionId": 1.5, "trigger": "off"}],
        deviceName=" \t",
        networkName=" pad ",
    ),
    alert(
        "11",
        [],
        deviceName="é😀" * 150,
        version="0.1-and-more",
        sharedSecret="EXAMPLE-SECRET-A",
    ),
    alert(
        "12", {"trigger": {}}, deviceName="[1]", networkName="{brace", deviceModel=["M"]
    ),
    alert("13", ABSENT, deviceName={"x": 1}, deviceModel=True, deviceMac=12345678.5),
    alert(
        "",
        alertData={"Bytes": "1", "bytes": None, "up": None, "a.b `c`": [1], "${x}": 1},
    ),
    alert(
        "", alertData={"load": 2.0, "record_id": {"k": 1}, "": 0, "alertType": "Inner"}
    ),
    alert(
        None, alertData={"alertType": "Inner", "deviceSerial": "D-9"}, alertType=None
    ),
    alert(ABSENT, alertData=None, version=0.1, networkId=None),
    alert(14, alertData="none", version=0.1, networkId=ABSENT, deviceSerial=7),
    alert("15", alertData=[1], version="0.2", alertType=ABSENT, AlertType="Case"),
    alert(
        "16",
        alertData={"startedAlerting": "yes", "alertConfigId": "580000000000000001"},
    ),
    alert(
        "17",
        alertData={"startedAlerting": "false"},
        occurredAt=DST_GAP_TIME.isoformat(),
    ),
    {"hello": "there", "payload": "{}"},
    {},
]

EVENTS = [
    {
        "action": "hired",
        "payload": {"homeZIPCode": 1, "degree": {"Major": "arts", "none": {}}},
    },
    {
        "action": "",
        "alertType": "Other",
        "a": {"b": 1},
        "a_b": 2,
        "aB": None,
        "A": {"c": [{}]},
    },
    {"action": 7, "request_id": "own", "tags": ["é", {"z": 1, "a": None}], "ok": False},
    '{"price": 1.50, "big": 123456789012345678901234567890, "tiny": 1E-7, "": {"": "x"}}',
    json.dumps(
        {"action": "indented", "deep": {"a": {"b": {"c": {"dE": "é"}}}}}, indent=2
    ),
]


def gzip_compress(content: bytes) -> bytes:
    """Compress with a zero mtime in the gzip header so the output is deterministic."""
    return gzip.compress(content, mtime=0)


def webhook_requests() -> list[dict]:
    invalid_bodies = [None, "", " \n", *NON_OBJECT_BODIES]
    requests = [
        (body, "alert_webhook")
        for body in [*PAYLOADS, *PAYLOADS[14:19], *invalid_bodies]
    ]
    requests += [
        (json.dumps(alert("18"), indent=2).replace("\n", "\r\n"), "alert_webhook")
    ]
    requests += [(body, "recruiting_webhook") for body in [*EVENTS, *invalid_bodies]]
    app_bodies = [{"id": None, "timestamp": "", "type": "t"}, {"ID": 1}, None]
    requests += [(body, "app_webhook") for body in app_bodies]
    requests += [({"x": 1}, "other"), ("[]", "other"), (alert(), "Alert_Webhook")]
    rows = [make_request(i, body, source) for i, (body, source) in enumerate(requests)]
    return rows + rows[::4]


def _make_application_event(
    application_id: object, timestamp: str, **fields: object
) -> dict:
    event = {
        "action": "changed",
        "payload": {"application": {"id": application_id, **fields}},
    }
    return envelope(event, timestamp=timestamp)


def bucket_objects() -> list[dict]:
    staged_rows = [
        staged(),
        staged(),
        staged(
            device_name=" ",
            alert_type="é" * 300,
            organization_id=81,
            network_tags=["a", "é"],
        ),
        staged(condition_id="", trigger_sensor_value="19.5", started_alerting="false"),
        staged(payload=None, network_tags={"not": "a list"}),
        staged(
            condition_id="x",
            trigger_sensor_value="NaN",
            started_alerting=1,
            payload="text",
        ),
        staged(
            occurred_at="2025-12-15", sent_at=17, trigger_ts=[1], trigger_node_id=2**63
        ),
        staged(
            device_name=ABSENT, Device_Name="case", payload=ABSENT, alert_config_id=1.5
        ),
        staged(
            occurred_at="2025-12-16 01:00:00+02:00",
            device_name="{name}",
            payload=[1.0, "{"],
        ),
        {},
    ]
    latin1_line = '{"device_name": "é"}\n'.encode("latin-1")
    compressed = gzip_compress(to_json_lines(*staged_rows, "", "cut {"))
    indented_payloads = [json.dumps(payload, indent=2).encode() for payload in PAYLOADS]
    backfill_events = [
        _make_application_event(1, "2025-12-06T10:00:00Z", status="held"),
        _make_application_event(
            70, "2025-12-06T10:00:00Z", status="old", applied_at="2025-12-06T09:00:00Z"
        ),
        _make_application_event(
            70, "2025-12-06T06:00:00-05:00", status="new", candidate={"id": "8"}
        ),
        _make_application_event(71, "when?", status="unreadable"),
        _make_application_event(
            71, "2025-12-01T00:00:00", applied_at="2025-12-05T17:13:00Z", candidate=4
        ),
        _make_application_event(
            72, "when?", status="first", applied_at="2025-12-08T23:59:00.000001Z"
        ),
        _make_application_event(
            72, "when?", status=5, applied_at="2025-12-08T23:59:00Z"
        ),
        _make_application_event("73", "2025-12-06T10:00:00Z"),
        _make_application_event(74.5, "2025-12-06T10:00:00Z"),
        envelope({"action": "ping"}),
    ]
    return [
        make_bucket_object(
            "webhook-data/a/wrapped.json", to_json_lines("", *map(envelope, PAYLOADS))
        ),
        make_bucket_object(
            "webhook-data/a/Bare é.json", to_json_lines(*PAYLOADS, " ", end="\r\n")
        ),
        make_bucket_object(
            "webhook-data/b/odd",
            to_json_lines(*NON_OBJECT_BODIES, envelope([1]), envelope(None)),
        ),
        make_bucket_object(
            "webhook-data/b/unended.json.gz", as_text(alert(alertType=" x ")).encode()
        ),
        make_bucket_object(
            "webhook-data/b/latin.json", to_json_lines(alert()) + latin1_line
        ),
        make_bucket_object("webhook-data/b/empty.json", b""),
        make_bucket_object("webhook-data/../up//100%.json", b"\n\n", at(14)),
        make_bucket_object("webhook-data-old/a.json", to_json_lines(alert())),
        make_bucket_object("webhook-data", b"no folder"),
        make_bucket_object(
            "copy-job/a.json", to_json_lines(*staged_rows), at(15, 12, 5)
        ),
        make_bucket_object(
            "copy-job/b.json",
            to_json_lines("", *NON_OBJECT_BODIES[:3], staged()),
            at(15, 12, 4, 59),
        ),
        make_bucket_object("copy-job/c.json", latin1_line, at(12)),
        make_bucket_object("copy-job/d.json", b"", at(13)),
        make_bucket_object(
            "copy-job/e.json", to_json_lines("old {"), at(11, 23, 59, 59, 999999)
        ),
        make_bucket_object("backup/a.gz", compressed),
        make_bucket_object(
            "backup/two-members.gz", gzip_compress(to_json_lines(staged())) * 2
        ),
        make_bucket_object("backup/cut.gz", compressed[:-5]),
        make_bucket_object(
            "backup/latin.gz", gzip_compress(to_json_lines(staged()) + latin1_line)
        ),
        make_bucket_object("backup/plain.gz", to_json_lines(staged())),
        make_bucket_object("backup/empty.gz", b""),
        *(
            make_bucket_object(f"raw/{i}.json", content)
            for i, content in enumerate(indented_payloads)
        ),
        make_bucket_object(
            "raw/numbers", b'{"a": 1.0, "b": 1e2, "c": -0, "d": 100.00, "version": 1}'
        ),
        make_bucket_object("raw/0-list.json", b"[1]"),
        make_bucket_object("raw/0-latin.json", latin1_line),
        make_bucket_object(
            "recruiting-data/2025/12/05/00/a.json",
            to_json_lines(*backfill_events, "cut {"),
        ),
        make_bucket_object(
            "recruiting-data/2025/12/08/23/b.json",
            to_json_lines(_make_application_event(75, "when?")),
        ),
        make_bucket_object(
            "recruiting-data/2025/12/09/00/c.json",
            to_json_lines(_make_application_event(76, "when?")),
        ),
        make_bucket_object(
            "recruiting-data/2025/12/050/d.json",
            to_json_lines(_make_application_event(77, "when?")),
        ),
    ]


def delivery_records() -> list[dict]:
    line = to_json_lines(envelope(alert()))
    data = [
        *(to_json_lines(envelope(payload)) for payload in PAYLOADS),
        *(text.encode() for text in NON_OBJECT_BODIES),
        to_json_lines(alert(), end=" \r\n"),
        to_json_lines(envelope(alert(), timestamp=None, processed_at="before")),
        to_json_lines(envelope("text", timestamp=17, networkId="outer")),
        to_json_lines(
            envelope(alert()), "", envelope(alert("2", [trigger(), trigger(1)]))
        ),
        to_json_lines(envelope(alert()), "not json"),
        json.dumps(envelope(alert(n=10**30)), indent=1).encode(),
        b" { } ",
        gzip_compress(line),
        gzip_compress(line * 2 + b"[1]"),
        gzip_compress(line)[:-4],
        gzip_compress(b""),
        gzip_compress('{"a": "é"}'.encode("latin-1")),
        '{"a": "é"}\n'.encode("latin-1"),
        b"\xef\xbb\xbf{}",
        b" \n\t",
        b"",
        base64.encodebytes(line).decode(),
        "e30",
        "!!!!",
        None,
    ]
    rows = [delivery(i, value) for i, value in enumerate(data)]
    return rows + rows[::5]


def network_alerts() -> list[dict]:
    cutoff = at(12, 18)
    event_times = [
        None,
        cutoff,
        cutoff - timedelta(microseconds=1),
        at(12),
        at(25),
        at(25),
        at(6),
        at(5, 23),
    ]
    event_times += [
        DST_GAP_TIME,
        DST_OVERLAP_TIME,
        at(18, 9, 59, 59, 500000),
        at(18, 10),
        at(18, 10, 20),
    ]
    received_times = [
        "2025-12-19T00:00:00Z",
        "2025-12-18T19:30:00-05:00",
        "2025-12-19T01:00:00+02:00",
    ]
    received_times += ["2025-12-19 08:00:00.5", "2025-12-19", "9999", None]
    payloads = [*map(as_text, PAYLOADS), *NON_OBJECT_BODIES, None, ""]
    rows = [
        {
            "id": i * 7 - 100,
            "ingestion_timestamp": at(18, 10, i % 11, i % 2 * 59, i % 2 * 999999),
            "timestamp": received_times[i % len(received_times)],
            "source": ["alert_webhook", None][i % 9 == 0],
            "network_id": ["N1", "N1", None][i % 3],
            "device_serial": ["D-1", "D-1", "d-1", "D-1", None][i % 5],
            "device_name": ["Rack", "", " ", None][i % 4],
            "alert_id": ["", None, "a", "b", str(i), " "][i % 6],
            "alert_type": ["Sensor", "Sensor", "sensor", "Émoji", "😀", "Ｗide", None][
                i % 7
            ],
            "occurred_at": event_times[i % len(event_times)],
            "trigger_type": ["temperature", "temperature", "temperature ", None][
                i // 2 % 4
            ],
            "trigger_sensor_value": [21.111, 21.125, -17.775, None, 0.025, 21.12, 30.0][
                i % 7
            ],
        }
        for i in range(90)
    ]
    unpopulated_rows = [
        {
            "id": 1000 + i,
            "ingestion_timestamp": DST_OVERLAP_TIME,
            "version": "old",
            "payload_json": text,
        }
        for i, text in enumerate(payloads)
    ]
    populated_row = unpopulated_rows[0] | {
        "id": 2000,
        "device_name": "",
        "alert_type": "Kept",
    }
    return [*rows, *unpopulated_rows, populated_row]


def attendance_pages() -> list[dict]:
    edge_case_records = [
        record(
            20, comment='{"looks": "nested"}', checkIn={"kiosk": 1, "more": {"x": 1}}
        ),
        None,
        "text",
        record(21, "1-5-2025"),
        record(22, "02-30-2025"),
        record(23, None),
        record("24", studentId="41", attendanceStatus="Absent"),
        record(None, meetingTime=None),
        record(
            25,
            "12-16-2025",
            meetingTime={"teacher": {"id": 1}},
            attendanceStatus="Absent",
        ),
        record(25, "12-17-2025", meetingTime="none", studentId=None),
    ]
    rows = [
        page(
            1,
            1,
            answer([record(1, "12-10-2025"), record(11)], pageCount=2, totalCount=3),
        ),
        page(1, 2, answer([record(12), record(11)], pageCount=2, totalCount=3)),
        page(1, 3, answer([record(13)], pageCount=2)),
        page(
            1,
            1,
            answer([record(1, "12-10-2025"), record(2, "bad")], totalPages=1),
            day=16,
        ),
        page(2, 1, [record(14), record(15, "12-10-2025")]),
        page(2, 2, [record(11, attendanceStatus="Absent")]),
        page(
            3, 1, answer(edge_case_records, pageCount=None, totalPages=3, totalCount=5)
        ),
        page(3, 3, answer([record(26)], totalPages=3)),
        page(4, 1, answer([record(30)], pageCount=2)),
        page(4, 2, answer([record(31)], pageCount=2, totalCount=2), status=500),
        page(4, 1, answer([], totalCount=0), day=16),
        page(4, 1, answer([record(32)]), day=17),
        page(5, 1, '{"periodAttendanceList": [{"id": 40'),
        page(5, 1, None, day=16),
        page(6, 2, [record(50)]),
        page(7, 1, "17"),
        page(8, 1, answer(None)),
        page(8, 1, answer({"id": 1}), day=16),
        page(9, 1, " \n" + as_text([record(60), 5, [record(61)]])),
        page(10, 1, {"periodAttendanceList": [record(62)], "pagingInfo": "none"}),
        page(0, 1, [record(70)]),
        page(None, 1, [record(71)], day=18),
    ]
    return rows + rows[::3]


def attendance_landing() -> list[dict]:
    rows = [
        landed(1),
        landed(1, arrival=12, attendancestatus="Absent"),
        landed(
            1, arrival=13, modifiedon="2025-12-12T03:00:00-05:00", attendancestatus=None
        ),
        landed(
            1, arrival=14, modifiedon="2025-12-09T00:00:00", attendancestatus="Tardy"
        ),
        landed(2, date="bad"),
        landed(2, on=9, minuteslate=1),
        landed(2, on=9, minuteslate=None, attendancestatus="Tardy"),
        landed(3, on=12, modifiedon=None),
        landed(3, on=12, modifiedon="yesterday", date="12-1-2025"),
        landed(4, on=8, arrival=8, date=None),
        landed(5, on=15, arrival=9, landed_at=at(9)),
        landed(5, on=16, arrival=16, schoolid=2),
        landed(
            6, date="13-45-2025", month=13, day=145, modifiedon="2025-12-10T00:00:00Z"
        ),
        landed(7, date="01-02-2026", year=2026, month=1, day=2),
        landed(7, modifiedon=DST_GAP_TIME.isoformat()),
        *(
            landed(8, modifiedon=f"2025-12-10T08:{minute:02d}:00Z")
            for minute in range(0, 40, 3)
        ),
    ]
    return rows + rows[::3]


def period_attendance() -> list[dict]:
    return [
        make_period_attendance_row(1),
        make_period_attendance_row(1),
        make_period_attendance_row(
            1, on=1, attendance_status="Absent", modified_on=at(20)
        ),
        make_period_attendance_row(
            5, on=15, attendance_status="absent", student_id=None
        ),
        make_period_attendance_row(
            12, on=19, attendance_status="Absent", student_id=41
        ),
        make_period_attendance_row(90, attendance_date=None),
        make_period_attendance_row(
            91, attendance_date=date(2025, 11, 30), month=11, day=30
        ),
        make_period_attendance_row(92, on=20, attendance_status="Absent "),
    ]


def attendance_history() -> list[dict]:
    return [
        make_attendance_history_row(1),
        make_attendance_history_row(1),
        make_attendance_history_row(1, on=19, attendancestatus="Newer"),
        make_attendance_history_row(2, modifiedon=None, meetingtime=None),
        make_attendance_history_row(
            3, meetingtime='{"sectionId": "51", "roomNumber": 7, "periodTo": [1]}'
        ),
        make_attendance_history_row(
            4, attendancestatus="Zulu", meetingtime='{"sectionId": 5'
        ),
        make_attendance_history_row(
            80, on=9, meetingtime='{"sectionId": 52} x', modifiedon=at(18, 18)
        ),
        make_attendance_history_row(
            81, date=None, studentid=None, meetingtime='{"sectionId": 1.5}'
        ),
        make_attendance_history_row(
            82, date=DST_GAP_TIME.date(), modifiedon=DST_GAP_TIME, meetingtime="[]"
        ),
    ]


def recruiting_rows() -> list[dict]:
    fields = {"status": "active", "job_id": 1}
    rows = [
        *(
            make_recruiting_row("raw", "applications", row_id, fields)
            for row_id in (1, 2, 2, 3, 5, 6, 8)
        ),
        make_recruiting_row("raw", "applications", 4, None, created_at=None),
        make_recruiting_row(
            "stream",
            "applications",
            1,
            {"status": None, "job_id": "1"},
            applied_at=at(6),
        ),
        *(
            make_recruiting_row("stream", "applications", row_id, "[1]")
            for row_id in (5, 9, 9)
        ),
        make_recruiting_row("stream", "Applications", 70, {"é": True}),
        make_recruiting_row(
            "raw", "jobs", 1, {"name": "a", "Level": 1, "tags": [], "mixed": 1}
        ),
        make_recruiting_row("raw", "jobs", 2, {"Level": 1.5, "mixed": {}}),
        make_recruiting_row(
            "stream", "jobs", 1, {"name": "a", "level": 1, "mixed": False}
        ),
        make_recruiting_row("raw", "offers", 1, {"sum": 1}),
        make_recruiting_row("stream", "offers", 1, "{broken"),
        make_recruiting_row("raw", "notes", 1),
        *(
            make_recruiting_row(schema, "t", 1)
            for schema in ("pg", "pgx", "pg_temp", "PG_x", "")
        ),
        *(
            make_recruiting_row(schema, "t", 1)
            for schema in ("information_schema", "information_schema2")
        ),
    ]
    return rows


def service_metrics() -> list[dict]:
    times = [
        at(19, 15, 59),
        at(19, 16),
        at(19, 17),
        at(19, 17, 4),
        at(19, 17, 55),
        at(19, 18),
    ]
    series = [("function", "Duration"), ("function", "Errors"), ("function", "errors")]
    series += [
        ("delivery", "IncomingRecords"),
        ("delivery", "DeliveryToIceberg.Success"),
    ]
    rows = [
        sample(service, metric, time, value)
        for service, metric in series
        for i, time in enumerate(times)
        for value in (i + 0.1, i * 3.0, None)
    ]
    warehouse_times = [
        at(12, 17, 59),
        at(12, 18),
        at(13, 18),
        at(13, 18, 30),
        at(14, 2),
    ]
    for name, load in (("calm", 1.0), ("busy", 50.0)):
        for time in (*warehouse_times, at(14, 3), at(19, 18)):
            rows.append(
                sample(
                    "warehouse", "DatabaseConnections", time, load + time.minute, name
                )
            )
        rows += [
            sample("warehouse", "CPUUtilization", t, load, name)
            for t in (*warehouse_times, at(15))
        ]
    rows += [
        sample("warehouse", "NetworkReceiveThroughput", at(15, 7), 2.0**21, "calm")
    ]
    rows += [sample("delivery", "Other", DST_GAP_TIME, 1.0, "y")]
    rows += [sample("function", "", at(1), None, "z")]
    return rows + rows[::7]


def service_logs() -> list[dict]:
    messages = [
        None,
        "",
        "ERROR AccessDenied and NoSuchTable: SQS:SendMessage, status 5005000",
        "first line\n[ERROR] AttributeError: 'NoneType' object has no attribute 'get'",
        "error 200 request_id request_id é 2000",
        "SchemaEvolutionException InvalidRecordFormat AccessDenied",
        "ERRORS",
    ]
    one_day_ago_ms = 1766080800000
    rows = [
        {
            "event_id": i,
            "log_group": "/busy",
            "log_stream": "aBcDeFgH"[i % 8],
            "ts_ms": one_day_ago_ms - 2 + i // 10,
            "message": messages[i % len(messages)],
        }
        for i in range(70)
    ]
    quiet_group_rows = [
        row | {"event_id": 100 + row["event_id"], "log_group": "/quiet"}
        for row in rows[4:6]
    ]
    return [
        *rows,
        *quiet_group_rows,
        rows[0] | {"event_id": -1, "log_group": "", "ts_ms": -1},
    ]


def build_all_tables() -> dict[str, list[dict]]:
    return {
        "webhook_requests": webhook_requests(),
        "bucket_objects": bucket_objects(),
        "delivery_records": delivery_records(),
        "network_alerts": network_alerts(),
        "attendance_pages": attendance_pages(),
        "fetch_ledger": [
            {"school_id": 2, "completed_at": at(14), "records": 0},
            {"school_id": 99, "completed_at": at(14), "records": 5},
        ],
        "attendance_landing": attendance_landing(),
        "period_attendance": period_attendance(),
        "attendance_history": attendance_history(),
        "recruiting_rows": recruiting_rows(),
        "service_metrics": service_metrics(),
        "service_logs": service_logs(),
    }
