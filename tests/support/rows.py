"""Builders for input rows. All names, secrets and addresses are synthetic test data."""

import base64
import json
from datetime import datetime

ABSENT = object()


def at(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0
) -> datetime:
    """Return a timestamp in December 2025, the month covered by the default settings."""
    return datetime(2025, 12, day, hour, minute, second, micro)


def changed(document: dict, **changes: object) -> dict:
    return {
        key: value for key, value in (document | changes).items() if value is not ABSENT
    }


def as_text(document: object) -> str | None:
    if document is None or isinstance(document, str):
        return document
    return json.dumps(document, ensure_ascii=False)


def to_json_lines(*documents: object, end: str = "\n") -> bytes:
    return "".join(as_text(document) + end for document in documents).encode()


def trigger(
    value: object = 18.5, trigger_type: object = "temperature", **changes: object
) -> dict:
    reading = {
        "ts": 1765800000.1234,
        "type": trigger_type,
        "nodeId": 3,
        "sensorValue": value,
    }
    return {"conditionId": 9, "trigger": changed(reading, **changes)}


def alert(alert_id: object = "1", triggers: object = None, **changes: object) -> dict:
    alert_data = {
        "alertConfigId": 7,
        "alertConfigName": "Rule",
        "startedAlerting": True,
    }
    payload = {
        "version": "0.1",
        "sharedSecret": "example-secret-a",
        "sentAt": "2025-12-15T12:00:01.5Z",
        "organizationId": "1",
        "organizationName": "Org",
        "networkId": "N1",
        "networkName": "North",
        "networkTags": ["a", "é"],
        "deviceSerial": "D-1",
        "deviceName": "Rack",
        "deviceModel": "M1",
        "alertId": alert_id,
        "alertType": "Sensor change",
        "alertLevel": "informational",
        "occurredAt": "2025-12-15T12:00:00Z",
        "alertData": changed(
            alert_data, triggerData=[trigger()] if triggers is None else triggers
        ),
    }
    return changed(payload, **changes)


def envelope(payload: object, **changes: object) -> dict:
    metadata = {
        "timestamp": "2025-12-15T12:00:02",
        "source": "hook",
        "lambda_request_id": "q",
    }
    return changed(metadata | {"environment": "test", "payload": payload}, **changes)


def staged(**changes: object) -> dict:
    defaults = {
        "timestamp": "2025-12-15T12:00:02Z",
        "source": "alert_webhook",
        "lambda_request_id": "q",
        "payload": alert(),
        "network_tags": '["a"]',
        "device_name": "Rack",
        "alert_type": "Sensor change",
        "occurred_at": "2025-12-15T12:00:00Z",
        "started_alerting": True,
        "condition_id": 9,
        "trigger_sensor_value": 18.5,
    }
    return changed(defaults, **changes)


def make_request(
    index: int, body: object, source: str = "alert_webhook", day: int = 15
) -> dict:
    received_at = at(day, 12, index % 60, micro=index % 3 * 120)
    return dict(
        request_id=f"r{index}",
        received_at=received_at,
        source=source,
        body=as_text(body),
    )


def make_bucket_object(
    key: str, content: bytes, last_modified: datetime = at(15, 12)
) -> dict:
    return {"object_key": key, "last_modified": last_modified, "content": content}


def delivery(index: int, data: bytes | str | None) -> dict:
    """Build a delivery record. Bytes are base64-encoded; strings are treated as already encoded."""
    encoded = base64.b64encode(data).decode() if isinstance(data, bytes) else data
    arrived_at = at(15, index % 24, micro=index % 2 * 120000)
    return {
        "record_id": f"d{index}",
        "batch_id": index // 5,
        "arrived_at": arrived_at,
        "data": encoded,
    }


def record(record_id: object, date: object = "12-15-2025", **changes: object) -> dict:
    meeting = {
        "id": 5,
        "sectionId": 50,
        "roomNumber": "101",
        "teachers": ["Ada", "𠮷 Bo"],
    }
    fields = {"id": record_id, "date": date, "studentId": 40, "meetingTime": meeting}
    details = {
        "attendanceStatus": "Present",
        "isLocked": False,
        "minutesLate": 0,
        "comment": None,
    }
    return changed(
        fields | details | {"modifiedOn": "2025-12-15T16:00:00.25Z"}, **changes
    )


def answer(records: object, **paging: object) -> dict:
    return {"periodAttendanceList": records, "pagingInfo": paging}


def page(
    school_id: int | None,
    page_number: int,
    body: object,
    day: int = 15,
    status: int = 200,
) -> dict:
    request = {
        "school_id": school_id,
        "run_at": at(day, 17),
        "page": page_number,
        "page_size": 2,
    }
    return request | {"http_status": status, "body": as_text(body)}


def landed(record_id: int, on: int = 10, arrival: int = 10, **changes: object) -> dict:
    row = {
        "id": record_id,
        "date": f"12-{on:02d}-2025",
        "studentid": 40,
        "meetingtime_sectionid": 50,
        "meetingtime_teachers": "['Ada', 'Bo']",
        "attendancestatus": "Present",
        "createdon": "2025-12-01 03:00:00",
        "modifiedon": f"2025-12-{arrival:02d}T08:00:00Z",
    }
    metadata = {
        "schoolid": 1,
        "landed_at": at(arrival, 17),
        "year": 2025,
        "month": 12,
        "day": on,
    }
    return row | metadata | changes


def make_period_attendance_row(record_id: int, on: int = 10, **changes: object) -> dict:
    row = {"id": record_id, "attendance_date": at(on).date(), "student_id": 40}
    return (
        row
        | {"attendance_status": "Present", "year": 2025, "month": 12, "day": on}
        | changes
    )


def make_attendance_history_row(record_id: int, on: int = 8, **changes: object) -> dict:
    row = {
        "id": record_id,
        "date": at(on).date(),
        "studentid": 40,
        "attendancestatus": "Present",
    }
    meeting = '{"sectionId": 50, "roomNumber": "101"}'
    return (
        row | {"meetingtime": meeting, "modifiedon": at(on, 8), "schoolid": 1} | changes
    )


def make_recruiting_row(
    schema: str, table: str, row_id: int, fields: object = "{}", **changes: object
) -> dict:
    row = {
        "id": row_id,
        "schema_name": schema,
        "table_name": table,
        "fields": as_text(fields),
    }
    return row | {"created_at": at(6, row_id % 24)} | changes


def sample(
    service: str, metric: str, ts: datetime, value: float | None, resource: str = "x"
) -> dict:
    return {
        "resource": resource,
        "service": service,
        "metric": metric,
        "ts": ts,
        "value": value,
    }
