"""Pure-Python reference models for validating jobs whose results can't be expressed in SQL.

Each check takes a job's output rows and its input folder. JSON is compared by value, not as text.
"""

import base64
import binascii
import gzip
import hashlib
import json
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

from landfall.schemas import ALERT_METADATA, ALERT_PAYLOAD, ALERT_TEXT_LENGTHS
from tests.support.tables import Rows, assert_same_rows, read_rows

INVALID = object()
BLANKS = " \t\r\n"
ISO_TIME = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)?", re.A
)


def parse(text: str | None) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def canonical_json(value: object) -> str | None:
    """Serialize a JSON value so that equal values produce identical strings."""

    def normalize_number(text: str) -> int | float:
        return int(float(text)) if float(text).is_integer() else float(text)

    if value is None:
        return None
    return json.dumps(
        json.loads(json.dumps(value), parse_float=normalize_number), sort_keys=True
    )


def respelt(rows: Rows, *columns: str) -> Rows:
    return [
        row
        | {name: canonical_json(json.loads(row[name] or "null")) for name in columns}
        for row in rows
    ]


def get_nested(value: object, *steps: str | int) -> object:
    for step in steps:
        is_indexable = (
            isinstance(value, list) and value if step == 0 else isinstance(value, dict)
        )
        value = (value[0] if step == 0 else value.get(step)) if is_indexable else None
    return value


def to_text(value: object) -> str | None:
    if isinstance(value, bool | int | float):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def to_time(value: object) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(ISO_TIME.fullmatch(value)[0])
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def to_bigint(value: object) -> int | None:
    if re.fullmatch(r"-?[\d.]+[eE][-+]?\d+", to_text(value) or ""):
        value = f"{Decimal(to_text(value)):f}"
    int_match = re.fullmatch(r"(-?\d+)(\.0*)?", to_text(value) or "")
    return (
        int(int_match[1])
        if int_match and -(2**63) <= int(int_match[1]) < 2**63
        else None
    )


def to_double(value: object) -> float | None:
    is_number = re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", to_text(value) or "")
    return float(value) if is_number else None


CONVERSIONS = {
    "string": to_text,
    "timestamp_ntz": to_time,
    "bigint": to_bigint,
    "double": to_double,
    "boolean": lambda value: {"true": True, "false": False}.get(to_text(value)),
}
SHOWN = {
    column.name: CONVERSIONS[column.dataType.simpleString()]
    for column in ALERT_PAYLOAD
    if column.name != "shared_secret"
}


def compact(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def alert_columns(payload: dict) -> dict:
    first_trigger = get_nested(payload, "alertData", "triggerData", 0)
    columns = {}
    for name, convert in SHOWN.items():
        key = re.sub(
            "_(.)", lambda match: match[1].upper(), name.removeprefix("trigger_")
        )
        if name.endswith("_tags"):
            tags = [] if payload.get(key) is None else payload[key]
            columns[name] = compact(tags) if isinstance(tags, list) else None
        elif name.startswith("trigger_"):
            columns[name] = convert(get_nested(first_trigger, "trigger", key))
        elif name.startswith(("alert_config", "started")):
            columns[name] = convert(get_nested(payload, "alertData", key))
        else:
            columns[name] = convert(
                get_nested(first_trigger if name == "condition_id" else payload, key)
            )
    return columns


def utf8(data: bytes | None) -> str | None:
    try:
        return None if data is None else data.decode()
    except UnicodeDecodeError:
        return None


def try_decompress(data: bytes) -> bytes | None:
    try:
        return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else None
    except (OSError, EOFError, zlib.error):
        return None


def read_json_lines(
    folder: Path, prefix: str, packed: bool = False
) -> Iterator[tuple[dict, dict]]:
    """Yield ``(location, record)`` for each JSON object in the files under a key prefix."""
    for file in read_rows(folder, "bucket_objects"):
        if file["object_key"].startswith(prefix):
            text = (
                utf8(try_decompress(file["content"]) if packed else file["content"])
                or ""
            )
            for line_no, record in enumerate(map(parse, text.split("\n")), 1):
                if isinstance(record, dict):
                    yield {"object_key": file["object_key"], "line_no": line_no}, record


def archived(folder: Path) -> Iterator[tuple[dict, dict]]:
    for location, record in read_json_lines(folder, "webhook-data/"):
        yield location, (
            record["payload"] if isinstance(record.get("payload"), dict) else record
        )


def requests(folder: Path, source: str | None = None) -> Rows:
    requests_by_id = {
        row["request_id"]: row for row in read_rows(folder, "webhook_requests")
    }
    return [row for row in requests_by_id.values() if source in (None, row["source"])]


def read_delivery_records(folder: Path) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each deduplicated delivery record with its base64-decoded data (None if invalid)."""
    for row in {
        row["record_id"]: row for row in read_rows(folder, "delivery_records")
    }.values():
        try:
            yield row, base64.b64decode(re.sub(r"\s", "", row["data"]), validate=True)
        except (TypeError, binascii.Error):
            yield row, None


def alert_history_load(rows: Rows, folder: Path) -> None:
    metadata = {"source": "alert_webhook_historical", "environment": "production"}
    expected = [
        location
        | metadata
        | alert_columns(payload)
        | {"payload_json": canonical_json(payload)}
        for location, payload in archived(folder)
    ]
    assert_same_rows(respelt(rows, "payload_json"), expected)


def history_sample_payloads(rows: Rows, folder: Path) -> None:
    first_by_type = {}
    for location, payload in sorted(
        archived(folder), key=lambda entry: list(entry[0].values())
    ):
        raw_type = payload.get("alertType")
        name = (
            "unknown"
            if raw_type is None
            else raw_type if isinstance(raw_type, str) else compact(raw_type)
        )
        first_by_type.setdefault(
            name,
            {"alert_type": name, **location, "payload_json": canonical_json(payload)},
        )
    assert_same_rows(respelt(rows, "payload_json"), first_by_type.values())


def history_sampled_profile(rows: Rows, folder: Path) -> None:
    payloads = [payload for _, payload in archived(folder)]
    counts = Counter(key for payload in payloads for key in payload)
    exact_pcts = {key: 100 * count / len(payloads) for key, count in counts.items()}
    estimates = {row["field"]: row["present_pct"] for row in rows}
    assert (
        {key for key in exact_pcts if exact_pcts[key] > 5}
        <= set(estimates)
        <= set(exact_pcts)
    )
    assert all(
        abs(pct - exact_pcts[key]) <= 5 and 0 <= pct <= 100
        for key, pct in estimates.items()
    )


def alert_backup_load(rows: Rows, folder: Path) -> None:
    records = list(read_json_lines(folder, "backup/", packed=True))
    totals = {"total_rows": len(read_rows(folder, "network_alerts")) + len(records)}
    columns = [
        "lambda_request_id",
        "network_name",
        "device_serial",
        "device_name",
        "alert_id",
    ]
    columns += ["alert_type", "occurred_at", "started_alerting"]
    columns += ["trigger_type", "trigger_sensor_value"]
    expected = [
        location
        | {name: SHOWN.get(name, to_text)(record.get(name)) for name in columns}
        | totals
        for location, record in records
    ]
    assert_same_rows(rows, expected)


def check_and_drop_ids(rows: Rows) -> Rows:
    assert len({row["id"] for row in rows} - {None}) == len(rows)
    return [
        {name: value for name, value in row.items() if name != "id"} for row in rows
    ]


def alert_staging_autoload(rows: Rows, folder: Path) -> None:
    def coerce_to_schema(name: str, raw_value: object) -> object:
        is_tag_list = name.endswith("_tags") and isinstance(raw_value, list)
        value = (
            compact(raw_value) if is_tag_list else SHOWN.get(name, to_text)(raw_value)
        )
        if isinstance(value, str):
            return value[: ALERT_TEXT_LENGTHS[name]] if value.strip(BLANKS) else None
        return value

    expected = [
        location
        | {
            name: coerce_to_schema(name, record.get(name))
            for name in [*ALERT_METADATA.names, *SHOWN]
        }
        | {"payload_json": canonical_json(record.get("payload"))}
        for location, record in read_json_lines(folder, "copy-job/")
    ]
    assert_same_rows(respelt(check_and_drop_ids(rows), "payload_json"), expected)


def staging_load_history(rows: Rows, folder: Path) -> None:
    assert [(row["status"], row["job_state"]) for row in rows] == [
        ("succeeded", "healthy")
    ]
    assert rows[0]["rows_loaded"] == len(list(read_json_lines(folder, "copy-job/")))
    duration = rows[0]["ended_at"] - rows[0]["started_at"]
    assert rows[0]["duration_seconds"] == duration.total_seconds() > 0


def generic_webhook_ingest(rows: Rows, folder: Path) -> None:
    expected = []
    for row in requests(folder):
        body = parse(row["body"] or "{}")
        received_at = row["received_at"]
        if isinstance(body, dict):
            labels = [body.get("action"), body.get("alertType")]
            expected.append(
                {
                    "lambda_request_id": row["request_id"],
                    "timestamp": f"{received_at:%Y-%m-%dT%H:%M:%S.%fZ}",
                    "source": row["source"],
                    "environment": "production",
                    "raw_key": f"raw/{received_at:%Y-%m-%d-%H-%M-%S}-{row['request_id']}.json",
                    "label": next(
                        (label for label in labels if label and isinstance(label, str)),
                        None,
                    ),
                    "payload_json": canonical_json(body),
                }
            )
    assert_same_rows(respelt(check_and_drop_ids(rows), "payload_json"), expected)


def recruiting_webhook_queue(rows: Rows, folder: Path) -> None:
    expected = []
    for row in requests(folder, "recruiting_webhook"):
        body = parse(row["body"] or "{}")
        outcome = {"status_code": 500, "action": None, "message": None}
        if isinstance(body, dict):
            message = {
                "timestamp": f"{row['received_at']:%Y-%m-%dT%H:%M:%S.%fZ}",
                "source": "recruiting_webhook",
                "lambda_request_id": row["request_id"],
                "environment": "production",
                "payload": body,
            }
            action = body["action"] if isinstance(body.get("action"), str) else None
            outcome = {
                "status_code": 200,
                "action": action,
                "message": canonical_json(message),
            }
        expected.append({"request_id": row["request_id"], **outcome})
    assert_same_rows(respelt(rows, "message"), expected)


def alert_dedup_stream(rows: Rows, folder: Path) -> None:
    candidates = defaultdict(list)
    for row in requests(folder, "alert_webhook"):
        if isinstance(body := parse(row["body"]), dict):
            has_id = isinstance(body.get("alertId"), str) and body["alertId"]
            digest = hashlib.sha256(row["body"].encode()).hexdigest()
            dedup_key = f"id:{body['alertId']}" if has_id else f"body:{digest}"
            candidates[dedup_key].append((row["request_id"], row["received_at"]))
    assert sorted(row["dedup_key"] for row in rows) == sorted(candidates)
    assert all(
        (row["request_id"], row["received_at"]) in candidates[row["dedup_key"]]
        for row in rows
    )


def alert_secret_check_stream(rows: Rows, folder: Path) -> None:
    expected = []
    for row in requests(folder, "alert_webhook"):
        body, verdict = parse(row["body"]), "unreadable"
        if isinstance(body, dict):
            secret = body.pop("sharedSecret", None)
            # These are the dummy secrets used in the sample data.
            is_valid_secret = secret in ("example-secret-a", "example-secret-b")
            verdict = (
                "missing"
                if secret is None
                else "accepted" if is_valid_secret else "wrong"
            )
        expected.append(
            {
                "request_id": row["request_id"],
                "verdict": verdict,
                "network_id": to_text(get_nested(body, "networkId")),
                "payload_json": canonical_json(body) if verdict == "accepted" else None,
            }
        )
    assert_same_rows(respelt(rows, "payload_json"), expected)


def recruiting_flatten_events(rows: Rows, folder: Path) -> None:
    def to_snake_case(path: str) -> str:
        chars = []
        for prev_char, char, next_char in zip(" " + path, path, path[1:] + " "):
            follows_word = re.match("[a-z0-9]", prev_char)
            starts_word = chars and "a" <= next_char <= "z"
            is_word_boundary = "A" <= char <= "Z" and (follows_word or starts_word)
            chars.append(f"_{char}" if is_word_boundary else char)
        return "".join(chars).lower()

    def flatten(
        values: dict, raw_values: dict, path: list[str]
    ) -> Iterator[tuple[str, str | None]]:
        for key, value in values.items():
            if isinstance(value, dict):
                yield from flatten(value, raw_values[key], [*path, key])
            else:
                text = (
                    compact(value)
                    if isinstance(value, list)
                    else to_text(raw_values[key])
                )
                yield to_snake_case("_".join([*path, key])), text

    expected = []
    for row in requests(folder, "recruiting_webhook"):
        if isinstance(body := parse(row["body"]), dict):
            raw_values = json.loads(row["body"], parse_int=str, parse_float=str)
            for name, value in dict(flatten(body, raw_values, [])).items():
                expected.append(
                    dict(request_id=row["request_id"], column_name=name, value=value)
                )
    assert_same_rows(rows, expected)


def delivery_transform_records(rows: Rows, folder: Path) -> None:
    def decode_record(row: dict) -> dict:
        line = base64.b64decode(row["data"], validate=True).decode()
        assert line.endswith("\n") and not re.search("[\r\n]", line[:-1])
        return row | {"data": canonical_json([json.loads(line)])}

    expected = []
    for row, data in read_delivery_records(folder):
        value = parse(utf8(data))
        outcome = {"result": "ProcessingFailed", "data": row["data"]}
        if value is not INVALID:
            outcome = {"result": "Ok", "data": canonical_json([value])}
        expected.append(
            {"record_id": row["record_id"], "batch_id": row["batch_id"], **outcome}
        )
    assert_same_rows(
        [decode_record(row) if row["result"] == "Ok" else row for row in rows], expected
    )


delivery_transform_stream = delivery_transform_records


def delivery_decode_any(rows: Rows, folder: Path) -> None:
    def mask_processed_at(value: object) -> str | None:
        return canonical_json(
            value | {"processed_at": ""} if isinstance(value, dict) else value
        )

    expected = []
    for row, data in read_delivery_records(folder):
        encoding, text = "utf8", utf8(data)
        if data and data[:2] == b"\x1f\x8b":
            encoding = "gzip"
            text = utf8(try_decompress(data))
        elif data and text is None:
            encoding, text = "latin1", data.decode("latin-1")
        is_wrapped = parse(text) is INVALID
        output = mask_processed_at({"raw_data": text} if is_wrapped else parse(text))
        outcome = dict(
            encoding=encoding, wrapped=is_wrapped, decoded_text=text, output_json=output
        )
        if text is None:
            outcome = dict.fromkeys(outcome)
        result = "ProcessingFailed" if text is None else "Ok"
        expected.append({"record_id": row["record_id"], "result": result, **outcome})

    outputs = [json.loads(row["output_json"] or "null") for row in rows]
    assert all(
        to_time(output["processed_at"])
        for output in outputs
        if isinstance(output, dict)
    )
    actual = [
        row | {"output_json": mask_processed_at(output)}
        for row, output in zip(rows, outputs)
    ]
    assert_same_rows(actual, expected)


def delivery_compact_records(rows: Rows, folder: Path) -> None:
    def coalesce_text(*values: object) -> str:
        return next((text for text in map(to_text, values) if text is not None), "")

    expected = []
    for row, data in read_delivery_records(folder):
        if data and isinstance(
            envelope := parse(utf8(try_decompress(data) or data)), dict
        ):
            payload = envelope.get("payload")
            alert_data = get_nested(payload, "alertData")
            arrived_at = f"{row['arrived_at']:%Y-%m-%dT%H:%M:%S.%f}"
            expected.append(
                {
                    "record_id": row["record_id"],
                    "timestamp": coalesce_text(envelope.get("timestamp"), arrived_at),
                    "alert_type": coalesce_text(
                        get_nested(payload, "alertType"),
                        get_nested(alert_data, "alertType"),
                    ),
                    "organization_name": coalesce_text(
                        get_nested(payload, "organizationName")
                    ),
                    "network_name": coalesce_text(get_nested(payload, "networkName")),
                    "device_serial": coalesce_text(get_nested(payload, "deviceSerial")),
                    "alert_data": canonical_json(alert_data) or "{}",
                    "raw_payload": canonical_json(envelope),
                }
            )
    assert_same_rows(respelt(rows, "alert_data", "raw_payload"), expected)


def dead_letter_replay(rows: Rows, folder: Path) -> None:
    expected = []
    for row, data in read_delivery_records(folder):
        if parse(utf8(data)) is not INVALID:
            continue
        if data is None:
            reason, data = "bad_base64", b""
        elif data[:2] == b"\x1f\x8b":
            reason, data = "gzip", try_decompress(data) or b""
        elif utf8(data) is None:
            reason = "not_utf8"
        else:
            reason = "not_json" if utf8(data).strip(BLANKS) else "blank"
        lines = (utf8(data) or data.decode("latin-1")).split("\n")
        valid_flags = [
            isinstance(parse(line), dict) for line in lines if line.strip(BLANKS)
        ]
        expected.append(
            {
                "record_id": row["record_id"],
                "reason": reason,
                "recovered_lines": valid_flags.count(True),
                "bad_lines": valid_flags.count(False),
                "resolved": any(valid_flags) and all(valid_flags),
            }
        )
    assert_same_rows(rows, expected)


def alert_lag_percentiles(rows: Rows, folder: Path) -> None:
    lags_by_group = defaultdict(list)
    for alert in read_rows(folder, "network_alerts"):
        if alert["occurred_at"]:
            lag = alert["ingestion_timestamp"] - alert["occurred_at"]
            lags_by_group[alert["source"], alert["alert_type"]].append(
                lag.total_seconds()
            )
    assert len(rows) == len(lags_by_group)
    for row in rows:
        lags = sorted(lags_by_group.pop((row["source"], row["alert_type"])))
        assert row["records"] == len(lags)
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 1) / 100 * len(lags)), 1)
            max_rank = min(math.ceil((percentile + 1) / 100 * len(lags)) + 1, len(lags))
            assert (
                lags[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= lags[max_rank - 1]
            )


def attendance_distinct_estimates(rows: Rows, folder: Path) -> None:
    records_by_period = defaultdict(list, all=[])
    source_columns = {
        "attendance_history": ("date", "studentid"),
        "period_attendance": ("attendance_date", "student_id"),
    }
    for table, (date_col, student_col) in source_columns.items():
        for row in read_rows(folder, table):
            for period in ("all", f"{row[date_col]:%Y-%m}") if row[date_col] else ():
                records_by_period[period].append(
                    {"students": row[student_col], "record_ids": row["id"]}
                )
    assert sorted(row["period"] for row in rows) == sorted(records_by_period)
    for row in rows:
        assert row["records"] == len(records_by_period[row["period"]])
        for name in ("students", "record_ids"):
            exact_count = len(
                {record[name] for record in records_by_period[row["period"]]} - {None}
            )
            assert abs(row[name] - exact_count) <= 0.05 * exact_count
