"""DuckDB SQL fragments shared by the ``expected`` modules, independent of the Spark code."""

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_iso_timestamp(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '{_ISO_TIMESTAMP_PATTERN}') THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{_ISO_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}')
            THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ))) END"""


def parse_month_day_year(text: str) -> str:
    padded_date = rf"regexp_extract({text}, '^\d\d-\d\d-\d{{4}}$')"
    return f"try_strptime({padded_date}, '%m-%d-%Y')::DATE"


def is_blank(text: str) -> str:
    return rf"regexp_full_match({text}, '[ \t\r\n]*')"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"


def try_parse_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END::JSON"


def try_parse_json_object(text: str) -> str:
    return (
        f"CASE WHEN json_type({try_parse_json(text)}) = 'OBJECT' THEN {text} END::JSON"
    )


def text_at(doc: str, path: str) -> str:
    is_scalar = f"json_type({doc}, '$.{path}') NOT IN ('OBJECT', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN {doc} ->> '$.{path}' END"


def string_at(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN {doc} ->> '$.{path}' END"


def integer_at(doc: str, path: str) -> str:
    return rf"try_cast(regexp_extract(({doc} -> '$.{path}')::VARCHAR, '^-?\d+$') AS BIGINT)"


def bigint_at(doc: str, path: str) -> str:
    integer = rf"try_cast(regexp_extract({doc} ->> '$.{path}', '^(-?\d+)(\.0)?$', 1) AS BIGINT)"
    scientific = (
        rf"try_cast(regexp_extract({doc} ->> '$.{path}', '^-?[\d.]+[eE].+') AS DOUBLE)"
    )
    return f"coalesce({integer}, CASE WHEN {scientific} % 1 = 0 THEN try_cast({scientific} AS BIGINT) END)"


def double_at(doc: str, path: str) -> str:
    return rf"try_cast(regexp_extract({doc} ->> '$.{path}', '^[-+.\deE]+$') AS DOUBLE)"


def boolean_at(doc: str, path: str) -> str:
    return (
        f"CASE {doc} ->> '$.{path}' WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def time_at(doc: str, path: str) -> str:
    return parse_iso_timestamp(f"({doc} ->> '$.{path}')")


def tags_at(doc: str, path: str) -> str:
    return f"""CASE coalesce(json_type({doc}, '$.{path}'), 'NULL')
        WHEN 'ARRAY' THEN ({doc} -> '$.{path}')::VARCHAR WHEN 'NULL' THEN '[]' END"""


def to_fahrenheit(celsius: str) -> str:
    return f"round(({celsius})::DECIMAL(30, 9) * 1.8 + 32, 2)::DOUBLE"


def explode_lines(relation: str, text: str) -> str:
    """Explode ``text`` into one row per line, adding ``line_no``, ``line`` and parsed ``doc``."""
    lines = f"string_split({text}, chr(10))"
    return f"""
        SELECT *, {try_parse_json_object("line")} AS doc
        FROM (SELECT *, unnest({lines}) AS line, generate_subscripts({lines}, 1)::INT AS line_no
              FROM {relation})"""


def read_folder_files(folder: str) -> str:
    """Select the files in a folder with their decoded ``text``, which is null for invalid UTF-8."""
    return f"""(
        SELECT object_key, last_modified, try(decode(content)) AS text
        FROM bucket_objects WHERE starts_with(object_key, '{folder}/'))"""


def read_folder_lines(folder: str) -> str:
    return explode_lines(read_folder_files(folder), "text")


def alert_columns(doc: str) -> dict[str, str]:
    """Return expressions for the alert table's payload columns, excluding the secret."""
    first_trigger = "alertData.triggerData[0]"
    return {
        "version": text_at(doc, "version"),
        "sent_at": time_at(doc, "sentAt"),
        "organization_id": text_at(doc, "organizationId"),
        "organization_name": text_at(doc, "organizationName"),
        "organization_url": text_at(doc, "organizationUrl"),
        "network_id": text_at(doc, "networkId"),
        "network_name": text_at(doc, "networkName"),
        "network_url": text_at(doc, "networkUrl"),
        "network_tags": tags_at(doc, "networkTags"),
        "device_serial": text_at(doc, "deviceSerial"),
        "device_mac": text_at(doc, "deviceMac"),
        "device_name": text_at(doc, "deviceName"),
        "device_url": text_at(doc, "deviceUrl"),
        "device_tags": tags_at(doc, "deviceTags"),
        "device_model": text_at(doc, "deviceModel"),
        "alert_id": text_at(doc, "alertId"),
        "alert_type": text_at(doc, "alertType"),
        "alert_type_id": text_at(doc, "alertTypeId"),
        "alert_level": text_at(doc, "alertLevel"),
        "occurred_at": time_at(doc, "occurredAt"),
        "alert_config_id": bigint_at(doc, "alertData.alertConfigId"),
        "alert_config_name": text_at(doc, "alertData.alertConfigName"),
        "started_alerting": boolean_at(doc, "alertData.startedAlerting"),
        "condition_id": bigint_at(doc, f"{first_trigger}.conditionId"),
        "trigger_ts": double_at(doc, f"{first_trigger}.trigger.ts"),
        "trigger_type": text_at(doc, f"{first_trigger}.trigger.type"),
        "trigger_node_id": bigint_at(doc, f"{first_trigger}.trigger.nodeId"),
        "trigger_sensor_value": double_at(doc, f"{first_trigger}.trigger.sensorValue"),
    }


def select_list(columns: dict[str, str]) -> str:
    return ",\n".join(f"{expr} AS {name}" for name, expr in columns.items())


# Deduplicated delivery records. ``text`` is null unless the data is padded base64-encoded UTF-8.
DECODED_RECORDS = r"""(
    SELECT DISTINCT *, try(decode(from_base64(regexp_replace(data, '\s', '', 'g')))) AS text
    FROM delivery_records)"""

# Attendance landing rows with the date and modification timestamp parsed.
LANDED_STATES = f"""(
    SELECT id, {parse_month_day_year("date")} AS date, studentid, attendancestatus, excusedstatus,
           minuteslate, minutesmissed, {parse_iso_timestamp("modifiedon")} AS modifiedon, landed_at
    FROM attendance_landing)"""

# Sort order that ranks the latest version of an attendance record first.
LATEST_STATE_ORDER = """modifiedon DESC NULLS LAST, landed_at DESC NULLS LAST, date DESC NULLS LAST,
    studentid DESC NULLS LAST, attendancestatus DESC NULLS LAST, excusedstatus DESC NULLS LAST,
    minuteslate DESC NULLS LAST, minutesmissed DESC NULLS LAST"""
