"""Input table schemas. All timestamps are UTC and stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Merge the schemas in ``parts``, followed by ``columns``, deduplicating by column name."""
    base_columns = {column.name: column.dataType for part in parts for column in part}
    return StructType(
        [StructField(name, dtype) for name, dtype in (base_columns | columns).items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# Identifies the load that wrote a row to a stored table.
LOAD_COLUMN = build_schema(load=TEXT)

WEBHOOK_REQUESTS = build_schema(
    request_id=TEXT, received_at=TIME, source=TEXT, body=TEXT
)
BUCKET_OBJECTS = build_schema(object_key=TEXT, last_modified=TIME, content=BYTES)
DELIVERY_RECORDS = build_schema(
    record_id=TEXT, batch_id=BIGINT, arrived_at=TIME, data=TEXT
)

ALERT_METADATA = build_schema(
    timestamp=TEXT,
    source=TEXT,
    lambda_request_id=TEXT,
    environment=TEXT,
    s3_raw_location=TEXT,
)
ALERT_HEADER = build_schema(
    version=TEXT,
    shared_secret=TEXT,
    sent_at=TIME,
    organization_id=TEXT,
    organization_name=TEXT,
    organization_url=TEXT,
    network_id=TEXT,
    network_name=TEXT,
    network_url=TEXT,
    network_tags=TEXT,
    device_serial=TEXT,
    device_mac=TEXT,
    device_name=TEXT,
    device_url=TEXT,
    device_tags=TEXT,
    device_model=TEXT,
    alert_id=TEXT,
    alert_type=TEXT,
    alert_type_id=TEXT,
    alert_level=TEXT,
    occurred_at=TIME,
)
ALERT_RULE = build_schema(
    alert_config_id=BIGINT, alert_config_name=TEXT, started_alerting=BOOLEAN
)
ALERT_TRIGGER = build_schema(
    condition_id=BIGINT,
    trigger_ts=DOUBLE,
    trigger_type=TEXT,
    trigger_node_id=BIGINT,
    trigger_sensor_value=DOUBLE,
)
ALERT_PAYLOAD = build_schema(ALERT_HEADER, ALERT_RULE, ALERT_TRIGGER)
NETWORK_ALERTS = build_schema(
    build_schema(id=BIGINT, ingestion_timestamp=TIME),
    ALERT_METADATA,
    ALERT_PAYLOAD,
    payload_json=TEXT,
)

# Maximum length, in characters, of each bounded string column in the alert table.
ALERT_TEXT_LENGTHS = {
    "timestamp": 50,
    "source": 50,
    "lambda_request_id": 100,
    "environment": 50,
    "s3_raw_location": 500,
    "version": 10,
    "shared_secret": 100,
    "organization_id": 50,
    "organization_name": 200,
    "organization_url": 500,
    "network_id": 100,
    "network_name": 200,
    "network_url": 500,
    "network_tags": 1000,
    "device_serial": 50,
    "device_mac": 50,
    "device_name": 200,
    "device_url": 500,
    "device_tags": 1000,
    "device_model": 50,
    "alert_id": 100,
    "alert_type": 200,
    "alert_type_id": 100,
    "alert_level": 50,
    "alert_config_name": 200,
    "trigger_type": 50,
}

# Attendance record fields, named exactly as the attendance service sends them.
RECORD_HEADER = build_schema(
    id=BIGINT, date=TEXT, studentId=BIGINT, meetingTimeId=BIGINT
)
RECORD_MEETING = build_schema(
    id=BIGINT,
    sectionId=BIGINT,
    roomNumber=TEXT,
    semesterNumbers=TEXT,
    bellScheduleDay=TEXT,
    periodFrom=TEXT,
    periodTo=TEXT,
    startTime=TEXT,
    endTime=TEXT,
    roomId=BIGINT,
    cycle=TEXT,
    teacher=TEXT,
    teachers=TEXT,
    markingPeriods=TEXT,
    semesterPattern=TEXT,
    friendlyName=TEXT,
)
RECORD_DETAILS = build_schema(
    attendanceReasonId=BIGINT,
    attendanceReason=TEXT,
    modality=TEXT,
    attendanceStatus=TEXT,
    excusedStatus=TEXT,
    isEarlyDismissal=BOOLEAN,
    earlyDismissalAttendanceReasonId=BIGINT,
    minutesLate=INT,
    minutesEarly=INT,
    minutesMissed=INT,
    actualMinutes=INT,
    potentialMinutes=INT,
    tardyTime=TEXT,
    dismissedTime=TEXT,
    comment=TEXT,
    isLocked=BOOLEAN,
    verified=BOOLEAN,
    createdBy=BIGINT,
    createdOn=TEXT,
    modifiedBy=BIGINT,
    modifiedOn=TEXT,
)


def _to_table_columns(
    fields: StructType, prefix: str = "", **type_overrides: DataType
) -> StructType:
    """Convert record fields to lowercase table columns, applying any prefix and type overrides."""
    return build_schema(
        **{
            prefix + f.name.lower(): type_overrides.get(f.name, f.dataType)
            for f in fields
        }
    )


DAY_PARTITION = build_schema(year=INT, month=INT, day=INT)
FLAT_RECORD = build_schema(
    _to_table_columns(RECORD_HEADER),
    _to_table_columns(RECORD_MEETING, "meetingtime_"),
    _to_table_columns(RECORD_DETAILS),
)
# Landing schema for fetched records: source metadata, fields as strings, and partition columns.
PAGE_RECORD = build_schema(school_id=BIGINT, run_at=TIME, page=INT, record_no=INT)
DAY_PARTITION_TEXT = build_schema(year=TEXT, month=TEXT, day=TEXT)
FLAT_TEXT = build_schema(
    PAGE_RECORD,
    build_schema(**dict.fromkeys(FLAT_RECORD.names, TEXT)),
    build_schema(record_id=BIGINT, extra_fields=MapType(TEXT, TEXT)),
    DAY_PARTITION_TEXT,
)
ATTENDANCE_PAGES = build_schema(
    school_id=BIGINT, run_at=TIME, page=INT, page_size=INT, http_status=INT, body=TEXT
)
FETCH_LEDGER = build_schema(school_id=BIGINT, completed_at=TIME, records=BIGINT)
ATTENDANCE_LANDING = build_schema(
    FLAT_RECORD, build_schema(schoolid=BIGINT, landed_at=TIME), DAY_PARTITION
)
ATTENDANCE_HISTORY = build_schema(
    _to_table_columns(RECORD_HEADER, date=DATE),
    build_schema(meetingtime=TEXT),
    _to_table_columns(RECORD_DETAILS, createdOn=TIME, modifiedOn=TIME),
    schoolid=BIGINT,
)
PERIOD_ATTENDANCE = build_schema(
    id=BIGINT,
    attendance_date=DATE,
    student_id=BIGINT,
    meeting_time_id=BIGINT,
    section_id=BIGINT,
    room_number=TEXT,
    period_from=TEXT,
    period_to=TEXT,
    start_time=TEXT,
    end_time=TEXT,
    attendance_reason=TEXT,
    modality=TEXT,
    attendance_status=TEXT,
    excused_status=TEXT,
    is_early_dismissal=BOOLEAN,
    minutes_late=INT,
    minutes_early=INT,
    minutes_missed=INT,
    actual_minutes=INT,
    potential_minutes=INT,
    created_on=TIME,
    modified_on=TIME,
    year=INT,
    month=INT,
    day=INT,
)

RECRUITING_ROWS = build_schema(
    id=BIGINT,
    schema_name=TEXT,
    table_name=TEXT,
    created_at=TIME,
    applied_at=TIME,
    fields=TEXT,
)
SERVICE_METRICS = build_schema(
    resource=TEXT, service=TEXT, metric=TEXT, ts=TIME, value=DOUBLE
)
SERVICE_LOGS = build_schema(
    event_id=BIGINT, log_group=TEXT, log_stream=TEXT, ts_ms=BIGINT, message=TEXT
)

INPUT_TABLES = {
    "webhook_requests": WEBHOOK_REQUESTS,
    "bucket_objects": BUCKET_OBJECTS,
    "delivery_records": DELIVERY_RECORDS,
    "network_alerts": NETWORK_ALERTS,
    "attendance_pages": ATTENDANCE_PAGES,
    "fetch_ledger": FETCH_LEDGER,
    "attendance_landing": ATTENDANCE_LANDING,
    "period_attendance": PERIOD_ATTENDANCE,
    "attendance_history": ATTENDANCE_HISTORY,
    "recruiting_rows": RECRUITING_ROWS,
    "service_metrics": SERVICE_METRICS,
    "service_logs": SERVICE_LOGS,
}
