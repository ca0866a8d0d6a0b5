"""DuckDB SQL queries that compute the expected results of the attendance jobs."""

from landfall.plans import expected_parts as part
from landfall.plans.expected_parts import LANDED_STATES, LATEST_STATE_ORDER
from landfall.schemas import RECORD_DETAILS, RECORD_HEADER, RECORD_MEETING

_FETCHED_CTES = f"""
bodies AS (
    SELECT DISTINCT *, CASE WHEN http_status = 200 THEN {part.try_parse_json("body")} END AS doc
    FROM attendance_pages WHERE school_id <> 0),
fetched_pages AS (
    SELECT *, bool_and(doc IS NOT NULL) OVER (PARTITION BY school_id, run_at) AS is_good,
           CASE WHEN json_type(doc) = 'ARRAY' THEN doc -> '$[*]'
                ELSE doc -> '$.periodAttendanceList[*]' END AS items
    FROM bodies),
records AS (
    SELECT *, record ->> 'date' AS date, {part.integer_at("record", "id")} AS id
    FROM (SELECT school_id, run_at, page, is_good, unnest(items) AS record,
                 generate_subscripts(items, 1)::INT AS record_no FROM fetched_pages)
    WHERE json_type(record) = 'OBJECT')"""

_IS_LANDED = """EXISTS (FROM attendance_landing landed
                        WHERE landed.schoolid = records.school_id AND landed.date = records.date)"""
_DATE_SPINE = "(SELECT DATE '2025-12-09' + range::INT AS day FROM range(11))"
_TRACKED_COLUMNS = (
    "date, studentid, attendancestatus, excusedstatus, minuteslate, minutesmissed"
)

ATTENDANCE_PAGE_WALK = f"""
WITH {_FETCHED_CTES},
sized AS (
    SELECT *, coalesce(n, 0) AS size FROM fetched_pages
    LEFT JOIN (SELECT school_id, run_at, page, count(*) AS n FROM records GROUP BY ALL)
    USING (school_id, run_at, page)),
asked AS (
    SELECT school_id, run_at, unnest(range(1, count(*) + 2)) AS page FROM sized GROUP BY 1, 2),
steps AS (
    SELECT school_id, run_at, page, CASE
        WHEN size IS NULL THEN 'missing' WHEN doc IS NULL THEN 'failed' WHEN size = 0 THEN 'empty'
        WHEN json_type(doc) = 'OBJECT' AND page >= coalesce(
            {part.double_at("doc", "pagingInfo.pageCount")},
            {part.double_at("doc", "pagingInfo.totalPages")}, 1) THEN 'last'
        WHEN json_type(doc) = 'ARRAY' AND size < page_size THEN 'short' END AS reason
    FROM asked LEFT JOIN sized USING (school_id, run_at, page)),
stops AS (
    SELECT school_id, run_at, min(page)::INT AS stop_page, arg_min(reason, page) AS stop_reason
    FROM steps WHERE reason IS NOT NULL GROUP BY ALL)
SELECT school_id, run_at, stop_page, stop_reason,
       coalesce(sum(size) FILTER (page <= stop_page), 0)::BIGINT AS records,
       count(*) FILTER (page > stop_page) AS ignored_pages
FROM stops JOIN sized USING (school_id, run_at) GROUP BY ALL
"""

ATTENDANCE_PAGE_COMPLETENESS = f"""
WITH {_FETCHED_CTES},
pulls AS (
    SELECT school_id, run_at, count(*) AS pages, count(*) - count(doc) AS failed_pages,
           max({part.bigint_at("doc", "pagingInfo.totalCount")}) AS total_count
    FROM fetched_pages GROUP BY ALL),
found AS (
    SELECT school_id, run_at, count(*) AS n, count(DISTINCT id) AS ids,
           list_sort(list_distinct(list(date))) AS days
    FROM records GROUP BY ALL)
SELECT school_id, run_at, pages, failed_pages, coalesce(n, 0) AS fetched,
       coalesce(ids, 0) AS distinct_ids, total_count, distinct_ids = total_count AS is_complete,
       coalesce(days, []) AS dates
FROM pulls LEFT JOIN found USING (school_id, run_at)
"""

ATTENDANCE_FETCHED_DATES = f"""
WITH {_FETCHED_CTES}
SELECT run_at, date, count(*) records, count(DISTINCT school_id) schools FROM records GROUP BY ALL
"""

ATTENDANCE_LANDED_DAYS = f"""
SELECT schoolid, date, {part.parse_month_day_year("date")} AS attendance_date, count(*) AS records,
       count(DISTINCT landed_at) landings, min(landed_at) first_landed, max(landed_at) last_landed
FROM attendance_landing WHERE date IS NOT NULL GROUP BY ALL
"""

ATTENDANCE_RUN_SUMMARY = f"""
WITH {_FETCHED_CTES},
found AS (
    SELECT school_id, run_at, count(*) FILTER (NOT known) AS fresh, count(*) FILTER (known) skipped
    FROM (SELECT *, {_IS_LANDED} AS known FROM records WHERE is_good) GROUP BY ALL)
SELECT run_at, count(*) AS schools, count(*) FILTER (fresh > 0) AS with_data,
       count(*) FILTER (is_good AND fresh IS NULL) AS without_data,
       count(*) FILTER (fresh = 0) AS all_skipped, count(*) FILTER (NOT is_good) AS failed,
       coalesce(sum(fresh), 0)::BIGINT AS new_records,
       coalesce(sum(skipped), 0)::BIGINT AS skipped_records
FROM (SELECT DISTINCT school_id, run_at, is_good FROM fetched_pages)
LEFT JOIN found USING (school_id, run_at) GROUP BY ALL
"""

_FIELD_PATHS = [
    *RECORD_HEADER.names,
    *(f"meetingTime.{key}" for key in RECORD_MEETING.names),
    *RECORD_DETAILS.names,
]
_FLAT_FIELDS = {
    path.lower().replace(
        ".", "_"
    ): f"""
        CASE WHEN json_type(record, '$.{path}') <> 'OBJECT' THEN record ->> '$.{path}' END"""
    for path in _FIELD_PATHS
}
ATTENDANCE_LAND_PAGES = f"""
WITH {_FETCHED_CTES}
SELECT school_id, run_at, page, record_no, {part.select_list(_FLAT_FIELDS)},
       records.date[7:] AS year, records.date[1:2] AS month, records.date[4:5] AS day
FROM records
WHERE is_good AND {part.parse_month_day_year("records.date")} IS NOT NULL AND NOT {_IS_LANDED}
"""

ATTENDANCE_RESUME_LANDING = f"""
WITH {_FETCHED_CTES},
completing AS (
    SELECT school_id, min(run_at) AS run_at FROM fetched_pages
    WHERE is_good AND school_id NOT IN (SELECT school_id FROM fetch_ledger) GROUP BY ALL)
SELECT *, false AS is_new FROM fetch_ledger
UNION ALL
SELECT school_id, run_at, count(record), true
FROM completing LEFT JOIN records USING (school_id, run_at) GROUP BY ALL
"""

_DETAIL_COLUMNS = """attendancereason AS attendance_reason, modality, attendancestatus attendance_status,
    excusedstatus AS excused_status, isearlydismissal AS is_early_dismissal,
    minuteslate AS minutes_late, minutesearly AS minutes_early, minutesmissed AS minutes_missed,
    actualminutes AS actual_minutes, potentialminutes AS potential_minutes"""

ATTENDANCE_WAREHOUSE_LOAD = f"""
SELECT *, false AS is_new FROM period_attendance
UNION ALL
SELECT id, {part.parse_month_day_year("date")}, studentid, meetingtimeid, meetingtime_sectionid,
       meetingtime_roomnumber, meetingtime_periodfrom, meetingtime_periodto, meetingtime_starttime,
       meetingtime_endtime, {_DETAIL_COLUMNS}, {part.parse_iso_timestamp("createdon")}, {part.parse_iso_timestamp("modifiedon")},
       year, month, day, true
FROM attendance_landing WHERE id NOT IN (SELECT id FROM period_attendance)
QUALIFY rank() OVER (PARTITION BY id ORDER BY year, month, day) = 1
"""

ATTENDANCE_DAILY_END_TO_END = f"""
WITH {_FETCHED_CTES},
afterwards AS (
    SELECT attendance_date, student_id, attendance_status, false AS is_new FROM period_attendance
    UNION ALL
    SELECT {part.parse_month_day_year("date")} AS day, {part.bigint_at("record", "studentId")},
           record ->> 'attendanceStatus', true
    FROM records ANTI JOIN period_attendance USING (id)
    WHERE is_good AND day IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at, school_id, page, record_no) = 1)
SELECT day AS attendance_date, count(is_new) AS total_records, count(*) FILTER (is_new) new_records,
       count(DISTINCT student_id) AS unique_students,
       count(*) FILTER (attendance_status = 'Absent') AS absences, count(is_new) = 0 AS is_missing
FROM {_DATE_SPINE} LEFT JOIN afterwards ON afterwards.attendance_date = day GROUP BY day
"""

_TYPED_HISTORY = f"""(
    SELECT id, date AS attendance_date, studentid AS student_id, meetingtimeid AS meeting_time_id,
           {part.bigint_at("doc", "sectionId")} AS section_id,
           {part.text_at("doc", "roomNumber")} AS room_number,
           {part.text_at("doc", "periodFrom")} AS period_from,
           {part.text_at("doc", "periodTo")} AS period_to,
           {part.text_at("doc", "startTime")} AS start_time,
           {part.text_at("doc", "endTime")} AS end_time,
           {_DETAIL_COLUMNS}, createdon AS created_on, modifiedon AS modified_on,
           year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
    FROM (SELECT *, {part.try_parse_json_object("meetingtime")} AS doc FROM attendance_history))"""

ATTENDANCE_HISTORY_COPY = f"""
SELECT *, count(*) OVER () + (SELECT count(*) FROM period_attendance) AS total_rows
FROM {_TYPED_HISTORY} WHERE attendance_date < '2025-12-19'
"""

ATTENDANCE_COMPLETE_VIEW = f"""
SELECT origin, id, attendance_date, student_id, meeting_time_id, section_id, room_number,
       attendance_status, excused_status, minutes_late, minutes_missed, created_on, modified_on
FROM (SELECT 'history' AS origin, * FROM {_TYPED_HISTORY} WHERE attendance_date < '2025-12-09'
      UNION ALL SELECT 'api', * FROM period_attendance)
"""

ATTENDANCE_MERGE_LATEST = f"""
WITH source AS (
    SELECT * EXCLUDE (landed_at) FROM {LANDED_STATES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_STATE_ORDER}) = 1)
SELECT source.*, 'updated' AS action
FROM attendance_history old JOIN source ON source.id = old.id AND source.modifiedon > old.modifiedon
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN attendance_history USING (id)
UNION ALL
SELECT id, {_TRACKED_COLUMNS}, modifiedon, 'kept' FROM attendance_history old
WHERE NOT EXISTS (FROM source WHERE source.id = old.id AND source.modifiedon > old.modifiedon)
"""

ATTENDANCE_HISTORY_TO_LAKE = f"""
SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids,
       count(DISTINCT {part.integer_at("doc", "sectionId")}) sections, max(modifiedon) last_modified
FROM (SELECT *, {part.try_parse_json_object("meetingtime")} AS doc FROM attendance_history) GROUP BY ALL
"""

ATTENDANCE_VERSION_HISTORY = f"""
WITH versions AS (
    SELECT * FROM (
        FROM {LANDED_STATES}
        UNION ALL SELECT id, {_TRACKED_COLUMNS}, modifiedon, NULL FROM attendance_history)
    WHERE modifiedon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, modifiedon ORDER BY {LATEST_STATE_ORDER}) = 1)
SELECT id, {_TRACKED_COLUMNS}, modifiedon AS valid_from,
       lead(modifiedon) OVER (PARTITION BY id ORDER BY modifiedon) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
"""

ATTENDANCE_VERSIONS_BETWEEN = f"""
SELECT * FROM ({ATTENDANCE_VERSION_HISTORY})
WHERE valid_from <= '2025-12-19 18:00:00' AND (is_current OR valid_to > '2025-12-12 18:00:00')
"""

ATTENDANCE_AS_OF = f"""
SELECT id, {_TRACKED_COLUMNS}, valid_from AS modifiedon, NOT is_current AS changed_later
FROM ({ATTENDANCE_VERSION_HISTORY})
WHERE valid_from <= '2025-12-10' AND (is_current OR valid_to > '2025-12-10')
"""

ATTENDANCE_CHANGE_FEED = f"""
WITH versions AS (
    SELECT id, modifiedon, landed_at AS committed_at, max(attendancestatus) AS attendancestatus
    FROM {LANDED_STATES} WHERE modifiedon IS NOT NULL GROUP BY id, modifiedon, landed_at
    QUALIFY landed_at = min(landed_at) OVER (PARTITION BY id, modifiedon))
SELECT id, modifiedon, committed_at,
       CASE WHEN row_number() OVER in_order = 1 THEN 'insert' ELSE 'update' END AS change_type,
       attendancestatus, lag(attendancestatus) OVER in_order AS previous_status
FROM versions WINDOW in_order AS (PARTITION BY id ORDER BY modifiedon)
QUALIFY committed_at > '2025-12-09'
"""

ATTENDANCE_CHANGED_LAST_DAY = """
SELECT id, date, schoolid, studentid, attendancestatus, excusedstatus, minuteslate, minutesmissed,
       modifiedby, modifiedon
FROM attendance_history WHERE modifiedon >= '2025-12-18 18:00:00'
"""

ATTENDANCE_MODIFIED_DRIFT = """
SELECT count(*) AS total_records, count(*) FILTER (modifiedon::DATE <> date) AS different_dates,
       100 * different_dates / nullif(total_records, 0) AS different_pct, min(date) AS min_date,
       max(date) AS max_date, min(modifiedon) AS min_modified, max(modifiedon) AS max_modified
FROM attendance_history WHERE date IS NOT NULL AND modifiedon IS NOT NULL
"""

ATTENDANCE_EDIT_DELAYS = """
SELECT (modifiedon::DATE - date)::INT AS delay_days, count(*) AS records,
       100 * sum(records) OVER (ORDER BY delay_days) / sum(records) OVER () AS cumulative_pct
FROM attendance_history WHERE delay_days IS NOT NULL GROUP BY 1
"""

ATTENDANCE_DAILY_SUMMARY = """
SELECT attendance_date, count(*) AS total_records, count(DISTINCT student_id) AS unique_students,
       count(*) FILTER (attendance_status = 'Absent') AS absences
FROM period_attendance WHERE attendance_date >= '2025-12-01' GROUP BY ALL
"""

ATTENDANCE_DUPLICATE_IDS = """
SELECT id, count(*) AS row_count FROM period_attendance GROUP BY id HAVING row_count > 1
"""

ATTENDANCE_MISSING_DATES = f"""
SELECT days.day AS check_date
FROM {_DATE_SPINE} days ANTI JOIN period_attendance ON attendance_date = days.day
"""

ATTENDANCE_DAILY_RUN_CHECK = f"""
WITH counts AS (
    SELECT days.day AS check_date, count(id) AS landed_rows,
           count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM period_attendance)) AS unloaded_ids
    FROM {_DATE_SPINE} days LEFT JOIN attendance_landing landed
    ON (landed.year, landed.month, landed.day) = (year(days.day), month(days.day), day(days.day))
    GROUP BY ALL)
SELECT *, CASE WHEN landed_rows = 0 THEN 'no_partition' WHEN loaded_rows = 0 THEN 'not_loaded'
               WHEN unloaded_ids > 0 THEN 'incomplete' ELSE 'ok' END AS status
FROM (SELECT *,
          (SELECT count(*) FROM period_attendance WHERE attendance_date = check_date) loaded_rows,
          (SELECT count(*) FROM attendance_history WHERE date = check_date) AS history_rows
      FROM counts)
"""

ATTENDANCE_LOAD_MONITOR = f"""
SELECT *, (DATE '2025-12-19' - latest_date)::INT AS days_behind FROM (
    SELECT 'External' AS source, count(*) AS row_count, max(date) AS latest_date,
           max(modifiedon) AS latest_modified
    FROM {LANDED_STATES}
    UNION ALL
    SELECT 'Native', count(*), max(attendance_date), max(modified_on) FROM period_attendance
    UNION ALL
    SELECT 'History', count(*), max(date), max(modifiedon) FROM attendance_history)
"""

_DATE_EXPR_BY_TABLE = {
    "attendance_history": "date",
    "attendance_landing": part.parse_month_day_year("date"),
    "period_attendance": "attendance_date",
}
_PROFILES = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, true AS table_exists,
           (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count,
           (SELECT list(column_name) FROM (DESCRIBE {table})
            WHERE regexp_matches(column_name, 'date|time|modified|created')) AS time_columns,
           count(*) AS row_count, min({date_expr}) AS min_date, max({date_expr}) AS max_date,
           count(DISTINCT {date_expr}) AS unique_dates
    FROM {table}
    """ for table, date_expr in _DATE_EXPR_BY_TABLE.items())
ATTENDANCE_TABLE_PROFILES = f"""
{_PROFILES} UNION ALL SELECT 'attendance_archive', false, NULL, NULL, NULL, NULL, NULL, NULL
"""

LANDING_PARTITION_COUNTS = """
SELECT year, month, day, printf('year=%d/month=%02d/day=%02d/', year, month, day) AS location,
       count(*) AS record_count, count(DISTINCT schoolid) AS schools,
       row_number() OVER (ORDER BY year DESC, month DESC, day DESC)::INT AS partition_no,
       count(*) OVER () AS partition_count
FROM attendance_landing GROUP BY year, month, day
"""

ATTENDANCE_NIGHTLY_LOADS = f"""
WITH {_FETCHED_CTES},
usable AS (
    SELECT id, run_at::DATE AS night, {part.parse_month_day_year("date")} AS attendance_date,
           night = min(night) OVER (PARTITION BY school_id, date) AS is_landed
    FROM records WHERE is_good AND id IS NOT NULL AND attendance_date IS NOT NULL),
decided AS (
    SELECT *, is_landed AND id NOT IN (SELECT id FROM period_attendance) AND 1 = rank()
        OVER (PARTITION BY id, is_landed ORDER BY night, attendance_date) AS is_loaded
    FROM usable),
counted AS (
    SELECT night, attendance_date, count(*) FILTER (is_landed) AS landed_rows,
           count(*) FILTER (NOT is_landed) skipped_rows, count(*) FILTER (is_loaded) loaded_rows
    FROM decided GROUP BY ALL)
SELECT counted.*, (sum(landed_rows) OVER so_far)::BIGINT AS partition_rows,
       (coalesce(at_start, 0) + sum(loaded_rows) OVER so_far)::BIGINT AS table_rows
FROM counted
LEFT JOIN (SELECT attendance_date, count(*) AS at_start FROM period_attendance GROUP BY ALL)
USING (attendance_date)
WINDOW so_far AS (PARTITION BY attendance_date ORDER BY night)
"""


def _build_merge_cte(version: int, landed_at_condition: str) -> str:
    """Build CTE ``v<version>`` by upserting a period's landed rows into the previous version."""
    return f"""
new{version} AS (
    SELECT id, date, attendancestatus, modifiedon FROM {LANDED_STATES} WHERE landed_at {landed_at_condition}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_STATE_ORDER}) = 1),
v{version} AS (
    SELECT new.*, 'updated' AS action FROM v{version - 1} old
    JOIN new{version} new ON new.id = old.id AND new.modifiedon > old.modifiedon
    UNION ALL
    SELECT *, 'inserted' FROM new{version} ANTI JOIN v{version - 1} USING (id)
    UNION ALL
    SELECT * REPLACE ('kept' AS action) FROM v{version - 1} old
    ANTI JOIN new{version} new ON new.id = old.id AND new.modifiedon > old.modifiedon)"""


ATTENDANCE_LAKE_TIME_TRAVEL = f"""
WITH v0 AS (
    SELECT id, date, attendancestatus, modifiedon, 'kept' AS action FROM attendance_history),
{_build_merge_cte(1, "< '2025-12-09'")}, {_build_merge_cte(2, ">= '2025-12-09'")}
SELECT version, date, count(*) AS row_count,
       count(*) FILTER (attendancestatus = 'Absent') AS absences, max(modifiedon) AS last_modified,
       count(*) FILTER (action = 'inserted') inserted, count(*) FILTER (action = 'updated') updated
FROM (SELECT 0 AS version, * FROM v0 UNION ALL SELECT 1, * FROM v1 UNION ALL SELECT 2, * FROM v2)
GROUP BY ALL
"""
