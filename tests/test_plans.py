"""Check query plans for the optimizations that keep jobs fast on large tables."""

import re

import pytest

from landfall.registry import discover_jobs
from tests.support.plans import (
    configured,
    count_executed_scans,
    explain_plan,
    get_final_plan,
)

JOBS = discover_jobs()


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("recent_alerts", "GreaterThanOrEqual(occurred_at", "payload_json"),
        (
            "hourly_temperature_trends",
            "EqualTo(trigger_type,temperature)",
            "device_serial",
        ),
        ("alerts_loaded_today", "GreaterThanOrEqual(timestamp", "occurred_at"),
        (
            "history_field_profile",
            "StringStartsWith(object_key,webhook-data/)",
            "last_modified",
        ),
        ("attendance_changed_last_day", "GreaterThanOrEqual(modifiedon", "meetingtime"),
        (
            "attendance_daily_summary",
            "GreaterThanOrEqual(attendance_date",
            "room_number",
        ),
        ("attendance_complete_view", "LessThan(date,2025-12-09)", "comment"),
        ("log_error_search", "StringContains(message,ERROR)", "resource"),
        ("recruiting_reconcile", "EqualTo(schema_name,raw)", "fields"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed, unread
):
    plan = explain_plan(JOBS[name](spark, str(sample_dir)))
    assert any(pushed in filters for filters in re.findall("PushedFilters: .*", plan))
    assert not any(unread in schema for schema in re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("attendance_page_walk", 1),
        ("attendance_page_completeness", 1),
        ("history_field_profile", 1),
        ("history_type_distribution", 1),
        ("alert_frequency_analysis", 1),
        ("alert_load_quality", 1),
        ("attendance_distinct_estimates", 2),
    ],
)
def test_each_input_is_scanned_once_without_python_udfs(spark, sample_dir, name, scans):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(JOBS[name](spark, str(sample_dir)))
    assert count_executed_scans(plan) == scans
    assert not re.search("Python|Cartesian|NestedLoop|BroadcastExchange", plan)
