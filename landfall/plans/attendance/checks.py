"""Summaries and health checks for the attendance tables."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.numbers import percent
from landfall.functions.sql import Sql, literal, literals, aliased_columns
from landfall.functions.times import parse_month_day_year
from landfall.operators.joins import flag_present, anti_join
from landfall.operators.quality import labelled_union
from landfall.operators.sequences import calendar
from landfall.plans.attendance.records import with_parsed_times
from landfall.schemas import DAY_PARTITION, TEXT

# A column is treated as a date or time column if its name contains one of these.
TIME_COLUMN_KEYWORDS = ("date", "time", "modified", "created")
# A sketch retains 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14

_HAS_BOTH_TIMES = "date IS NOT NULL AND modifiedon IS NOT NULL"
_MODIFIED_ON_ANOTHER_DAY = "date(modifiedon) != date"


def compute_daily_totals(
    typed_df: DataFrame, start_date: date, **extra_aggs: Sql
) -> DataFrame:
    """Count records, students and absences per date in the typed table from ``start_date`` on."""
    return (
        typed_df.filter(f"attendance_date >= {literal(start_date)}")
        .groupBy("attendance_date")
        .agg(
            *aliased_columns(
                total_records="count(*)",
                **extra_aggs,
                unique_students="count(DISTINCT student_id)",
                absences="count_if(attendance_status = 'Absent')",
            )
        )
    )


def build_daily_summary(
    typed_df: DataFrame, start_date: date, end_date: date, is_new: Sql
) -> DataFrame:
    """Return totals for every date in the range, flagging empty dates as ``is_missing``."""
    calendar_df = calendar(
        typed_df.sparkSession, start_date, end_date, "attendance_date"
    )
    totals_df = compute_daily_totals(
        typed_df, start_date, new_records=f"count_if({is_new})"
    )
    summary_df = calendar_df.join(totals_df, "attendance_date", "left").fillna(0)
    return summary_df.selectExpr("*", "total_records = 0 AS is_missing")


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("id")
        .agg(*aliased_columns(row_count="count(*)"))
        .filter("row_count > 1")
    )


def _filter_date_range(
    df: DataFrame, date_expr: Sql, start_date: date, end_date: date
) -> DataFrame:
    dated_df = df.selectExpr("*", f"{date_expr} AS check_date")
    return dated_df.filter(
        f"check_date >= {literal(start_date)} AND check_date <= {literal(end_date)}"
    )


def find_missing_dates(
    typed_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each ``check_date`` in the range that has no rows in the typed table."""
    calendar_df = calendar(typed_df.sparkSession, start_date, end_date, "check_date")
    return anti_join(
        calendar_df,
        _filter_date_range(typed_df, "attendance_date", start_date, end_date),
        ["check_date"],
    )


def get_daily_load_status(
    landing_df: DataFrame,
    typed_df: DataFrame,
    history_df: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the load status and row counts for each ``check_date`` in the range."""
    id_counts_df = (
        landing_df.filter(f"year BETWEEN {start_date.year} AND {end_date.year}")
        .groupBy(*DAY_PARTITION.names, "id")
        .agg(*aliased_columns(copies="count(*)"))
    )
    partition_date = "try_cast(concat(year, '-', month, '-', day) AS date)"
    landing_counts_df = (
        flag_present(
            _filter_date_range(id_counts_df, partition_date, start_date, end_date),
            typed_df,
            ["id"],
            "is_loaded",
        )
        .groupBy("check_date")
        .agg(
            *aliased_columns(
                landed_rows="sum(copies)", unloaded_ids="count_if(NOT is_loaded)"
            )
        )
    )
    loaded_by_date = _filter_date_range(
        typed_df, "attendance_date", start_date, end_date
    ).groupBy("check_date")
    history_by_date = _filter_date_range(
        history_df, "date", start_date, end_date
    ).groupBy("check_date")
    status_expr = """CASE
        WHEN landed_rows = 0 THEN 'no_partition'
        WHEN loaded_rows = 0 THEN 'not_loaded'
        WHEN unloaded_ids > 0 THEN 'incomplete'
        ELSE 'ok' END"""
    return (
        calendar(typed_df.sparkSession, start_date, end_date, "check_date")
        .join(landing_counts_df, "check_date", "left")
        .join(
            loaded_by_date.agg(*aliased_columns(loaded_rows="count(*)")),
            "check_date",
            "left",
        )
        .join(
            history_by_date.agg(*aliased_columns(history_rows="count(*)")),
            "check_date",
            "left",
        )
        .fillna(0)
        .selectExpr("*", f"{status_expr} AS status")
    )


def count_by_partition(landing_df: DataFrame) -> DataFrame:
    """Count records and schools per landing partition. The window ranks only one row per day."""
    counts_df = landing_df.groupBy(*DAY_PARTITION.names).agg(
        *aliased_columns(
            location="format_string('year=%d/month=%02d/day=%02d/', year, month, day)",
            record_count="count(*)",
            schools="count(DISTINCT schoolid)",
        )
    )
    return counts_df.selectExpr(
        "*",
        "row_number() OVER (ORDER BY year DESC, month DESC, day DESC) AS partition_no",
        "count(*) OVER () AS partition_count",
    )


def summarize_landed_days(landing_df: DataFrame) -> DataFrame:
    """Summarize record counts, landing counts and landing times per school and date."""
    return (
        landing_df.filter("date IS NOT NULL")
        .groupBy("schoolid", "date")
        .agg(
            *aliased_columns(
                attendance_date=parse_month_day_year("date"),
                records="count(*)",
                landings="count(DISTINCT landed_at)",
                first_landed="min(landed_at)",
                last_landed="max(landed_at)",
            )
        )
    )


def check_freshness(
    landing_df: DataFrame, typed_df: DataFrame, history_df: DataFrame, today: date
) -> DataFrame:
    """Return the row count, latest date and latest modification time of each table."""

    def summarize_table(
        df: DataFrame, date_column: str, modified_column: str
    ) -> DataFrame:
        return df.selectExpr(
            "count(*) AS row_count",
            f"max({date_column}) AS latest_date",
            f"max({modified_column}) AS latest_modified",
            f"date_diff({literal(today)}, max({date_column})) AS days_behind",
        )

    summaries = {
        "External": summarize_table(
            with_parsed_times(landing_df), "date", "modifiedon"
        ),
        "Native": summarize_table(typed_df, "attendance_date", "modified_on"),
        "History": summarize_table(history_df, "date", "modifiedon"),
    }
    return labelled_union(summaries, "source")


def profile_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Profile each table's columns, row count and date coverage. None marks a missing table."""

    def profile_table(df: DataFrame | None) -> DataFrame:
        if df is None:
            return spark.sql("SELECT false AS table_exists")
        date_column = "attendance_date" if "attendance_date" in df.columns else "date"
        date_expr = (
            parse_month_day_year(date_column)
            if df.schema[date_column].dataType == TEXT
            else date_column
        )
        time_columns = [
            column
            for column in df.columns
            if any(keyword in column for keyword in TIME_COLUMN_KEYWORDS)
        ]
        # Group first to parse each raw value once. Distinct values never parse to the same date.
        date_counts_df = df.groupBy(date_column).agg(
            *aliased_columns(copies="count(*)")
        )
        return date_counts_df.selectExpr(
            "true AS table_exists",
            f"{len(df.columns)} AS column_count",
            f"array({literals(time_columns)}) AS time_columns",
            "coalesce(sum(copies), 0) AS row_count",
            f"min({date_expr}) AS min_date",
            f"max({date_expr}) AS max_date",
            f"count({date_expr}) AS unique_dates",
        )

    return labelled_union(
        {name: profile_table(df) for name, df in tables.items()}, "table_name"
    )


def summarize_modified_drift(history_df: DataFrame) -> DataFrame:
    """Count dated records whose last modification date differs from their attendance date."""
    drifted_count = f"count_if({_MODIFIED_ON_ANOTHER_DAY})"
    return history_df.filter(_HAS_BOTH_TIMES).selectExpr(
        "count(*) AS total_records",
        f"{drifted_count} AS different_dates",
        f"{percent(drifted_count, 'count(*)')} AS different_pct",
        "min(date) AS min_date",
        "max(date) AS max_date",
        "min(modifiedon) AS min_modified",
        "max(modifiedon) AS max_modified",
    )


def find_drifted_records(history_df: DataFrame) -> DataFrame:
    drifted_df = history_df.filter(_MODIFIED_ON_ANOTHER_DAY)
    return drifted_df.selectExpr("id", "date", "modifiedon", "createdon")


def compute_edit_delay_distribution(history_df: DataFrame) -> DataFrame:
    """Count records by days from attendance date to last edit, with a cumulative percentage.

    Use this to size the lookback window of an incremental fetch by date. The running total is
    computed over only one row per delay value.
    """
    cumulative_pct = percent(
        "sum(records) OVER (ORDER BY delay_days)", "sum(records) OVER ()"
    )
    return (
        history_df.filter(_HAS_BOTH_TIMES)
        .groupBy(*aliased_columns(delay_days="date_diff(date(modifiedon), date)"))
        .agg(*aliased_columns(records="count(*)"))
        .selectExpr("*", f"{cumulative_pct} AS cumulative_pct")
    )


def filter_modified_since(history_df: DataFrame, start_time: datetime) -> DataFrame:
    return history_df.filter(f"modifiedon >= {literal(start_time)}").selectExpr(
        "id",
        "date",
        "schoolid",
        "studentid",
        "attendancestatus",
        "excusedstatus",
        "minuteslate",
        "minutesmissed",
        "modifiedby",
        "modifiedon",
    )


def estimate_distinct_counts(history_df: DataFrame, typed_df: DataFrame) -> DataFrame:
    """Estimate distinct students and IDs per month and overall (``all``) in a single scan.

    Theta sketches retain the smallest hashes, so row order and duplicates don't affect an
    estimate, and the monthly sketches can be merged into the overall one.
    """
    combined_df = history_df.selectExpr("date", "studentid", "id").union(
        typed_df.selectExpr("attendance_date", "student_id", "id")
    )
    sketches_df = (
        combined_df.filter("date IS NOT NULL")
        .groupBy(*aliased_columns(month="trunc(date, 'month')"))
        .agg(
            *aliased_columns(
                records="count(*)",
                students=f"theta_sketch_agg(studentid, {SKETCH_BITS})",
                ids=f"theta_sketch_agg(id, {SKETCH_BITS})",
            )
        )
    )
    monthly_df = sketches_df.selectExpr(
        "left(string(month), 7) AS period", "records", "students", "ids"
    )
    overall_df = sketches_df.selectExpr(
        "'all'",
        "coalesce(sum(records), 0)",
        f"theta_union_agg(students, {SKETCH_BITS})",
        f"theta_union_agg(ids, {SKETCH_BITS})",
    )
    return monthly_df.union(overall_df).selectExpr(
        "period",
        "records",
        "theta_sketch_estimate(students) AS students",
        "theta_sketch_estimate(ids) AS record_ids",
    )
