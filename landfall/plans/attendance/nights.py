"""Incrementally land and load nightly batches, each building on the output of earlier ones."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from landfall.functions.sql import Sql, literal, literals, aliased_columns
from landfall.functions.times import parse_month_day_year
from landfall.operators.evaluation import cached, run_concurrently
from landfall.operators.joins import anti_join
from landfall.plans.attendance import landing, warehouse
from landfall.schemas import BIGINT, DATE, PAGE_RECORD, build_schema
from landfall.sources.stages import cast_to_landing_schema, landed_records
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace

_NIGHT_SCHEMA = build_schema(night=DATE)
_COUNT_COLUMNS = (
    "landed_rows",
    "skipped_rows",
    "loaded_rows",
    "partition_rows",
    "table_rows",
)
_FETCH_DATE_EXPRS = {
    "night": "date(run_at)",
    "attendance_date": parse_month_day_year("date"),
}


def nightly_log_table(workspace: Workspace) -> StoredTable:
    schema = build_schema(
        _NIGHT_SCHEMA, attendance_date=DATE, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
    )
    return workspace.table(
        "attendance_nights", schema, key=["night", "attendance_date"]
    )


def fetched_on(night: date) -> Sql:
    return (
        f"run_at >= {literal(night)} AND run_at < {literal(night + timedelta(days=1))}"
    )


def _partition_filter(dates: Sequence[date]) -> Sql:
    return (
        f"concat_ws('-', year, month, day) IN ({literals(map(date.isoformat, dates))})"
    )


def _land_and_load(
    records_df: DataFrame, night: date, dates: Sequence[date], workspace: Workspace
) -> None:
    """Land and load one nightly batch, reading only the landing partitions for ``dates``."""
    landing_table = landed_records(workspace.folder)
    typed_table = warehouse.typed_table(workspace)
    label = f"{workspace.label}-{night}"
    existing_df = landing_table.read().filter(_partition_filter(dates))
    new_df = records_df.filter(fetched_on(night))
    new_df = anti_join(
        new_df, existing_df.filter(f"run_at < {literal(night)}"), ["school_id", "date"]
    )
    landing_table.append(
        anti_join(new_df, existing_df.filter(fetched_on(night)), PAGE_RECORD.names),
        label,
    )

    landed_df = (
        warehouse.registered(landing_table, workspace)
        .filter(_partition_filter(dates))
        .filter(fetched_on(night))
    )
    inserts_df = warehouse.get_new_rows_from_earliest_partition(
        cast_to_landing_schema(landed_df), typed_table.read()
    )
    typed_table.append(inserts_df.selectExpr("*", f"{literal(night)} AS night"), label)


def _build_nightly_log(
    records_df: DataFrame, dates: Sequence[date], workspace: Workspace
) -> DataFrame:
    """Build the log for the batches in ``records_df``. Rows with a null ``night`` count as oldest."""

    def count_by_keys(df: DataFrame, count_column: str, **key_exprs: Sql) -> DataFrame:
        return df.groupBy(*aliased_columns(**key_exprs)).agg(
            *aliased_columns(**{count_column: "count(*)"})
        )

    landed_df = landed_records(workspace.folder).read().filter(_partition_filter(dates))
    typed_df = warehouse.typed_table(workspace).read(extra=_NIGHT_SCHEMA)
    typed_df = typed_df.filter(f"attendance_date IN ({literals(dates)})")
    join_keys = list(_FETCH_DATE_EXPRS)
    cumulative_window = "OVER (PARTITION BY attendance_date ORDER BY night)"
    return (
        count_by_keys(records_df, "fetched", **_FETCH_DATE_EXPRS)
        .join(
            count_by_keys(landed_df, "landed_rows", **_FETCH_DATE_EXPRS),
            join_keys,
            "full",
        )
        .join(
            count_by_keys(typed_df, "loaded_rows", **{key: key for key in join_keys}),
            join_keys,
            "full",
        )
        .fillna(0)
        .selectExpr(
            "*",
            "fetched - landed_rows AS skipped_rows",
            f"sum(landed_rows) {cumulative_window} AS partition_rows",
            f"sum(loaded_rows) {cumulative_window} AS table_rows",
        )
        .filter("fetched > 0")
        .select(*join_keys, *_COUNT_COLUMNS)
    )


def run_pending_nightly_loads(pages_df: DataFrame, workspace: Workspace) -> None:
    """Land, load and log each nightly batch that has unprocessed pages, oldest first."""
    pages_df = pages_df.selectExpr("*", "date(run_at) AS night")
    with landing.unhandled(pages_df, workspace, ["night"]) as pending_df:
        if pending_df is None:
            return
        with landing.identified(pending_df.drop("night"), workspace) as (
            valid_df,
            quarantine,
        ), cached(valid_df):
            # There is only one row per night, so this is safe to collect to the driver.
            batches = valid_df.select(*aliased_columns(**_FETCH_DATE_EXPRS)).groupBy(
                "night"
            )
            batches = batches.agg(*aliased_columns(days="collect_set(attendance_date)"))
            failed_pull_count, batches = run_concurrently(
                workspace.spark, quarantine, batches.collect
            )
            for night, dates in sorted(batches):
                _land_and_load(valid_df, night, dates, workspace)
            if all_dates := sorted({day for _, dates in batches for day in dates}):
                log_table = nightly_log_table(workspace)
                log_table.upsert(
                    _build_nightly_log(valid_df, all_dates, workspace).subtract(
                        log_table.read()
                    ),
                    workspace.label,
                )
            workspace.report(
                "nights", nights=len(batches), failed_pulls=failed_pull_count
            )
