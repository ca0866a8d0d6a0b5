"""Streaming upserts that maintain one current row per key.

Rows are aggregated in Spark's state store without a watermark, so late data is never dropped. A
batch does not read the target table and writes only the rows that changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.operators.ranking import max_row_per_key
from landfall.plans.alerts.trends import aggregate_lag_by_interval
from landfall.plans.attendance.history import PRECEDENCE_COLUMNS, landed_to_states
from landfall.plans.monitoring import metrics
from landfall.plans.recruiting.events import parse_queued_applications
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace
from landfall.streaming.runner import run_stream

# State grows by only 288 rows a day, so a few partitions are enough for any cluster size.
INTERVAL_STATE_PARTITIONS = 2


def _upsert_aggregates(
    table_name: str, aggregated_df: DataFrame, key: Sequence[str], work: Workspace
) -> StoredTable:
    table = work.table(table_name, aggregated_df.schema, key=key)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(batch_df, label)

    run_stream(aggregated_df, work, write_batch, merged=[table])
    return table


def upsert_latest_attendance(landing_df: DataFrame, work: Workspace) -> StoredTable:
    """Upsert the latest version of each attendance record, regardless of arrival order."""
    latest_df = max_row_per_key(
        landed_to_states(landing_df), ["id"], PRECEDENCE_COLUMNS
    )
    return _upsert_aggregates("current_attendance", latest_df, ["id"], work)


def keep_applications(queued: DataFrame, work: Workspace) -> StoredTable:
    """Upsert each application's state from its latest event, regardless of arrival order."""
    latest_df = max_row_per_key(
        parse_queued_applications(queued), ["id"], ["received_at", "request_id"]
    )
    return _upsert_aggregates("recruiting_applications", latest_df, ["id"], work)


def upsert_metric_datapoints(samples_df: DataFrame, work: Workspace) -> StoredTable:
    """Upsert five-minute aggregates for each series. Late samples update their original window."""
    key = [*metrics.SERIES_KEY, "window_start"]
    return _upsert_aggregates(
        "metric_datapoints", metrics.aggregate_datapoints(samples_df), key, work
    )


def upsert_load_lag(alerts_df: DataFrame, work: Workspace) -> StoredTable:
    """Upsert the average and maximum alert lag for each five-minute ingestion window."""
    lag_df = aggregate_lag_by_interval(alerts_df, metrics.DATAPOINT_INTERVAL)
    return _upsert_aggregates("load_lag", lag_df, ["window_start"], work)
