"""Alert table definition and initial loads."""

from landfall.functions.sql import Sql
from landfall.operators.joins import anti_join
from landfall.schemas import ALERT_PAYLOAD, BIGINT, NETWORK_ALERTS, TEXT, build_schema
from landfall.sources.catalog import sync_live_loads
from landfall.sources.datasets import Inputs
from landfall.sources.identity import reassign_conflicting_ids
from landfall.sources.objects import LINE_METADATA
from landfall.sources.tables import INITIAL, StoredTable
from landfall.sources.workspace import Workspace

ALERTS_TABLE = "network_alerts"
SORT_ORDER = ("ingestion_timestamp", "occurred_at")
# Payload columns returned by jobs, excluding the sender's shared secret.
PUBLIC_PAYLOAD_COLUMNS = [
    name for name in ALERT_PAYLOAD.names if name != "shared_secret"
]
# In addition to its 37 columns, each row stores its source file and line, or its source request.
LINEAGE_SCHEMA = build_schema(LINE_METADATA, request_id=TEXT)

_GIVEN_ID_SCHEMA = build_schema(given_id=BIGINT)


def catalog_name(work: Workspace) -> Sql:
    return f"{work.schema}.alerts"


def alert_table(work: Workspace) -> StoredTable:
    """Return the alert table. Once registered, its catalog entry is synced after every load."""

    def sync_catalog(table: StoredTable) -> None:
        if work.spark.catalog.tableExists(catalog_name(work)):
            sync_live_loads(table, catalog_name(work))

    return work.table(
        ALERTS_TABLE,
        NETWORK_ALERTS,
        key=["id"],
        sort_by=SORT_ORDER,
        after_write=sync_catalog,
    )


def adopt_alerts(
    inputs: Inputs, work: Workspace, in_order: bool = False
) -> StoredTable:
    """Append input alerts that have never been imported, even if the table has other loads.

    An alert keeps its id unless another load has already used it. Rows are sorted within each
    file; ``in_order`` also sorts them globally across files.
    """
    table = alert_table(work)
    if inputs.folder.uri == work.folder.uri and inputs.look_for(ALERTS_TABLE) in (
        ALERTS_TABLE,
        None,
    ):
        return table
    alerts = (
        inputs.table(ALERTS_TABLE) if in_order else inputs.spread_table(ALERTS_TABLE)
    )
    alerts = alerts.selectExpr("*", "id AS given_id")
    if table.loads():
        alerts = anti_join(
            alerts,
            table.scan(table.loads(INITIAL), _GIVEN_ID_SCHEMA),
            _GIVEN_ID_SCHEMA.names,
        )
        if alerts.isEmpty():
            return table
        alerts = reassign_conflicting_ids(alerts, table)
    # Rows from a large load share a timestamp, so add id to the sort key to avoid partition skew.
    alerts = alerts.orderBy(*SORT_ORDER, "id") if in_order else alerts
    table.append(alerts, f"{INITIAL}-{len(table.loads())}")
    return table


def overwrite_alerts(inputs: Inputs, work: Workspace) -> None:
    """Overwrite the alert table with the input alerts."""
    table = alert_table(work)
    alerts = inputs.spread_table(ALERTS_TABLE)
    table.replace(
        alerts.selectExpr("*", "id AS given_id"), f"{INITIAL}-{len(table.loads())}"
    )
