"""Identity columns for stored tables: a unique ``id`` and the ``ingestion_timestamp``."""

from pyspark.sql import DataFrame

from landfall.functions.times import utc_now
from landfall.operators.evaluation import collect_aggregates, with_columns
from landfall.operators.joins import flag_present
from landfall.sources.tables import INITIAL, StoredTable

_MAX_ROWS_PER_TASK = 2**33


def _get_max_id(table: StoredTable) -> int:
    """Return the table's maximum id, or 0 if it is empty.

    Generated ids increase across loads, so the scan stops at the latest load that generated any.
    """
    max_id = 0
    for load in reversed(table.live_loads()):
        if load.kind != "upsert":
            load_max_id = collect_aggregates(table.scan([load]), id="max(id)")["id"]
            max_id = max(max_id, load_max_id or 0)
            if load_max_id is not None and not load.label.startswith(INITIAL):
                break
    return max_id


def with_generated_ids(df: DataFrame, table: StoredTable) -> DataFrame:
    """Add ``ingestion_timestamp`` and a unique ``id`` greater than any in the table.

    Ids are interleaved across partitions. Uneven partitions leave gaps, but this needs no count
    or sort and, unlike a hash, can't collide. A retried task generates the same ids.
    """
    num_partitions = max(df.select().rdd.getNumPartitions(), 1)
    row_offset = f"monotonically_increasing_id() % {_MAX_ROWS_PER_TASK}"
    id_expr = f"({row_offset}) * {num_partitions} + spark_partition_id() + {_get_max_id(table) + 1}"
    # Coalesce in case Spark plans more partitions for the write than were counted above.
    return df.coalesce(num_partitions).selectExpr(
        f"{id_expr} id", f"{utc_now()} ingestion_timestamp", "*"
    )


def reassign_conflicting_ids(df: DataFrame, table: StoredTable) -> DataFrame:
    """Shift ids that already exist in the table above all existing and incoming ids."""
    id_bounds = collect_aggregates(
        df, low="coalesce(min(id), 0)", high="coalesce(max(id), 0)"
    )
    offset = max(id_bounds["high"], _get_max_id(table)) - id_bounds["low"] + 1
    flagged_df = flag_present(df, table.read(), ["id"], "_is_taken")
    return with_columns(flagged_df, id=f"IF(_is_taken, id + {offset}, id)").drop(
        "_is_taken"
    )
