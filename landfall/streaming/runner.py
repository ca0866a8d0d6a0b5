"""Run streaming queries with labelled micro-batches, retries and run logging."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType

from landfall.functions.times import seconds_between
from landfall.operators.evaluation import cached, bind_to_session
from landfall.operators.ranking import top_rows
from landfall.schemas import BIGINT, INT, TEXT, TIME, build_schema
from landfall.settings import utc_now
from landfall.sources.tables import StoredTable, TableFolder
from landfall.sources.workspace import Workspace

# Writes one micro-batch under a label and optionally returns row counts for the run log.
BatchWriter = Callable[[DataFrame, str], Mapping[str, int] | None]

DEFAULT_TRIGGER_SECONDS = 30

RUN_LOG = build_schema(
    label=TEXT,
    attempt=INT,
    status=TEXT,
    started_at=TIME,
    ended_at=TIME,
    counts=MapType(TEXT, BIGINT),
    error=TEXT,
)

_active_queries: dict[StreamingQuery, TableFolder] = {}


def get_active_streams() -> list[StreamingQuery]:
    """Return the active queries. Each has its own session, so ``spark.streams`` omits them."""
    return list(_active_queries)


def run_concurrently(work: Workspace, *tasks: Callable[[], object]) -> None:
    """Run a job's continuous streams concurrently, stopping them all when one ends or fails."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(work.spark)(task)) for task in tasks
        ]
        try:
            done, _ = wait(futures, return_when=FIRST_COMPLETED)
        finally:
            while wait(futures, timeout=1).not_done:
                for query, folder in list(_active_queries.items()):
                    if folder is work.folder:
                        query.stop()
    for future in done:
        future.result()


def stream_prefix(label: str) -> str:
    """Return the label prefix shared by all batches from the same checkpoint as ``label``."""
    return label.rstrip("0123456789")


def _write_with_retries(
    write_batch: BatchWriter, batch_df: DataFrame, label: str, work: Workspace
) -> None:
    max_attempts = max(work.settings.write_attempts, 1)
    for attempt in range(1, max_attempts + 1):
        log_entry = {"label": label, "attempt": attempt, "started_at": utc_now()}
        try:
            # Cache the batch so it is computed only once, since computing it commits its state.
            with cached(batch_df):
                counts = write_batch(batch_df, label)
        except Exception as error:
            log_entry |= {
                "ended_at": utc_now(),
                "status": "failed",
                "error": str(error),
            }
            work.report("runs", logging.ERROR, **log_entry)
            if attempt == max_attempts:
                raise
            time.sleep(work.settings.retry_seconds * 2 ** (attempt - 1))
        else:
            work.report(
                "runs",
                **log_entry,
                ended_at=utc_now(),
                status="succeeded",
                counts=counts,
            )
            return


def run_stream(
    stream_df: DataFrame,
    work: Workspace,
    write_batch: BatchWriter,
    every_seconds: int = DEFAULT_TRIGGER_SECONDS,
    merged: Iterable[StoredTable] = (),
) -> None:
    """Call ``write_batch`` on each micro-batch until the input is exhausted or the query stops.

    Writes are idempotent: a retried batch has the same rows and label, even after a restart,
    so its completed loads are skipped. In continuous mode the trigger interval is
    ``every_seconds``, unless overridden in the settings. Streaming aggregations emit only the
    rows updated by each batch. Small loads in the ``merged`` tables are compacted.
    """

    def write_and_compact(batch_df: DataFrame, label: str) -> Mapping[str, int] | None:
        counts = write_batch(batch_df, label)
        for table in merged:
            table.merge_small_loads(stream_prefix(label))
        return counts

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so add the query ID to keep labels unique.
        query_id = work.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"{work.job}-{query_id[:8]}-{batch_id}"
        _write_with_retries(
            write_and_compact, bind_to_session(batch_df, work.spark), label, work
        )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", work.folder.child(f"checkpoints/{work.job}"))
    )
    if work.settings.continuous:
        trigger_seconds = work.settings.trigger_seconds or every_seconds
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    _active_queries[query] = work.folder
    try:
        query.awaitTermination()
    finally:
        del _active_queries[query]
        query.stop()


def get_recent_runs(work: Workspace, limit: int = 10) -> DataFrame:
    """Return a job's most recent batch attempts, ranked from 1 (the latest)."""
    runs_df = top_rows(work.reports("runs", RUN_LOG), ["started_at DESC"], limit)
    duration_expr = seconds_between("started_at", "ended_at")
    return runs_df.selectExpr("*", f"double({duration_expr}) AS duration_seconds")
