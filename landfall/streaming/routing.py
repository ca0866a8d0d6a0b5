"""Deduplicate a request stream and route it to multiple tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from landfall.functions.sql import Sql
from landfall.operators.evaluation import Step, run_concurrently
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace
from landfall.streaming.arrivals import deduplicate_stream
from landfall.streaming.runner import DEFAULT_TRIGGER_SECONDS, run_stream


def append_all(outputs: Mapping[StoredTable, DataFrame], label: str) -> None:
    """Append to multiple tables concurrently."""
    append_tasks = [partial(table.append, df, label) for table, df in outputs.items()]
    run_concurrently(next(iter(outputs)).spark, *append_tasks)


def route_requests(
    stream_df: DataFrame,
    work: Workspace,
    routes: Mapping[StoredTable, Sql],
    key: Sequence[str] = ("request_id",),
    summaries: Mapping[StoredTable, Step] | None = None,
    every_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> None:
    """Deduplicate rows by ``key`` and append each to every table whose condition it matches.

    ``summaries`` maps each summary table to a transformation of the deduplicated batch, whose
    output is appended to that table.
    """
    summaries = summaries or {}

    def write_batch(batch_df: DataFrame, label: str) -> None:
        outputs = {
            table: batch_df.filter(condition).selectExpr(*table.schema.names)
            for table, condition in routes.items()
        }
        append_all(
            outputs
            | {table: transform(batch_df) for table, transform in summaries.items()},
            label,
        )

    run_stream(
        deduplicate_stream(stream_df, key),
        work,
        write_batch,
        every_seconds,
        [*routes, *summaries],
    )
