"""Reconcile hourly request counts across the stages of the alert pipeline."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from landfall.functions.documents import is_json_object
from landfall.functions.encoding import decode_utf8
from landfall.functions.fields import extract_fields, typed_field
from landfall.functions.sql import Sql, aliased_columns
from landfall.functions.times import interval_start, parse_iso_time
from landfall.operators.evaluation import evaluate_once
from landfall.plans.alerts.reports import COMPLETENESS_CHECKS
from landfall.schemas import TIME


def _aggregate_by_hour(
    df: DataFrame, received_at: Sql, aggregates: Mapping[str, Sql]
) -> DataFrame:
    hour = aliased_columns(received_hour=interval_start("_received_at", "1 hour"))
    return (
        evaluate_once(df, _received_at=received_at)
        .groupBy(*hour)
        .agg(*aliased_columns(**aggregates))
    )


def count_requests_by_stage(
    *,
    requests: DataFrame,
    rejected: DataFrame,
    archived: DataFrame,
    staged_lines: DataFrame,
    loaded: DataFrame,
    reloaded: DataFrame,
) -> DataFrame:
    """Count requests per stage and hour received, with completeness metrics for the last stage.

    An archived body or a staged line is counted only if it parses as a JSON object.
    """
    is_parseable = is_json_object(decode_utf8("content"))
    staged_timestamp = (
        f"{extract_fields('line', {'time': typed_field('timestamp', TIME)})}.time"
    )
    stored_timestamp = parse_iso_time("timestamp")
    stage_metrics = [
        _aggregate_by_hour(
            requests, "received_at", {"requests": "count(DISTINCT request_id)"}
        ),
        _aggregate_by_hour(rejected, "received_at", {"rejected": "count(*)"}),
        _aggregate_by_hour(
            archived, "last_modified", {"archived": f"count_if({is_parseable})"}
        ),
        _aggregate_by_hour(staged_lines, staged_timestamp, {"staged": "count(*)"}),
        _aggregate_by_hour(loaded, stored_timestamp, {"loaded": "count(*)"}),
        _aggregate_by_hour(
            reloaded, stored_timestamp, {"reloaded": "count(*)", **COMPLETENESS_CHECKS}
        ),
    ]
    # Each stage contributes one row per hour, with nulls for the other stages' metrics.
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_metrics
    )
    aggregates = aliased_columns(
        **{name: f"max({name})" for name in unioned.columns[1:]}
    )
    return unioned.groupBy("received_hour").agg(*aggregates).fillna(0)
