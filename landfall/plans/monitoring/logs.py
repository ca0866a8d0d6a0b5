"""Log event search and error diagnosis."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from landfall.functions.sql import Sql, literal, aliased_columns
from landfall.functions.text import count_occurrences
from landfall.functions.times import EPOCH, from_epoch_millis
from landfall.operators.ranking import top_rows

ERROR_MARKER = "ERROR"

# Maps each delivery stream error to its likely cause.
DELIVERY_ERRORS = {
    "AccessDenied": "permissions",
    "NoSuchTable": "catalog",
    "SchemaEvolutionException": "schema_mismatch",
    "InvalidRecordFormat": "transformation",
}

# Webhook function log markers for a null body, a bad context attribute and denied queue access.
NULL_BODY_MARKER = "'NoneType' object has no attribute 'get'"
CONTEXT_MARK = "request_id"
CONTEXT_EVIDENCE = "AttributeError"
QUEUE_MARK = "AccessDenied"
QUEUE_EVIDENCE = "sqs:sendmessage"

_NEWEST_FIRST = ["ts_ms DESC", "event_id DESC"]
_LOGGED_AT = f"{from_epoch_millis('ts_ms')} AS logged_at"


def _message_contains(text: str) -> Sql:
    return f"contains(message, {literal(text)})"


def count_function_errors(events: DataFrame) -> DataFrame:
    """Count occurrences of each known error marker per log group.

    The context and queue markers also appear in harmless messages, so they are counted only
    when the log group also contains the corresponding evidence string.
    """

    def count_marker(marker: str, condition: Sql = "true") -> Sql:
        return (
            f"IF(bool_or({condition}), sum({count_occurrences('message', marker)}), 0)"
        )

    return events.groupBy("log_group").agg(
        *aliased_columns(
            events="count(*)",
            none_body=count_marker(NULL_BODY_MARKER),
            context_errors=count_marker(
                CONTEXT_MARK, _message_contains(CONTEXT_EVIDENCE)
            ),
            queue_denied=count_marker(
                QUEUE_MARK, f"contains(lower(message), '{QUEUE_EVIDENCE}')"
            ),
            count_500=count_marker("500"),
            count_200=count_marker("200"),
        )
    )


def classify_delivery_errors(events: DataFrame) -> DataFrame:
    """Count error events by log group and cause, classifying unrecognized errors as ``other``."""
    is_error = " OR ".join(map(_message_contains, [ERROR_MARKER, *DELIVERY_ERRORS]))
    cause_exprs = (
        f"IF({_message_contains(error)}, '{cause}', NULL)"
        for error, cause in DELIVERY_ERRORS.items()
    )
    return (
        events.filter(is_error)
        .selectExpr(
            "*",
            f"explode_outer(array_compact(array({', '.join(cause_exprs)}))) AS known",
        )
        .groupBy("log_group", *aliased_columns(cause="coalesce(known, 'other')"))
        .agg(
            *aliased_columns(
                events="count(*)",
                first_seen=from_epoch_millis("min(ts_ms)"),
                last_seen=from_epoch_millis("max(ts_ms)"),
            )
        )
    )


def search(events: DataFrame, text: str, start: datetime, limit: int) -> DataFrame:
    """Return each log group's latest events containing ``text``, with its total match count."""
    start_ms = (start - EPOCH) // timedelta(milliseconds=1)
    matching_events = events.filter(
        f"ts_ms >= {start_ms} AND {_message_contains(text)}"
    )
    match_counts = matching_events.groupBy("log_group").agg(
        *aliased_columns(matches="count(*)")
    )
    latest_events = top_rows(matching_events, _NEWEST_FIRST, limit, per=["log_group"])
    return latest_events.join(match_counts, "log_group").selectExpr(
        "event_id", "log_group", "place", "log_stream", _LOGGED_AT, "message", "matches"
    )


def tail(events: DataFrame, max_streams: int, events_per_stream: int) -> DataFrame:
    """Return the latest events from each log group's most recently active streams.

    Each stream is limited to its latest events first, and only those are used to rank the streams.
    """
    stream_key = ["log_group", "log_stream"]
    recency_window = "OVER (PARTITION BY log_group ORDER BY latest_ms DESC, log_stream)"
    return (
        top_rows(
            events,
            _NEWEST_FIRST,
            events_per_stream,
            per=stream_key,
            place="event_place",
        )
        .selectExpr(
            "*", "max(ts_ms) OVER (PARTITION BY log_group, log_stream) AS latest_ms"
        )
        .selectExpr("*", f"dense_rank() {recency_window} AS stream_place")
        .filter(f"stream_place <= {max_streams:d}")
        .selectExpr(
            "event_id",
            *stream_key,
            "stream_place",
            "event_place",
            _LOGGED_AT,
            "message",
        )
    )
