"""Extract application fields from recruiting event envelopes."""

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.variants import only_integer
from landfall.operators.evaluation import evaluate_once
from landfall.schemas import BIGINT, TIME

_APPLICATION_PATH = "payload.payload.application"

APPLICATION_FIELDS = {
    "id": fields.value(f"{_APPLICATION_PATH}.id", only_integer),
    "status": fields.text(f"{_APPLICATION_PATH}.status"),
    "applied_at": fields.typed_field(f"{_APPLICATION_PATH}.applied_at", TIME),
    "candidate_id": fields.typed_field(f"{_APPLICATION_PATH}.candidate.id", BIGINT),
}
SENT_AT = fields.typed_field("timestamp", TIME)


def parse_queued_applications(messages: DataFrame) -> DataFrame:
    """Parse the application and request metadata from each ``message`` with an application id."""
    request_fields = {
        "request_id": fields.text("lambda_request_id"),
        "received_at": SENT_AT,
    }
    events = evaluate_once(
        messages,
        event=fields.extract_fields("message", APPLICATION_FIELDS | request_fields),
    )
    return events.filter("event.id IS NOT NULL").select("event.*")
