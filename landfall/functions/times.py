"""Date and UTC timestamp expressions.

Timestamps are ``timestamp_ntz``. Several built-ins (``date_trunc``, ``date_format``,
``timestampdiff``) convert these through the session time zone and return incorrect results around
daylight saving transitions. These expressions are independent of the session time zone.
"""

from datetime import datetime

from landfall.functions.sql import Sql, literal
from landfall.functions.text import first_group, matches

EPOCH = datetime(1970, 1, 1)

# A "Z" is appended to the input before matching, so timestamps without a zone default to UTC.
_ZONED_ISO_TIME_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d(?::?\d\d)?(?=Z)))Z?\z"
_MONTH_DAY_YEAR_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4}\z"
_MIN_EPOCH_SECONDS = int((datetime.min - EPOCH).total_seconds())
_MAX_EPOCH_SECONDS = int((datetime.max.replace(microsecond=0) - EPOCH).total_seconds())


def from_epoch_micros(micros: Sql) -> Sql:
    return f"timestampadd(MICROSECOND, {micros}, {literal(EPOCH)})"


def from_epoch_millis(millis: Sql) -> Sql:
    return from_epoch_micros(f"try_multiply({millis}, 1000)")


def from_epoch_seconds(seconds: Sql) -> Sql:
    """Convert epoch seconds to a timestamp rounded to milliseconds; null outside years 1-9999."""
    timestamp = from_epoch_millis(
        f"bigint(try_cast({seconds} AS decimal(15, 3)) * 1000)"
    )
    return f"IF({seconds} >= {_MIN_EPOCH_SECONDS} AND {seconds} <= {_MAX_EPOCH_SECONDS}, {timestamp}, NULL)"


def to_utc(timestamp: Sql) -> Sql:
    """Convert a timezone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(f"unix_micros({timestamp})")


def utc_now() -> Sql:
    return to_utc("current_timestamp()")


def parse_iso_time(text: Sql) -> Sql:
    """Parse an ISO timestamp to UTC, or return null if invalid. Assumes UTC if no zone is given."""
    zoned_text = first_group(f"concat({text}, 'Z')", _ZONED_ISO_TIME_PATTERN)
    return to_utc(f"try_cast({zoned_text} AS timestamp_ltz)")


def parse_month_day_year(text: Sql) -> Sql:
    """Parse a zero-padded ``MM-DD-YYYY`` date, or return null if invalid."""
    iso_date = f"concat(substring({text}, 7), '-', substring({text}, 1, 5))"
    return f"IF({matches(text, _MONTH_DAY_YEAR_PATTERN)}, try_cast({iso_date} AS date), NULL)"


def iso_text(time: Sql, zone: str = "Z") -> Sql:
    """Format a timestamp with six fractional digits, e.g. ``2025-12-19T08:05:09.120000Z``."""
    unpadded = f"replace(string({time}), ' ', 'T')"
    return f"overlay('0000-00-00T00:00:00.000000{zone}', {unpadded}, 1)"


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return the seconds elapsed from ``start`` to ``end`` as an exact decimal."""
    return f"CAST({end} - {start} AS decimal(18, 6))"


def interval_start(time: Sql, duration: str) -> Sql:
    """Return the start of the tumbling window (e.g. ``"5 minutes"``) that contains ``time``.

    Spark drops rows with a null timestamp from any projection that uses this expression.
    """
    return f"window({time}, {literal(duration)}).start"
