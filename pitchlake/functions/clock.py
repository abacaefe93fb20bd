"""Timestamp parsing, time zone conversion and duration helpers.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` use the session time zone even for
``TIMESTAMP_NTZ`` values. These expressions do not, so they return the same result in every
session.
"""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    from_utc_timestamp,
    lit,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

# Time zone for match dates, kickoff times and file timestamps, including daylight saving time.
LOCAL_ZONE = "America/Sao_Paulo"

SECONDS_PER_HOUR = 3600

_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _as_utc_datetime(dt: datetime) -> datetime:
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_local_date(dt: datetime) -> date:
    """Return the local date of ``dt``. Naive datetimes are treated as UTC."""
    return _as_utc_datetime(dt).astimezone(ZoneInfo(LOCAL_ZONE)).date()


def utc_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``TIMESTAMP_NTZ`` literal. Naive datetimes are treated as UTC."""
    return lit(_as_utc_datetime(dt).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def to_utc(timestamp: Column) -> Column:
    """Convert a time zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def _try_parse_timestamp(text: Column) -> Column:
    return when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def _instant_to_local(timestamp: Column) -> Column:
    # Unlike convert_timezone, this resolves the time zone once per task instead of once per row.
    return to_utc(from_utc_timestamp(timestamp, LOCAL_ZONE))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string with seconds and ``Z`` or an offset to UTC; null if invalid."""
    return to_utc(_try_parse_timestamp(text))


def to_local(utc_ts: Column) -> Column:
    """Convert a UTC timestamp to local time."""
    return _instant_to_local(timestamp_seconds(seconds_between(_epoch(), utc_ts)))


def parse_local_date(text: Column) -> Column:
    """Parse an ISO-8601 timestamp string to a local date; null if invalid."""
    return _instant_to_local(_try_parse_timestamp(text)).cast("date")


def format_hour_minute(timestamp: Column) -> Column:
    """Format the time of day as ``HH:mm``."""
    return substring(substring_index(timestamp.cast("string"), " ", -1), 1, 5)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add a fixed number of seconds to ``timestamp``."""
    return timestamp + expr(f"INTERVAL '{seconds}' SECOND")


def at_hour(day: Column, hour: Column | int) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return timestamp_add("HOUR", lit(hour), day.cast("timestamp_ntz"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor(seconds_between(start, end)).cast("bigint")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, from the Unix epoch."""
    return floor(whole_seconds_between(_epoch(), timestamp) / bucket_seconds)
