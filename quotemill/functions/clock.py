"""UTC timestamp arithmetic and parsing, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"
_LOCAL_TIMESTAMP_PATTERN = rf"\A{_DATE} \d\d:\d\d:\d\d\z"
_WITHOUT_ZONE = rf"\A{_DATE}[T ]\d\d:\d\d:\d\d(\.\d+)?\z"
_WITH_ZONE = rf"\A{_DATE}[T ]\d\d:\d\d:\d\d(\.\d+)?{_ZONE}\z"
_WITHOUT_SECONDS = rf"\A{_DATE}[T ]\d\d:\d\d{_ZONE}?\z"
_WITHOUT_TIME = rf"\A{_DATE}\z"

# Convert ISO 8601 basic format to extended format, and a decimal comma to a decimal point.
_ISO_BASIC_TO_EXTENDED = {
    r"\A(\d{4})(\d\d)(\d\d)": "$1-$2-$3",
    r"T(\d\d)(\d\d)": "T$1:$2",
    r"T(\d\d:\d\d)(\d\d)": "T$1:$2",
    ",": ".",
}


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def format_interval(span: timedelta) -> str:
    """Format a duration as an interval string for ``window``, ``withWatermark`` and triggers."""
    return f"{to_micros(span)} microseconds"


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def shift_time(timestamp: Column | str, span: timedelta) -> Column:
    """Shift a timestamp by exactly ``span``, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(span))


def parse_local_timestamp(text: Column, timezone: str = "UTC") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as local time in ``timezone``, returning null if invalid.

    Ambiguous times resolve to the earlier instant. Nonexistent times shift forward by the DST gap.
    """
    return F.to_utc_timestamp(
        F.when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), _append_utc_suffix(text)).try_cast(
            "timestamp"
        ),
        timezone,
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null. A space may replace the T, and the offset defaults to UTC."""
    extended = reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule),
        _ISO_BASIC_TO_EXTENDED.items(),
        text,
    )
    return F.coalesce(_parse_extended_time(text), _parse_extended_time(extended))


def _parse_extended_time(text: Column) -> Column:
    offset = F.coalesce(F.nullif(F.substring(text, 17, 6), F.lit("")), F.lit("Z"))
    normalized = (
        F.when(text.rlike(_WITHOUT_ZONE), _append_utc_suffix(text))
        .when(text.rlike(_WITH_ZONE), text)
        .when(
            text.rlike(_WITHOUT_SECONDS),
            F.concat(F.substring(text, 1, 16), F.lit(":00"), offset),
        )
        .when(text.rlike(_WITHOUT_TIME), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def _append_utc_suffix(text: Column) -> Column:
    return F.concat(text, F.lit("Z"))
