"""Timestamp literals, formatting and bucketing, independent of any time zone setting."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


def utc(*parts: int) -> datetime:
    """Return ``datetime(*parts)`` in UTC."""
    return datetime(*parts, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime. A collected timestamp would be in local time."""
    return None if micros is None else UNIX_EPOCH + micros * MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. ``dt`` must be timezone-aware."""
    return F.timestamp_micros(F.lit(to_micros(dt - UNIX_EPOCH)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the fixed-width, epoch-aligned bucket containing ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(width))))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch_ntz())


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    days = F.unix_date(_to_column(timestamp_ntz).cast("date")).cast("long")
    minutes = (days * 24 + F.hour(timestamp_ntz)) * 60 + F.minute(timestamp_ntz)
    micros_of_minute = (F.extract(F.lit("SECOND"), timestamp_ntz) * 1_000_000).cast(
        "long"
    )
    return F.timestamp_micros(minutes * 60_000_000 + micros_of_minute)


def utc_day(timestamp: Column | str) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2024-06-24 00:03:12.250000+00:00``, omitting fractional seconds when zero."""
    formatted = to_utc_ntz(timestamp).cast("string")
    padded = F.when(
        formatted.contains("."),
        F.rpad(formatted, len("2024-06-24 00:03:12.250000"), "0"),
    ).otherwise(formatted)
    return F.concat(padded, F.lit("+00:00"))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
