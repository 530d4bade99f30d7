"""Conversions between epoch values, timestamps and strings. Days, weeks and buckets are all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of the years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Format of creation timestamps written to the serving table.
SERVING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

_SERVING_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d{4})\z"
_INTEGER_PATTERN = r"\A-?\d+\z"
_EVENT_TIME_SHIFT_MICROS = (DAY - MIN_EPOCH_SECONDS) * 1_000_000


def _is_valid_epoch(seconds: Column) -> Column:
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, truncating the fraction. Null if non-finite or outside the years 1 to 9999."""
    seconds = epoch_seconds.try_cast("long")
    return F.when(_is_valid_epoch(seconds), F.timestamp_seconds(seconds))


def format_timestamp(instant: Column, pattern: str = SERVING_TIME_FORMAT) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` does not accept a time zone."""
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return F.when(instant.isNotNull(), F.to_csv(F.struct(instant), options))


def parse_timestamp(text: Column) -> Column:
    """Parse the serving time format or epoch milliseconds. Return null for other formats and invalid dates."""
    millis = F.when(
        text.rlike(_SERVING_TIME_PATTERN), F.unix_millis(text.try_cast("timestamp"))
    ).when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
    return F.when(
        millis.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999),
        F.timestamp_millis(millis),
    )


def to_event_time(instant: Column) -> Column:
    """Shift a timestamp forward by whole days so that the years 1 to 9999 all fall after the Unix epoch.

    Spark's watermark starts at the epoch, so earlier events would be dropped as late data.
    """
    return F.timestamp_micros(F.unix_micros(instant) + _EVENT_TIME_SHIFT_MICROS)


def from_event_time(event_time: Column) -> Column:
    """Reverse the shift applied by ``to_event_time``."""
    return F.timestamp_micros(F.unix_micros(event_time) - _EVENT_TIME_SHIFT_MICROS)


def bucket_start(instant: Column, width_seconds: int) -> Column:
    """Floor a timestamp to the start of its bucket. Buckets are aligned to the Unix epoch."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(width_seconds)))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int"))


def utc_week(instant: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")
