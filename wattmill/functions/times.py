"""Strict timestamp and date parsing, and half-hour slot arithmetic.

All timestamps are UTC. Calendar calculations use Unix epoch seconds, so nothing here depends on
the session or system time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    greatest,
    instr,
    least,
    lit,
    octet_length,
    pmod,
    rtrim,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    weekday,
    when,
)

from wattmill.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3600
SLOT_SECONDS = 1800
DAY_SECONDS = 86400
SLOTS_PER_DAY = 48

# Accepted formats. Spark's casts are far more lenient, and only validate that the date or time exists.
_DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_FRAGMENT = r"\d\d:\d\d:\d\d"
_DATE_PATTERN = rf"\A{_DATE_FRAGMENT}\z"
_TIME_PATTERN = rf"\A *{_DATE_FRAGMENT}[ T]{_TIME_FRAGMENT} *\z"
_LOG_TIME_PATTERN = rf"\A{_DATE_FRAGMENT} {_TIME_FRAGMENT}(\.\d+)?\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, allowing a `T` separator and surrounding spaces. Return null if invalid."""
    text = as_column(text)
    epoch_seconds = unix_timestamp(text.try_cast("timestamp_ntz"))
    return when(
        _is_full_width(text) | text.rlike(_TIME_PATTERN),
        timestamp_seconds(epoch_seconds),
    )


def is_slot_aligned_text(text: ColumnOrName) -> Column:
    """Return whether a timestamp string, assumed valid, is on a half-hour boundary. Much cheaper than parsing it."""
    text = rtrim(text)
    return text.endswith(":00:00") | text.endswith(":30:00")


def _is_full_width(text: Column) -> Column:
    """Check for the common timestamp format to skip the regex, which costs three times as much as the cast.

    With a four-digit year and two-digit minutes and seconds, a timestamp that the cast accepts
    is 19 bytes long only if every field is fully padded.
    """
    return (
        (octet_length(text) == 19)
        & (text.endswith(":00:00") | text.endswith(":30:00"))
        & (instr(text, "-") == 5)
        & ~text.startswith("0000")
    )


def parse_log_time(text: ColumnOrName) -> Column:
    """Parse a ledger timestamp (`yyyy-MM-dd HH:mm:ss` with optional fractional seconds), returning null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(_LOG_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def format_ledger_timestamp(dt: datetime) -> str:
    """Format `dt` as a UTC timestamp string for the ledger."""
    return as_utc(dt).replace(tzinfo=None).isoformat(sep=" ")


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return lit(as_utc(dt).isoformat()).cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def slot_index(timestamp: ColumnOrName) -> Column:
    """Return the half-hour slot of the day, 0 to 47."""
    return (pmod(unix_seconds(timestamp), DAY_SECONDS) / SLOT_SECONDS).cast("int")


def slot_start(
    day: ColumnOrName, slot: Column | int, offset_seconds: Column | int = 0
) -> Column:
    """Return the timestamp `offset_seconds` into a slot of `day`. Slots 48 and above roll over to later days."""
    return timestamp_seconds(
        unix_date(day).cast("long") * DAY_SECONDS + slot * SLOT_SECONDS + offset_seconds
    )


def on_grid(timestamp: ColumnOrName) -> Column:
    """Return whether `timestamp` is on a half-hour boundary (minute 00 or 30, second 00)."""
    return unix_seconds(timestamp) % SLOT_SECONDS == 0


def add_hours(timestamp: ColumnOrName, hours: float) -> Column:
    """Add exactly `hours` of elapsed time. A day interval would follow DST changes in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + round(hours * HOUR_SECONDS * 1_000_000)
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def is_weekend(day: ColumnOrName) -> Column:
    return weekday(day) >= 5


def days_within(
    start: ColumnOrName, end: ColumnOrName, first_day: date, last_day: date
) -> Column:
    """Return the dates in `[start, end)` clipped to `[first_day, last_day]`, or null if none. A null `end` is unbounded."""
    clipped_start = greatest(start, lit(first_day))
    clipped_end = least(date_sub(end, 1), lit(last_day))
    return when(
        as_column(start).isNotNull() & (clipped_start <= clipped_end),
        sequence(clipped_start, clipped_end),
    )


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return the dates from `first_day` to `last_day`, inclusive."""
    return [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
