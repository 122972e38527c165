"""Column expressions for durations and UTC calendar fields, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
MONTH_US = 30 * DAY_US
YEAR_US = 365 * DAY_US

TimestampLike = Column | str | datetime

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?: UTC)?\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"(?i)\A *((?!0000)\d{4}-\d\d-\d\d)"
    r"(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)? ?(?:Z|UTC|GMT|([+-]\d\d)(?::?([0-5]\d))?)?)? *\z"
)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to microseconds since the Unix epoch."""
    return (value - _EPOCH if isinstance(value, datetime) else value) // timedelta(
        microseconds=1
    )


def _epoch_micros(timestamp: TimestampLike) -> Column:
    return (
        F.lit(to_micros(timestamp))
        if isinstance(timestamp, datetime)
        else F.unix_micros(timestamp)
    )


def elapsed_us(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the signed number of microseconds from `start` to `end`."""
    return _epoch_micros(end) - _epoch_micros(start)


def elapsed_days(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the signed, fractional number of days from `start` to `end`."""
    return elapsed_us(start, end) / DAY_US


def elapsed_months(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the signed, fractional number of 30-day months from `start` to `end`."""
    return elapsed_us(start, end) / MONTH_US


def time_bucket(timestamp_col: str, bucket_us: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return F.expr(
        f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {bucket_us})) div {bucket_us}"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(time_bucket(timestamp_col, DAY_US).cast("int"))


def utc_year(timestamp_col: str) -> Column:
    """Return the UTC year of a timestamp column."""
    return F.year(utc_date(timestamp_col))


def month_end(timestamp_col: str) -> Column:
    """Return the last day of a timestamp column's UTC month."""
    return F.last_day(utc_date(timestamp_col))


def day_between(date_col: str, start: datetime, end: datetime) -> Column:
    """Check whether a date column, taken at 00:00 UTC, is between `start` and `end`, inclusive."""
    return (F.unix_date(date_col) * DAY_US).between(to_micros(start), to_micros(end))


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD hh:mm:ss` with an optional ` UTC` suffix. Return null for invalid timestamps."""
    timestamp_str = F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit(""))
    return F.concat(timestamp_str, F.lit("Z")).try_cast("timestamp")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, seconds, fraction and time zone. Return null for invalid timestamps.

    The separator can be `T` or a space. The time defaults to midnight and the time zone to UTC.
    """

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    defaults = ("no date", "00:00", "00", "0", "+00", "00")
    parts = [
        extract_group(group, default) for group, default in enumerate(defaults, start=1)
    ]
    return F.format_string("%sT%s:%s.%s%s:%s", *parts).try_cast("timestamp")
