"""Date and timestamp helpers. Values outside years 1 to 9999 are invalid and return null."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_TIMEZONE = "America/New_York"

_SECONDS_PER_DAY = 86_400
_MIN_EPOCH_SECONDS = (date.min - date(1970, 1, 1)).days * _SECONDS_PER_DAY
_MAX_EPOCH_SECONDS = ((date.max - date(1970, 1, 1)).days + 1) * _SECONDS_PER_DAY - 1


def parse_day(text: Column | str) -> Column:
    """Parse a leading YYYY-MM-DD date, returning null if it is missing or invalid."""
    date_str = F.substring(text, 1, 10)
    return F.when(
        date_str.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), date_str.try_cast("date")
    )


def day_of_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds, which may be fractional, to a UTC date."""
    days = F.floor(seconds / _SECONDS_PER_DAY).cast("int")
    return F.when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.date_from_unix_date(days),
    )


def instant_of_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null for fractional values."""
    is_valid = (millis % 1 == 0) & (millis / 1000).between(
        _MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS
    )
    return F.when(is_valid, F.timestamp_millis(millis.cast("bigint")))


def epoch_nanos_to_timestamp(nanos: Column) -> Column:
    """Convert bigint epoch nanoseconds to a timestamp, rounding down to microseconds."""
    truncated_micros = F.call_function("div", nanos, F.lit(1000))
    return F.timestamp_micros(truncated_micros - (nanos % 1000 < 0).cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_of_epoch_seconds(F.unix_seconds(timestamp))


def to_local_timestamp(
    timestamp: Column | str, timezone: str = EXCHANGE_TIMEZONE
) -> Column:
    """Convert a timestamp to local time in `timezone`, as a TIMESTAMP_NTZ."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_ntz)


def floor_to_seconds(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket of `bucket_seconds`."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(bucket_seconds)))


def get_month_ends(start: date, end: date) -> tuple[date, ...]:
    """Return the month-end dates within an inclusive range."""
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return tuple(day for day in days if (day + timedelta(1)).day == 1)


def in_date_range(date_col: Column, start: date | None, end: date | None) -> Column:
    """Check whether a date is in an inclusive range. A bound of None leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= date_col >= start
    if end is not None:
        condition &= date_col <= end
    return condition
