"""UTC time arithmetic based on epoch offsets, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_diff,
    timestamp_micros,
    timestamp_millis,
    unix_millis,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Inclusive epoch millisecond bounds for the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def from_epoch_ms(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), timestamp_millis(ms))


def since_epoch(dt: datetime) -> timedelta:
    """Return the time elapsed from the epoch to ``dt``. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return aware_dt - datetime(1970, 1, 1, tzinfo=UTC)


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to a timestamp, interpreting its values as UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, timestamp_ntz))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``time``, unaffected by daylight saving time."""
    return timestamp_millis(unix_millis(time) + millis(duration))


def period_index(time: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods of ``width`` between the epoch and ``time``."""
    return floor(unix_millis(time) / millis(width))


def period_start(time: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned period of ``width`` that contains ``time``."""
    return timestamp_millis(period_index(time, width) * millis(width))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))
