"""Timestamp arithmetic that doesn't depend on the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.numbers import floor_to_multiple

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (moment - _EPOCH) // timedelta(microseconds=1)


MIN_TIMESTAMP_US = epoch_micros(datetime.min.replace(tzinfo=timezone.utc))
# End-of-input sentinel for the clock, later than any arrival time.
MAX_TIMESTAMP_US = epoch_micros(datetime.max.replace(tzinfo=timezone.utc))


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from microseconds since the epoch."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def add_millis(timestamp: Column | str, millis: int) -> Column:
    """Add `millis` milliseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + millis * 1000)


def period_start(timestamp: Column | str, period_ms: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other fixed-length period."""
    return F.timestamp_micros(
        floor_to_multiple(F.unix_micros(timestamp), period_ms * 1000)
    )
