"""UTC date and time arithmetic that is independent of the session and system time zones.

Spark's date functions depend on ``spark.sql.session.timeZone``. Hash keys and dates must not, so
these helpers operate on microseconds since the epoch.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    explode,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_epoch_micros(dt)))


def period_number(
    timestamp: Column | str, period_micros: int, offset: int = 0
) -> Column:
    """Return the index of the fixed-length period containing the timestamp; period 0 starts at ``offset``."""
    elapsed = unix_micros(timestamp) - offset
    return call_function(
        "div", elapsed - pmod(elapsed, lit(period_micros)), lit(period_micros)
    )


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return timestamp_micros(period_number(timestamp, period_micros) * period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def next_midnight_date(timestamp: Column | str) -> Column:
    """Return the date of the first UTC midnight at or after a timestamp."""
    return date_from_unix_date(
        period_number(timestamp, MICROS_PER_DAY, offset=1 - MICROS_PER_DAY).cast("int")
    )


def midnight_micros(day: Column | str) -> Column:
    """Return the start of a UTC date in epoch microseconds."""
    return unix_date(day).cast("long") * MICROS_PER_DAY


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(timestamp)


def date_in_zone(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of a timestamp in the named time zone."""
    return utc_date(
        timestamp if time_zone == "UTC" else from_utc_timestamp(timestamp, time_zone)
    )


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date in the inclusive range. ``end_date`` must not precede ``start_date``."""
    return explode(sequence(start_date, end_date))
