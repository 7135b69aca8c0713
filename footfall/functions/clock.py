"""Arithmetic on epoch milliseconds.

Clients can send any 64-bit value as an event time, so event times stay integers and are never cast to Spark's
timestamp type for arithmetic. This also keeps every result independent of the session time zone.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
    try_multiply,
    try_subtract,
    unix_millis,
    when,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EPOCH_WEEKDAY = _EPOCH.weekday()

TimeLike = str | date | datetime


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_utc(value: TimeLike) -> datetime:
    """Convert an ISO string, date or datetime to an aware UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(str(value))
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def to_epoch_ms(value: TimeLike) -> int:
    """Convert an ISO string, date or datetime to epoch milliseconds."""
    return (to_utc(value) - _EPOCH) // timedelta(milliseconds=1)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Return the floor of ``value / divisor``, exact for every 64-bit value."""
    value = _to_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Returns null on 64-bit overflow."""
    return try_subtract(value, pmod(value, lit(step)))


def week_start(time_ms: Column | str) -> Column:
    """Truncate ``time_ms`` to the start of its week, Monday 00:00 UTC."""
    epoch_day = floor_div(time_ms, DAY_MS)
    return try_multiply(
        epoch_day - pmod(epoch_day + _EPOCH_WEEKDAY, lit(7)), lit(DAY_MS)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_millis(timestamp), DAY_MS).cast("int"))


def ms_between(start_ms: Column | str, end_ms: Column | str) -> Column:
    """Return ``end_ms - start_ms`` as a double, which is exact up to 285,000 years and never overflows."""
    approx_diff = _to_column(end_ms).cast("double") - _to_column(start_ms).cast(
        "double"
    )
    return coalesce(try_subtract(end_ms, start_ms).cast("double"), approx_diff)


def seconds_between(start_ms: Column | str, end_ms: Column | str) -> Column:
    """Return the fractional seconds between two epoch-millisecond times."""
    return ms_between(start_ms, end_ms) / SECOND_MS


def ms_to_timestamp(time_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the range SQL warehouses support (1900 to 9999)."""
    time_ms = _to_column(time_ms)
    in_range = time_ms.between(
        to_epoch_ms("1900-01-01"), to_epoch_ms("9999-12-31 23:59:59.999")
    )
    return when(in_range, timestamp_millis(time_ms))
