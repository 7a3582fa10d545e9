"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetload.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# The billing database's minute-precision type rounds up at or above this offset into the minute.
_ROUND_UP_THRESHOLD = timedelta(seconds=29, milliseconds=999)


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime or a date (at midnight)."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal from a timedelta."""
    return F.expr(
        f"make_dt_interval({duration.days}, 0, 0, {duration.seconds}.{duration.microseconds:06d})"
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of wall-clock microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), interval_literal(MICROSECOND)
    )


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert ``time`` to wall-clock microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), time)


def floor_to(time: ColumnOrName, step: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``step``."""
    remainder = F.pmod(epoch_micros(time), F.lit(step // MICROSECOND))
    return as_column(time) - interval_literal(MICROSECOND) * remainder


def nearest_minute(time: ColumnOrName) -> Column:
    """Round ``time`` to the nearest minute, rounding up at 29.999 seconds or more."""
    return floor_to(
        as_column(time) + interval_literal(MINUTE - _ROUND_UP_THRESHOLD), MINUTE
    )


def to_local_time(instant: ColumnOrName, zone: str) -> Column:
    """Convert the time-zone-aware ``instant`` to local time in ``zone``."""
    utc = F.expr(_EPOCH) + interval_literal(MICROSECOND) * F.unix_micros(instant)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def from_nanoseconds(nanos: ColumnOrName, is_instant: bool = False) -> Column:
    """Convert epoch nanoseconds to ``timestamp_ntz`` (``timestamp`` if ``is_instant``), floored to the microsecond."""
    nanos = as_column(nanos)
    micros = F.call_function("div", nanos, F.lit(1000)) - (nanos % 1000 < 0).cast("int")
    return (
        F.timestamp_micros(micros)
        if is_instant
        else F.expr(_EPOCH) + interval_literal(MICROSECOND) * micros
    )


def time_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring(as_column(time).cast("string"), 1, 19)


def day_text(day: ColumnOrName) -> Column:
    """Format a date or timestamp as ``dd-MM-yyyy``."""
    iso_date = F.to_date(day).cast("string")
    return F.concat(
        F.substring(iso_date, 9, 2),
        F.substring(iso_date, 5, 4),
        F.substring(iso_date, 1, 4),
    )


def period_of(day: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(F.to_date(day).cast("string"), 1, 7)


def format_year_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month of any numeric type as ``yyyy-MM``, or return null if either is null."""
    year, month = (as_column(part).try_cast("int") for part in (year, month))
    return F.when(
        F.isnotnull(year) & F.isnotnull(month),
        F.format_string("%04d-%02d", year, month),
    )
