"""Time arithmetic on local wall-clock timestamps (``timestamp_ntz``).

All functions work on the stored wall-clock value and never consult the session
time zone, so results do not shift with daylight saving time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_DATE = dt.date(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, built without a time-zone conversion."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def minute_index(col: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00, rounded down."""
    c = _col(col)
    days = F.datediff(F.to_date(c), F.lit(_EPOCH_DATE)).cast("long")
    return days * 1440 + F.hour(c) * 60 + F.minute(c)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Each time is cut down to its minute first, so 10:00:59 to 10:01:00 is one
    minute and 10:00:00 to 10:00:59 is none. Negative when ``end`` is earlier;
    NULL when either is NULL.
    """
    return (minute_index(end) - minute_index(start)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, microseconds kept."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def truncate_fraction(col: Column | str, digits: int) -> Column:
    """Cut a timestamp down to ``digits`` fractional digits (never rounds)."""
    if digits >= 6:
        return _col(col)
    c = _col(col)
    step = 10 ** (6 - digits)
    micros = F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), c)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(step)), c)


def week_start(as_of: dt.datetime | dt.date) -> dt.datetime:
    """00:00 of the Sunday on or before ``as_of`` (weeks start on Sunday)."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    sunday = day - dt.timedelta(days=(day.weekday() + 1) % 7)
    return dt.datetime.combine(sunday, dt.time())


def week_start_date(col: Column | str) -> Column:
    """Date of the Sunday on or before each value."""
    c = _col(col)
    return F.date_sub(F.to_date(c), F.dayofweek(c) - 1)


def floor_time(col: Column | str, seconds: int) -> Column:
    """Cut a timestamp down to a multiple of ``seconds`` since midnight 1970-01-01 (e.g. 3600: the hour)."""
    c = _col(col)
    micros = F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), c)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(seconds * 1_000_000)), c)


def as_event_time(col: Column | str) -> Column:
    """A zoned ``timestamp`` holding the wall-clock value read as UTC, for watermarks.

    Streaming watermarks need a zoned timestamp; this keeps windows aligned to
    wall-clock hours whatever the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), _col(col)))


def from_event_time(col: Column | str) -> Column:
    """Inverse of :func:`as_event_time`: back to the wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(col)), ts_literal("1970-01-01 00:00:00"))
