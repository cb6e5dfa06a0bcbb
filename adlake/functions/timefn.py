"""Time functions on zone-free timestamps.

Rounding is done with interval arithmetic on ``timestamp_ntz`` so that the
result never depends on the session time zone (a round trip through a zoned
timestamp would shift times that fall in a daylight-saving gap).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_second(ts: Column | str) -> Column:
    """Round to the nearest whole second, halves up; NULL stays NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), c)          # decimal(8,6), e.g. 59.600000
    fraction = seconds - F.floor(seconds)
    shift = F.when(fraction >= F.lit(0.5), F.lit(1) - fraction).otherwise(-fraction)
    return F.when(fraction == 0, c).otherwise(
        c + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), shift.cast("decimal(18,6)")))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_start(as_of, days: int) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days``: the lower bound of a trailing window."""
    return dt.datetime.combine(as_of_date(as_of) - dt.timedelta(days=days), dt.time())


def as_of_date(as_of) -> dt.date:
    return dt.date.today() if as_of is None else as_date(as_of)


def month_start(d: Column | str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def hour_start(ts: Column | str) -> Column:
    """The clock hour a zone-free timestamp falls in."""
    c = F.col(ts) if isinstance(ts, str) else ts
    into_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.date_part(F.lit("SECOND"), c))
    return c - into_hour


_EPOCH = "1970-01-01 00:00:00"


def as_instant(ts: Column | str) -> Column:
    """A zone-free timestamp as the UTC instant with the same wall-clock reading.

    Event-time watermarks and windows need zoned timestamps; going through
    epoch microseconds keeps the conversion independent of the session zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c))


def as_wall_clock(instant: Column | str) -> Column:
    """The inverse of ``as_instant``."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))
