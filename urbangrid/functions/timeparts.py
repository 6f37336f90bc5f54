"""Time buckets and durations that do not depend on the session time zone.

Timestamps are instants; buckets are computed on epoch microseconds, so an hour or a
6-hour bucket always starts at a whole UTC hour (00, 06, 12, 18 for 6 hours).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3600 * 1000 * 1000


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def floor_hours(ts, hours: int = 1) -> Column:
    """Floor a timestamp to a multiple of ``hours`` hours since the epoch (UTC)."""
    step = hours * HOUR_MICROS
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(us / F.lit(step)).cast("long") * F.lit(step))


def duration_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier; null if either is."""
    return F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))


def hours_half_even(seconds) -> Column:
    """Seconds to whole hours, exact halves to the even integer."""
    return F.bround(_c(seconds).cast("double") / F.lit(3600.0), 0).cast("long")


def parse_day_first(text) -> Column:
    """'d/M/yyyy H:mm' (one or two digits for day, month and hour) as a UTC timestamp.

    '24:00' is midnight at the end of that day. Anything else, including invalid dates,
    gives NULL.
    """
    t = F.trim(_c(text))
    pat = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
    ok = t.rlike(pat)
    part = [F.regexp_extract(t, pat, i).cast("int") for i in range(1, 6)]
    d, m, y, h, mi = part
    midnight_next = (h == 24) & (mi == 0)
    base = F.try_make_timestamp(y, m, d, F.when(midnight_next, F.lit(0)).otherwise(h), mi,
                                F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    value = F.when(midnight_next, base + F.expr("INTERVAL 1 DAY")).otherwise(base)
    return F.when(ok, value)


def parse_decimal(text) -> Column:
    """A cell that reads as a decimal number becomes that number; anything else NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.cast("double"))
