"""Epoch seconds to local study days.

Days are computed as ``convert_timezone('UTC', tz, epoch as TIMESTAMP_NTZ)``
cast to date.  Working on a zone-less timestamp makes the result independent
of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodscope.config import check_window

# The last second of year 9999, the latest date that Spark and Python both hold.
_MAX_EPOCH = 253_402_300_799


def local_date(epoch: Column | str, tz: str) -> Column:
    """Calendar day in zone ``tz`` of a Unix-seconds column (null when absent or absurd)."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    ts = F.timestamp_add("SECOND", e, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    return F.when(e.between(-62_135_596_800, _MAX_EPOCH), local.cast("date"))


def local_hour(epoch: Column | str, tz: str) -> Column:
    """Hour of the day, 0 to 23, in zone ``tz`` of a Unix-seconds column inside the years 1 to 9999."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_add("SECOND", e, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))))


def epoch_range(start, end, tz: str) -> tuple[int, int]:
    """Exact Unix-second range ``[lo, hi)`` of the local days ``start..end`` in zone ``tz``.

    Local midnights are converted on the driver with the zone database, so a
    row is in the window exactly when its epoch is in the range; the filter
    is a plain comparison that Parquet can push down for numeric columns.
    """
    s, e = check_window(start, end)
    zone = ZoneInfo(tz)
    lo = _dt.datetime(s.year, s.month, s.day, tzinfo=zone)
    nxt = e + _dt.timedelta(days=1)
    hi = _dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    return int(lo.timestamp()), int(hi.timestamp())


def _offset(t: int, zone: ZoneInfo) -> int:
    return int(_dt.datetime.fromtimestamp(t, zone).utcoffset().total_seconds())


def offset_segments(lo: int, hi: int, tz: str) -> tuple[int, list[tuple[int, int]]]:
    """UTC offset of ``tz`` at ``lo`` and every ``(second, new offset)`` change in ``[lo, hi)``.

    Scans day by day and bisects each day that changes, on the driver; a
    window of years has only a few dozen changes.
    """
    zone = ZoneInfo(tz)
    first = _offset(lo, zone)
    changes = []
    t = lo
    while t < hi:
        nxt = min(t + 86_400, hi)
        a, b = t, nxt - 1
        if _offset(a, zone) != _offset(b, zone):
            while b - a > 1:
                m = (a + b) // 2
                if _offset(m, zone) == _offset(a, zone):
                    a = m
                else:
                    b = m
            changes.append((b, _offset(b, zone)))
        t = nxt
    return first, changes


def window_local_date(epoch: Column | str, start, end, tz: str) -> Column:
    """Local day of epochs already restricted to the window's range (see :func:`epoch_range`).

    The zone's offsets over the window are resolved once on the driver, so
    each row needs only an addition and a division instead of a zone
    conversion.  Epochs outside the range get null.
    """
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    lo, hi = epoch_range(start, end, tz)
    first, changes = offset_segments(lo, hi, tz)
    off = F.lit(first)
    for at, value in changes:
        off = F.when(e >= at, F.lit(value)).otherwise(off)
    day = F.date_from_unix_date(F.floor((e + off) / F.lit(86_400)).cast("int"))
    return F.when((e >= lo) & (e < hi), day)


def within(c: Column | str, start, end) -> Column:
    """Date column inside the inclusive window."""
    s, e = check_window(start, end)
    d = F.col(c) if isinstance(c, str) else c
    return d.between(F.lit(s), F.lit(e))
