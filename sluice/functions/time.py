"""Epoch-aligned time buckets that do not depend on the session time zone.

Buckets are computed on microseconds since the Unix epoch with ``pmod``, so
they are exact (no floating point) and the same in every time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(seconds: float) -> int:
    """Whole microseconds of a duration given in seconds."""
    return int(round(seconds * 1_000_000))


def floor_time(ts, size_us: int, offset_us: int = 0) -> Column:
    """Start of the ``size_us`` bucket holding ``ts``; buckets start at ``offset_us`` past the epoch."""
    u = F.unix_micros(_col(ts)) - F.lit(offset_us)
    return F.timestamp_micros(u - F.pmod(u, F.lit(size_us)) + F.lit(offset_us))


def add_micros(ts, delta_us: int) -> Column:
    """``ts`` shifted by a whole number of microseconds."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(delta_us))


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    u = F.unix_micros(_col(ts))
    day = (u - F.pmod(u, F.lit(MICROS["d"]))) / F.lit(MICROS["d"])
    return F.date_from_unix_date(day.cast("int"))


def gapped_window_start(ts, length_us: int, slide_us: int, offset_us: int = 0) -> Column:
    """Start of the single window holding ``ts`` when the slide is at least the length.

    Window k covers ``[k*slide + slide - length, (k+1)*slide)`` (plus the
    offset): the last ``length`` of every slide.  Rows in the first
    ``slide - length`` of a slide belong to no window and give null.  Spark's
    ``window()`` rejects a slide longer than the length, hence this form.
    """
    if length_us > slide_us:
        raise ValueError("gapped windows need length <= slide; use window() for overlaps")
    u = F.unix_micros(_col(ts)) - F.lit(offset_us)
    end = u - F.pmod(u, F.lit(slide_us)) + F.lit(slide_us)
    start = end - F.lit(length_us)
    return F.when(u >= start, F.timestamp_micros(start + F.lit(offset_us)))


def lag_seconds(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
