"""Time-of-day expressions over HHMMSS integers (``83000`` is 08:30:00)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_half_open(c: Column | str, lo: int, hi: int) -> Column:
    """``lo <= t < hi``; null is never inside."""
    c = _col(c)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def in_closed(c: Column | str, lo: int, hi: int) -> Column:
    """``lo <= t <= hi``; null is never inside, and ``lo > hi`` matches nothing."""
    return _col(c).between(F.lit(lo), F.lit(hi))


def valid_hhmmss(c: Column | str) -> Column:
    """True when the integer reads as a real time of day: hours 0-23, minutes and seconds 0-59."""
    c = _col(c)
    return (
        c.isNotNull()
        & (c >= 0)
        & (F.floor(c / 10000) <= 23)
        & (F.floor(c / 100) % 100 <= 59)
        & (c % 100 <= 59)
    )


def hour_of(c: Column | str) -> Column:
    """The hour of an HHMMSS integer (``t div 10000``)."""
    return F.floor(_col(c) / 10000).cast("int")
