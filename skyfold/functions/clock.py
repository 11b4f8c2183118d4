"""Local clock times (``hhmm`` text) and dates as numbers.

A time is 1 to 4 ASCII digits ``v`` and means ``(v div 100) * 60 + v mod 100``
minutes after midnight: ``'5'`` is 5, ``'45'`` is 45, ``'830'`` and ``'0830'``
are 510 and ``'2400'`` is 1440. Anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits_only(c: Column) -> Column:
    return c.rlike("^[0-9]{1,4}\\z")


def clock_number(c: str | Column) -> Column:
    """An ``hhmm`` text as a whole number, null unless 1 to 4 digits."""
    c = _col(c)
    return F.when(_digits_only(c), c.try_cast("int"))


def clock_minutes(c: str | Column) -> Column:
    """Minutes after midnight of an ``hhmm`` text, null unless 1 to 4 digits."""
    c = _col(c)
    v = c.try_cast("int")
    return F.when(_digits_only(c), (v / 100).cast("int") * 60 + v % 100)


def is_four_digits(c: str | Column) -> Column:
    """True when the text is exactly four ASCII digits (null stays false)."""
    return F.coalesce(_col(c).rlike("^[0-9]{4}\\z"), F.lit(False))


def span(start_min: str | Column, end_min: str | Column) -> Column:
    """End minus start, plus a day unless that is positive; null if a part is null."""
    d = _col(end_min) - _col(start_min)
    return F.when(d > 0, d).otherwise(d + MINUTES_PER_DAY)


def epoch_day(date_text: str | Column) -> Column:
    """Days from 1970-01-01 of a ``yyyy-MM-dd`` text, null if it does not parse."""
    c = _col(date_text)
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.unix_date(c.try_cast("date")))


def on_timeline(day: str | Column, minutes: str | Column) -> Column:
    """A clock time on the flight's own date, as minutes since the epoch."""
    return _col(day).cast("bigint") * MINUTES_PER_DAY + _col(minutes)
