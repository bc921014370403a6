"""Date arithmetic on timezone-naive timestamps.

``date_trunc`` and ``unix_micros`` use the session time zone, so daylight saving can shift a
value. These helpers use dates and intervals instead and are independent of the time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def day_start(column: str) -> Column:
    return day_of(column).cast("timestamp_ntz")


def week_of(column: str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(column), "month")


def midnight(day: object) -> Column:
    """Return the start-of-day timestamp for a ``date`` or an ISO date string."""
    return F.lit(str(day)).cast("timestamp_ntz")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    month_diff = F.months_between(end, start).cast("int")
    return F.transform(
        F.sequence(F.lit(0), month_diff), lambda offset: F.add_months(start, offset)
    )


def epoch_micros(column: str) -> Column:
    seconds = (F.col(column) - midnight("1970-01-01")).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")
