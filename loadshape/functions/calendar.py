"""Calendar expressions: the hour bucket of a reading and the date parts of a
profile day. All work on unzoned values, so the session time zone and daylight
saving never move a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_hour_offset(hour: Column, minute: Column) -> Column:
    """``h = hour + 1`` when the minute is exactly 30, else ``hour``.

    The bucket of hour H holds the readings stamped (H-1):30 and H:00; minutes
    15 and 45 stay in their own hour. On a half-hourly grid this is a ceiling,
    on other grids it is not."""
    return hour + F.when(minute == 30, F.lit(1)).otherwise(F.lit(0))


def bucket_hour(h: Column) -> Column:
    return F.pmod(h, F.lit(24))


def bucket_day(day: Column, h: Column) -> Column:
    """The reading's date, moved one day forward when the bucket rolls over
    (23:30 belongs to hour 0 of the next day, across months and years)."""
    return F.when(h == 24, F.date_add(day, 1)).otherwise(day)


def iso_weekday(day: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7 (``weekday`` counts Monday as 0)."""
    return F.weekday(day) + 1


def calendar_columns(day: Column) -> list[Column]:
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"),
        iso_weekday(day).alias("dow"),
    ]


def day_key(day: Column) -> Column:
    """The ``yyyyMMdd`` partition key of a day."""
    return F.date_format(day, "yyyyMMdd")
