"""Timestamp parsing and calendar features as built-in expressions.

Text is accepted as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight). Fields
are matched by pattern and assembled with ``try_make_timestamp_ntz``, so an
impossible date (month 13, 30 February, a zero date) gives null instead of an
error, whatever the session's ANSI or time-zone settings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optionally followed by a space and a time; each field has fixed width.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?\z"


def parse_timestamp(c: Column, pattern: str | None = None) -> Column:
    """Wall-clock ``timestamp_ntz`` from text, null when the text is not a valid time.

    ``pattern`` names another format in Spark's letters, such as ``dd/MM/yyyy HH:mm``.
    """
    if pattern:
        return F.when(F.try_to_timestamp(c, F.lit(pattern)).isNotNull(), F.to_timestamp_ntz(c, F.lit(pattern)))
    part = lambda i: F.regexp_extract(c, TIMESTAMP_PATTERN, i)
    ok = c.rlike(TIMESTAMP_PATTERN)
    has_time = F.length(part(4)) > 0
    hour = F.when(has_time, part(4).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(5).cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, part(6).cast("int")).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                    hour, minute, second.cast("decimal(16,6)"))
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(ok & in_range, made)


def day_name(ts: Column) -> Column:
    """Full English weekday name, such as Monday."""
    return F.date_format(ts, "EEEE")


def days_in_month(ts: Column) -> Column:
    return F.dayofmonth(F.last_day(ts))


def year_diff(ts: Column, as_of: _dt.date) -> Column:
    """Calendar years between ``ts`` and ``as_of``; month and day are ignored."""
    return (F.lit(as_of.year) - F.year(ts)).cast("int")


def month_diff(ts: Column, as_of: _dt.date) -> Column:
    """Calendar months between ``ts`` and ``as_of``; the day of month is ignored."""
    return (F.lit(12) * year_diff(ts, as_of) + F.lit(as_of.month) - F.month(ts)).cast("int")


def date_features(ts: Column, as_of: _dt.date) -> dict[str, Column]:
    """Calendar parts of a timestamp and the years and months elapsed before ``as_of``."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "day_name": day_name(ts),
        "hour": F.hour(ts).cast("int"),
        "minute": F.minute(ts).cast("int"),
        "second": F.second(ts).cast("int"),
        "day_of_year": F.dayofyear(ts).cast("int"),
        "days_in_month": days_in_month(ts).cast("int"),
        "year_diff": year_diff(ts, as_of),
        "month_diff": month_diff(ts, as_of),
    }
