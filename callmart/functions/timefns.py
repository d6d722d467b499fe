"""Wall-clock time helpers for `timestamp_ntz` columns.

Spark's `date_trunc` returns a zoned timestamp, so truncating through it ties
results to the session time zone. These helpers build truncated values from
date parts instead, which keeps every value zone-free and inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_hours(ts: str | Column, hours: int) -> Column:
    """ts shifted by a whole number of hours, on the wall clock."""
    return col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def add_seconds(ts: str | Column, secs: str | Column) -> Column:
    """ts plus a number of seconds; NULL seconds give NULL."""
    return col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), col(secs).cast("decimal(18,6)"))


def day_start(ts: str | Column) -> Column:
    """Midnight of ts's day, as timestamp_ntz."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """ts truncated to its hour, as timestamp_ntz."""
    c = col(ts)
    return day_start(c) + F.make_dt_interval(F.lit(0), F.hour(c))


def month_start(ts: str | Column) -> Column:
    """Midnight of the first day of ts's month, as timestamp_ntz."""
    return F.trunc(F.to_date(col(ts)), "month").cast("timestamp_ntz")


def ntz(text: str) -> Column:
    """A timestamp_ntz literal from 'yyyy-MM-dd[ HH:mm:ss]' text."""
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, rounded down; NULL if either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
