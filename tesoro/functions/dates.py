"""Date helpers. Every date derived from a timestamp is its UTC calendar date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = dt.date(2026, 4, 30)
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def day_number(d) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    return F.unix_date(_col(d))


def yyyymmdd(d) -> Column:
    """A date as the integer yyyymmdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_spine(spark, start, end, name: str = "day"):
    """One row per calendar day from start to end, both included."""
    return spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias(name))


def lit_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
