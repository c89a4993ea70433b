"""Calendar fields of a ticket: repaired date, weekday, hour and departure hour.

Delivered dates are packed integers ``yyyymmdd``. Two day codes are
conventions of the delivery: day ``00`` is the last day of the previous month
and day ``99`` the second-to-last day of the stated month (20200300 is
2020-02-29, 20200099 is 2019-12-30). Every expression here is total: an
impossible date gives null instead of raising with ANSI mode on, because each
date constructor only ever sees valid arguments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BASE_DATE = "2020-01-01"


def _div(name: str, divisor: int) -> Column:
    """Integer division truncated toward zero, as SQL ``div``."""
    return F.expr(f"`{name}` div {divisor}").cast("int")


def packed_year(dpdate: str = "dpdate") -> Column:
    return _div(dpdate, 10000)


def packed_month(dpdate: str = "dpdate") -> Column:
    return (_div(dpdate, 100) % 100).cast("int")


def packed_day(dpdate: str = "dpdate") -> Column:
    return (F.col(dpdate) % 100).cast("int")


def _try_date(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d, or null when it does not exist (never raises)."""
    return F.to_date(F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))


def repaired_date(dpdate: str = "dpdate") -> Column:
    """The travel date of a packed ``yyyymmdd`` integer, or null.

    Years outside 1000..9999 give null. Day 0 of months 1..12 is the day
    before the first of the month; day 99 of months 0..12 is two days before
    the first of the next month; any other day gives the date if it exists.
    The expression is kept small: the optimizer may copy it into filters
    that it pushes below the deduplication, and it must stay cheap there.
    """
    v = F.col(dpdate)
    y, m, d = packed_year(dpdate), packed_month(dpdate), packed_day(dpdate)
    return (
        F.when(~v.between(10_000_000, 99_999_999), F.lit(None).cast("date"))
        .when(d == 0, F.date_sub(_try_date(y, m, F.lit(1)), 1))
        .when(d == 99, F.when(m <= 12, F.date_sub(F.add_months(_try_date(y, F.lit(1), F.lit(1)), m), 2)))
        .otherwise(_try_date(y, m, d))
    )


def weekday(trip_date: str = "trip_date") -> Column:
    """0 for Sunday to 6 for Saturday; 7 marks a missing date."""
    return F.coalesce(F.dayofweek(F.col(trip_date)) - 1, F.lit(7)).cast("int")


def hour_of(dptime: str = "dptime") -> Column:
    """Hour digits of a packed ``hhmmss`` time, truncated toward zero."""
    return _div(dptime, 10000)


def has_departure(trip_date: str = "trip_date", hour: str = "hour") -> Column:
    """True when the trip has a departure hour: a date and an hour in 0..23."""
    return F.col(trip_date).isNotNull() & F.col(hour).between(0, 23)


def departure_ts(trip_date: str = "trip_date", hour: str = "hour") -> Column:
    """The trip's date at ``hour``:00:00 without time zone; null when the date is
    missing or the hour is outside 0..23."""
    return F.when(
        F.col(hour).between(0, 23),
        F.col(trip_date).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col(hour)),
    )


def day_offset(trip_date: str = "trip_date", base: str = DEFAULT_BASE_DATE) -> Column:
    """Days from ``base`` to the trip date; negative before it."""
    return F.datediff(F.col(trip_date), F.lit(base).cast("date")).cast("int")


def assemble_date(month: str = "month", day: str = "day", year: int = 2020) -> Column:
    """A date from a constant year and month/day columns; null if it does not exist.

    For tables that carry month and day but no repaired date.
    """
    m, d = F.col(month), F.col(day)
    month_ok = m.between(1, 12)
    first = F.make_date(F.lit(year), F.when(month_ok, m).otherwise(F.lit(1)), F.lit(1))
    return F.when(
        month_ok & (d >= 1) & (d <= F.dayofmonth(F.last_day(first))), F.date_add(first, d - 1)
    )


def pad2(c: str) -> Column:
    """A calendar number as two characters; longer values are kept whole."""
    s = F.col(c).cast("string")
    return F.when(F.length(s) < 2, F.lpad(s, 2, "0")).otherwise(s)
