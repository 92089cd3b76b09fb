"""Calendar transforms of a date or timestamp column.

All pass null through and are built-in expressions. Weekdays run Monday 0 to
Sunday 6 and weeks are ISO weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def year(d: Column) -> Column:
    return F.year(d)


def month(d: Column) -> Column:
    return F.month(d)


def day(d: Column) -> Column:
    return F.dayofmonth(d)


def day_of_year(d: Column) -> Column:
    return F.dayofyear(d)


def weekday(d: Column) -> Column:
    return F.weekday(d)


def week(d: Column) -> Column:
    return F.weekofyear(d)


def quarter(d: Column) -> Column:
    return F.quarter(d)


def days_in_month(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))


def is_month_start(d: Column) -> Column:
    return F.dayofmonth(d) == 1


def is_month_end(d: Column) -> Column:
    return F.to_date(d) == F.last_day(d)


def is_quarter_start(d: Column) -> Column:
    return F.to_date(d) == F.trunc(d, "quarter")


def is_quarter_end(d: Column) -> Column:
    return F.to_date(d) == F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)


def is_year_start(d: Column) -> Column:
    return F.dayofyear(d) == 1


def is_year_end(d: Column) -> Column:
    return (F.month(d) == 12) & (F.dayofmonth(d) == 31)


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def is_leap_year(d: Column) -> Column:
    y = F.year(d)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def distance_to_new_year(d: Column) -> Column:
    """Signed days to the nearest 1 January: negative when past, past on a tie."""
    start = F.trunc(d, "year")
    back = F.datediff(d, start)
    fwd = F.datediff(F.add_months(start, 12), d)
    return F.when(back <= fwd, -back).otherwise(fwd)


def days_to_seconds(days: Column) -> Column:
    return days.cast("double") * F.lit(float(SECONDS_PER_DAY))


def clock_micros(time: Column) -> Column:
    """Microseconds from midnight of 1970-01-01 to a date or timestamp, as its clock shows.

    Dates count as midnight. No time zone takes part, so a day always has 24
    hours; timestamps with a zone show the session's clock.
    """
    clock = time.cast("timestamp_ntz")
    minutes = F.unix_date(clock.cast("date")).cast("long") * 1440 + F.hour(clock) * 60 + F.minute(clock)
    return minutes * 60_000_000 + (F.date_part(F.lit("second"), clock) * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` at microsecond precision (dates count as midnight)."""
    return (clock_micros(end) - clock_micros(start)).cast("double") / F.lit(1e6)


def unix_day(d: Column) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(F.to_date(d))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
