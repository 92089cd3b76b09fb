"""Lenient, rule-based typing of text cells, as JVM-side column expressions.

Each parser returns null for text it does not accept instead of raising, so a
bad cell never stops a job; :mod:`ledgerline.operators.loans` reports broken
rules separately. Everything here is a built-in Spark expression: no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a cell, as characters and as a pattern.
BLANK = " \t\n\r\x0b\x0c"
_AROUND = r"[ \t\n\r\x0B\x0C]*"
# Accepted text forms. They allow for surrounding white space, as do casts, so that numbers need no trimming.
DAY_FIRST_DATE = rf"^{_AROUND}[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_AROUND}$"
WHOLE_NUMBER = rf"^{_AROUND}-?[0-9]+{_AROUND}$"
DECIMAL_NUMBER = rf"^{_AROUND}-?[0-9]+(\.[0-9]+)?{_AROUND}$"


def clean_text(c: Column) -> Column:
    """Trim surrounding white space; empty text becomes null."""
    t = F.trim(c, F.lit(BLANK))
    return F.when(t != F.lit(""), t)


def parse_day_first_date(c: Column) -> Column:
    """``d/M/yyyy`` (one- or two-digit day and month, four-digit year) to a date.

    ISO dates, two-digit years and impossible days (``30/2/2020``) give null.
    """
    year_first = F.concat_ws("-", F.reverse(F.split(F.trim(c, F.lit(BLANK)), "/")))
    return F.when(c.rlike(DAY_FIRST_DATE), year_first.try_cast("date"))


def parse_rounded_decimal(c: Column, digits: int = 10) -> Column:
    """Optional minus, digits and optional fraction, rounded half away from zero.

    The cast rounds the written number itself, so it is exact for any number of
    fraction digits. Returns ``decimal(digits, 0)``, null when the text has
    another form or the value needs more digits.
    """
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast(f"decimal({digits},0)"))


def parse_whole_number(c: Column, type_name: str) -> Column:
    """Optional minus and digits, cast to ``type_name``; null out of range or form."""
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(type_name))


def is_whole_number_text(c: Column) -> Column:
    """True when the trimmed text is an optional minus sign followed by digits."""
    return F.coalesce(c.rlike(WHOLE_NUMBER), F.lit(False))
