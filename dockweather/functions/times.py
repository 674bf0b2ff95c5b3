"""Strict, time-zone free parsing of trip and weather date text.

Trip times arrive as wall-clock text ``yyyy-MM-dd HH:mm:ss`` without a zone.
Only text of exactly that layout naming a real date-time parses; fractional
seconds, other layouts, impossible months or days, surrounding spaces and
NULL give NULL. Epoch seconds are computed arithmetically from the calendar
day and the time of day, so the result never depends on the session time
zone and has no daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a trip time: four-digit year, two-digit month and day, a single
# space, then hours 00-23, minutes and seconds 00-59.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Layout of a calendar date: four, two and two digits joined by hyphens.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Prefix used by the month and day checks: yyyy-MM- and yyyy-MM-dd.
MONTH_PREFIX = r"^[0-9]{4}-([0-9]{2})-"
DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-([0-9]{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """Date named by ``yyyy-MM-dd`` text, NULL for any other or impossible text."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def ride_date(c: str | Column) -> Column:
    """Calendar day of a valid trip time text, else NULL.

    The pattern fixes the layout, so a cast reads the day, which takes a
    fraction of the time that parsing by a date format does.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), F.substring(c, 1, 10).try_cast("date"))


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a valid trip time text, else NULL.

    The text is read as a wall-clock time without zone, as if it were UTC.
    """
    c = _col(c)
    clock = (
        F.substring(c, 12, 2).try_cast("bigint") * 3600
        + F.substring(c, 15, 2).try_cast("bigint") * 60
        + F.substring(c, 18, 2).try_cast("bigint")
    )
    return F.unix_date(ride_date(c)).cast("bigint") * 86400 + clock


def year_first(c: str | Column) -> Column:
    """Text that starts ``MM/dd/yyyy`` with its date as ``yyyy-MM-dd``; other text as it is."""
    return F.regexp_replace(_col(c), r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ", "$3-$1-$2 ")


def unparseable_timestamp(c: str | Column) -> Column:
    """True when the text is present but is not a valid trip time."""
    c = _col(c)
    return c.isNotNull() & ride_date(c).isNull()


def text_month_above_12(c: str | Column) -> Column:
    """True when text starts ``yyyy-MM-`` and the month digits read above 12."""
    c = _col(c)
    return c.rlike(MONTH_PREFIX) & (F.regexp_extract(c, MONTH_PREFIX, 1).cast("int") > 12)


def text_day_above_31(c: str | Column) -> Column:
    """True when text starts ``yyyy-MM-dd`` and the day digits read above 31."""
    c = _col(c)
    return c.rlike(DAY_PREFIX) & (F.regexp_extract(c, DAY_PREFIX, 1).cast("int") > 31)
