"""Feature flags and element decoding for weather and demand rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_weekday(date: str | Column) -> Column:
    """True from Monday to Friday, false on weekends and for a NULL date.

    ``weekday`` numbers Monday 0 .. Sunday 6; holidays are not considered.
    """
    d = F.col(date) if isinstance(date, str) else date
    return F.coalesce(F.weekday(d) < 5, F.lit(False))


def is_precipitation(prcp: str | Column, missing_as: bool = True) -> Column:
    """False only when precipitation equals 0 exactly (-0.0 included).

    Negative readings count as precipitation, and so does a missing reading
    unless ``missing_as`` says otherwise.
    """
    p = F.col(prcp) if isinstance(prcp, str) else prcp
    return F.when(p.isNull(), F.lit(missing_as)).otherwise(p != F.lit(0.0))


def is_weather_type(element: str | Column) -> Column:
    """The text 'True' for weather-type codes (elements starting 'WT'), else NULL."""
    e = F.col(element) if isinstance(element, str) else element
    return F.when(e.startswith("WT"), F.lit("True"))


def decode_element(element: str | Column, value: str | Column, code: str) -> Column:
    """value / 10 when element is exactly ``code``, else NULL.

    Precipitation is stored in tenths of mm and temperatures in tenths of
    degrees Celsius, so dividing by ten gives mm and degrees.
    """
    e = F.col(element) if isinstance(element, str) else element
    v = F.col(value) if isinstance(value, str) else value
    return F.when(e == F.lit(code), v.cast("double") / F.lit(10.0))


def mean_of_tenths(c: str | Column) -> Column:
    """Mean of readings that are whole tenths (mm or degrees C), computed exactly.

    Observation values are integers of tenths, so each reading times ten is
    an integer. Summing those integers is exact and independent of the
    order Spark adds partial sums in, and one final division gives the
    correctly rounded mean: a mean of 0.3, -0.1 and -0.2 is exactly 0.0,
    and a mean that lands on a band edge lands on it every run. NULLs are
    skipped; no readings give NULL.
    """
    x = F.col(c) if isinstance(c, str) else c
    tenths = F.sum(F.round(x * F.lit(10.0)).cast("bigint"))
    return F.try_divide(tenths.cast("double"), F.count(x).cast("double") * F.lit(10.0))
